from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from acadstar.sources.tables import SCHEMAS, Bundle


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def bundle(spark: SparkSession, **tables: list[dict]) -> Bundle:
    return Bundle(spark, {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


D = Decimal

"""Warehouse storage on plain Parquet.

Without a table format, writes follow two rules: never overwrite a path that
the same job reads, and publish only after a write has succeeded.

* Dimensions and the summary are versioned: each write goes to a folder of
  its own. Spark leaves its _SUCCESS marker there last, and readers take the
  newest version that has one, so a write that broke off is never seen and
  never in the way.
* Facts are partitioned by `term_id`. A load stages its result, then
  replaces only the touched term partitions with Spark's dynamic partition
  overwrite, whose commit swaps partitions only when the job succeeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_TABLES = ("fact_grade", "fact_enrollment", "fact_conduct", "fact_finance")
DIM_TABLES = ("dim_student", "dim_course", "dim_instructor", "dim_term")
SUMMARY_TABLE = "student_summary"
PARTITION = "term_id"


class EmptyTermError(RuntimeError):
    """Replacing a term with no rows needs an explicit allow_empty."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---------------------------------------------------------------- versions
    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Number and path of every complete version of a table, oldest first."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
        found = [(int(n[1:].split("-")[0]), f"{self.path(name)}/{n}") for n in names if n.startswith("v")]
        return sorted(v for v in found if _exists(self.spark, f"{v[1]}/_SUCCESS"))

    def _has_terms(self, name: str) -> bool:
        """Whether a fact table has any term partition; a load without rows writes none."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(root) and any(f.getPath().getName().startswith(f"{PARTITION}=") for f in fs.listStatus(root))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The published rows of a table; an empty frame (with `schema`) before the first load."""
        if name in FACT_TABLES:
            if self._has_terms(name):
                return self.spark.read.parquet(self.path(name))
        else:
            versions = self._versions(name)
            if versions:
                return self.spark.read.parquet(versions[-1][1])
        schema = schema or self._schemas.get(name)
        if schema is None:
            raise KeyError(f"{name} has not been loaded and no schema was given")
        return self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        if name in FACT_TABLES:
            return self._has_terms(name)
        return bool(self._versions(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a dimension or the summary; readers see it once it is complete."""
        number = max((n for n, _ in self._versions(name)), default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/v{number}-{uuid.uuid4().hex[:8]}")
        self._schemas[name] = df.schema
        return self.read(name)

    # ---------------------------------------------------------------- facts
    def stage(self, name: str, df: DataFrame, tag: str) -> DataFrame:
        """Write `df` to a staging folder of this warehouse and read it back (cuts the lineage)."""
        path = f"{self.root}/_staging/{name}-{tag}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the term partitions present in `df`; other terms are untouched."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION)
         .parquet(self.path(name)))
        self._schemas[name] = df.schema

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the term partitions they belong to; the files there stay."""
        df.write.mode("append").partitionBy(PARTITION).parquet(self.path(name))

    def empty_partition(self, name: str, term_id: str) -> None:
        """Leave one term partition with no rows (used only when emptying a term is allowed).

        An overwrite of that partition's folder with zero rows: Spark's own
        write replaces the folder's files, as a normal load would."""
        current = self.read(name)
        empty = self.spark.createDataFrame([], current.drop(PARTITION).schema)
        empty.write.mode("overwrite").parquet(f"{self.path(name)}/{PARTITION}={term_id}")

    def counts(self, names=FACT_TABLES + DIM_TABLES + (SUMMARY_TABLE,)) -> DataFrame:
        """(table_name, row_count) per table; dim_student counts current versions only."""
        parts = []
        for n in names:
            if not self.exists(n):
                continue
            df = self.read(n)
            if n == "dim_student":
                df = df.filter(F.col("is_current"))
            parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

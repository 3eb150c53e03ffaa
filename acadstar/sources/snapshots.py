"""Run snapshots: a bundle written as Parquet under `zone/table/run_id=<id>`.

The raw zone keeps what was extracted, so a stopped run can resume without
touching the sources; the staging zone keeps the conformed tables of a run.
Run ids sort as text (`YYYY-MM-DD_HH-MM`), so the latest run is the greatest
`run_id` partition value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acadstar.plans.warehouse import _exists
from acadstar.sources.tables import ARRIVAL, SCHEMAS


class NoSnapshotError(RuntimeError):
    """No snapshot exists where one was required."""


def new_run_id(now: _dt.datetime | None = None) -> str:
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y-%m-%d_%H-%M")


def table_dir(zone_root: str, table: str) -> str:
    return f"{zone_root.rstrip('/')}/{table}"


def write_snapshot(frames: dict[str, DataFrame], zone_root: str, run_id: str, skip_empty: bool = True) -> dict[str, int]:
    """Write every non-empty table under its run id; returns 1 per written table, 0 per skipped one.

    With `skip_empty` off, tables without rows are written too. That suits
    derived tables: looking for a row first would compute them twice, and no
    declared schema stands in for one that is absent.

    Each table is written with static partition overwrite of its own
    `run_id=` folder only, so earlier runs are never touched. The columns that
    hold a table's order go along, as the first row of a key counts."""
    written = {}
    for name, df in frames.items():
        if skip_empty and df.isEmpty():
            written[name] = 0
            continue
        path = f"{table_dir(zone_root, name)}/run_id={run_id}"
        df.write.mode("overwrite").parquet(path)
        written[name] = 1
    return written


def run_ids(spark: SparkSession, zone_root: str, table: str) -> list[str]:
    path = table_dir(zone_root, table)
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if st.isDirectory() and n.startswith("run_id="):
            out.append(n[len("run_id="):])
    return sorted(out)


def latest_run_id(spark: SparkSession, zone_root: str, tables) -> str:
    ids = set()
    for t in tables:
        ids.update(run_ids(spark, zone_root, t))
    if not ids:
        raise NoSnapshotError(f"no snapshot under {zone_root}")
    return max(ids)


def read_snapshot_table(spark: SparkSession, zone_root: str, table: str, run_id: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """One table of a run; a table absent from the snapshot reads as empty with its declared schema."""
    path = f"{table_dir(zone_root, table)}/run_id={run_id}"
    if _exists(spark, path):
        return spark.read.parquet(path)
    schema = schema or SCHEMAS.get(table)
    if schema is None:
        raise NoSnapshotError(f"{table} is not in run {run_id} and has no declared schema")
    return spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, zone_root: str, tables, run_id: str | None = None) -> tuple[str, dict]:
    """(run_id, {table: DataFrame}) for the named run, or the greatest run id when none is named."""
    rid = run_id or latest_run_id(spark, zone_root, tables)
    return rid, {t: read_snapshot_table(spark, zone_root, t, rid) for t in tables}


def roundtrip_report(written: dict[str, DataFrame], read_back: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows written, rows read and whether both are the same multiset with the same schema.

    Equal rows of both sides meet in one group, where their numbers must
    agree. So each side is shuffled once, and no table is brought to the driver."""
    parts = []
    for name, w in written.items():
        w, r = w.drop(*ARRIVAL), read_back[name].drop(*ARRIVAL)
        same_schema = [(f.name, f.dataType) for f in w.schema] == [(f.name, f.dataType) for f in r.schema]
        sides = [df.select(*(df.columns if same_schema else []), F.lit(a).alias("_written"), F.lit(b).alias("_read"))
                 for df, a, b in ((w, 1, 0), (r, 0, 1))]
        rows = sides[0].unionAll(sides[1]).groupBy(*(w.columns if same_schema else [])).agg(
            F.sum("_written").alias("_written"), F.sum("_read").alias("_read"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        equal = F.count_if(F.col("_written") != F.col("_read")) == 0
        parts.append(rows.agg(total("_written").alias("rows_written"), total("_read").alias("rows_read"),
                              (equal & F.lit(same_schema)).alias("identical"))
                     .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "identical"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

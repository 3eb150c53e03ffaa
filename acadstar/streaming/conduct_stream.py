"""Conduct files ingested continuously as they land.

A Structured Streaming file source reads new conduct files from a landing
folder; `foreachBatch` adds the latest raw row per normalised (student, term)
of each micro-batch to a table, and readers of that table keep the row with the
greatest (file_name, line_no). A batch so costs what it holds, however large the
table has grown. The merge is associative and idempotent: stopping and
restarting from the checkpoint, re-delivering a file, or splitting files across
batches all end in the same fact table. The conduct fact is that table merged,
conformed and resolved; unresolved rows go to a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acadstar.operators.conform import conform_conduct
from acadstar.operators.dedup import latest_conduct
from acadstar.operators.facts import resolve_surrogate_keys
from acadstar.plans.warehouse import Warehouse
from acadstar.sources.tables import SCHEMAS, Bundle

LATEST = "conduct_latest_raw"
FACT = "fact_conduct_stream"
REJECTS = "conduct_rejects"


def _merge_batch(wh: Warehouse, batch: DataFrame) -> None:
    raw_cols = SCHEMAS["conduct"].fieldNames()
    # latest_conduct normalises the key and keeps the greatest (file_name, line_no) per key
    latest = latest_conduct(batch.select(*raw_cols)).select(
        "file_name", "line_no", F.col("raw_student_id").alias("student_id"), F.col("raw_term_id").alias("term_id"),
        *[c for c in raw_cols if c not in ("file_name", "line_no", "student_id", "term_id")])
    latest.write.mode("append").parquet(wh.path(LATEST))


def publish_fact(wh: Warehouse, keys: Bundle) -> DataFrame:
    """Merge and conform the rows of all batches, publish the resolved ones as the fact and the rest as rejects."""
    rows = wh.spark.read.schema(SCHEMAS["conduct"]).parquet(wh.path(LATEST))
    typed = wh.stage(FACT, resolve_surrogate_keys(conform_conduct(rows), keys), "resolved")
    wh.publish(REJECTS, typed.filter(F.col("reason").isNotNull()))
    return wh.publish(FACT, typed.filter(F.col("reason").isNull()).drop("reason"))


def run_conduct_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, keys: Bundle,
                       files_per_trigger: int = 4) -> DataFrame:
    """Process every file now in `landing` (Parquet files of raw conduct rows) and return the fact table.

    The file source records processed files in `checkpoint`, so a later call
    picks up only new files."""
    stream = (spark.readStream.schema(SCHEMAS["conduct"]).option("maxFilesPerTrigger", files_per_trigger)
              .option("recursiveFileLookup", "true")
              .parquet(landing))
    feed = stream.filter(~F.coalesce(F.col("file_name").contains("all"), F.lit(False)))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        if not batch.isEmpty():
            _merge_batch(wh, batch)

    q = (feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return publish_fact(wh, keys)

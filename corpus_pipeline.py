"""From raw documents to training batches, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. A stage's
result is written as Parquet under the shared checkpoint folder and read again
as the next one's `docs`, so a lost executor never sets a later stage back.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acadstar.llm import cotraining, host_rules, near_copies, near_lines, packing
from acadstar.session import materialize


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier holds fit for training. Null texts count as empty; repeats are judged alike."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", "source", "lang", "n_chars")
    return cotraining.classify(rows, labels, keep=("doc",)).where("kept").select("doc.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, given their host's record. Null and empty texts fail; repeats are judged alike."""
    return host_rules.drop_failing(docs)


def drop_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one. Those with nothing left go; null texts stay."""
    left = near_lines.drop_repeated_lines(docs).where("size(removed_lines) = 0 OR text RLIKE '[^ \\\\x09-\\\\x0D]'")
    new = F.col("doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return left.select(new.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Null and empty texts have no copies; repeated rows go."""
    return near_copies.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batch and place of every piece of every document left. Null and empty texts are in no batch; repeats are packed each time."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_fit),
    ("quality rules", keep_by_rules),
    ("line dedup", drop_line_repeats),
    ("near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; the packed batches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

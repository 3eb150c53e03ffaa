"""Pack documents into training batches with little padding.

A batch pads its pieces to one length. A histogram of all lengths is small
however large the corpus, so dynamic programming over it finds the bucket
boundaries with the least padding there is. Batches of a fixed token budget
then fill up inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acadstar.llm.text import words
from acadstar.session import materialize

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most `buckets` buckets with the least padding; counts[i] is the number of pieces of length i + 1."""
    sizes = np.flatnonzero(counts) + 1
    if not len(sizes):
        return []
    n = np.concatenate(([0], np.cumsum(counts[sizes - 1]))).astype(float)
    # Padded size of pieces i to j in one bucket; the total of real tokens is the same for every choice.
    cost = (n[None, 1:] - n[:-1, None]) * sizes[None, :]
    cost[np.tril_indices(len(sizes), -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(min(buckets, len(sizes)) - 1):
        total = np.concatenate(([np.inf], best[:-1]))[:, None] + cost
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    ends, at = [], len(sizes) - 1
    for cut in reversed(cuts):
        ends.append(at)
        at = cut[at] - 1
    return [int(sizes[i]) for i in reversed([*ends, at])]


def pieces(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """doc_id, start and length (in words) of every document, cut where it is longer than max_length."""
    return (docs.select("doc_id", F.size(words(F.col("text"))).alias("n"))
            .select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(max_length)))
                    .alias("start"))
            .select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(max_length)).alias("length")))


def pack(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """A row for every piece of every document: doc_id, start, length, padded_length, batch and place in the batch.

    Tokens are words. Batches are numbered from 0 in each padded_length and
    hold batch_tokens // padded_length pieces (one at least); only the last of
    a bucket may hold fewer. A document without words gets one piece of length
    0 and no batch (nulls). Repeated rows are packed as often as they come.
    """
    # The part a piece is written in bounds the number of rows that are sorted together.
    cut = materialize(pieces(docs, max_length).withColumn("part", F.spark_partition_id()), "packing")
    histogram = np.zeros(max_length, np.int64)
    for row in cut.where("length > 0").groupBy("length").count().collect():
        histogram[row["length"] - 1] = row["count"]
    ends = best_boundaries(histogram, buckets)
    if not ends:
        return cut.select("doc_id", "start", "length", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("padded_length", "int"), ("batch", "long"), ("place", "int"))])
    padded = F.lit(None).cast("int")
    for end in reversed(ends):
        padded = F.when(F.col("length") <= end, F.lit(end)).otherwise(padded)
    sized = cut.withColumn("padded_length", F.when(F.col("length") > 0, padded))
    parts = sized.groupBy("padded_length", "part").count()
    ahead = parts.select("padded_length", "part", (F.sum("count").over(
        Window.partitionBy("padded_length").orderBy("part")) - F.col("count")).alias("ahead"))
    local = F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("length", "doc_id", "start")) - 1
    ranked = sized.withColumn("local", local).join(
        ahead.withColumnsRenamed({"padded_length": "_padded", "part": "_part"}),
        F.col("padded_length").eqNullSafe(F.col("_padded")) & (F.col("part") == F.col("_part")))
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    rank = F.col("ahead") + F.col("local")
    return ranked.select(
        "doc_id", "start", "length", "padded_length", F.floor(rank / room).cast("long").alias("batch"),
        (rank % room).cast("int").alias("place"))

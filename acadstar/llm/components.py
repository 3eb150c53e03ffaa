"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node it can reach) for every node in the long columns a, b of `links`.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour. Rounds repeat until the links are stars; they stay
    tables throughout, and a round's minimum is taken before its shuffle, so a
    node with very many links is no burden.
    """
    # Written once: a round reads its links from several places.
    pairs = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        pairs = materialize(small, "components")
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state

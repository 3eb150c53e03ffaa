"""How far the sources of each language differ in their words, and which words set a source apart.

A term is a run of letters a-z (A-Z lower-cased) and characters beyond ASCII.
Each group, a source within a language, gives every common term of the
language a smoothed share of its words, in parts of a billion. The divergence of
two groups is the sum over terms of (p - q)^2 / (p + q), rounded down term by term.

A group is held as its sorted (term id, count) arrays, one for each block of
terms. The arrays of two bundles of groups meet in one task, where each
unordered pair is merged once for both directions. Only terms that a group has
are touched: those found on both sides, those on one side, and, by their number
alone, those that neither has.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.llm.text import LETTER_BYTES
from acadstar.session import materialize

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# What one merging task holds at a time: about this many terms for each of two bundles of groups.
BLOCK_TERMS = 1 << 17
BUNDLE_GROUPS = 16
# Terms that a counting task holds before it passes them on.
HELD_TERMS = 500_000

COUNTS = "lang string, source string, term string, count long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms, and documents that hold them, added up by group over many batches."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            holders = docs[lang, source]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(list(terms), pa.binary()).cast(pa.string()),
                "count": pa.array(list(terms.values()), pa.int64()),
                "docs": pa.array([holders[t] for t in terms], pa.int64())})
        counts.clear()
        docs.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = text.as_py().translate(LETTER_BYTES).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, count, lang_count and first (once per lang and term) of terms in enough documents."""
    term = Window.partitionBy("lang", "term")
    return (docs.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .withColumns({"lang_count": F.sum("count").over(term), "lang_docs": F.sum("docs").over(term),
                          "first": F.row_number().over(term.orderBy("source")) == 1})
            .where(F.col("lang_docs") >= min_docs)
            .select("lang", "source", "term", "count", "lang_count", "first"))


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a term, in parts of a billion."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 2)) div ({total} + 2 * {terms})")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same over an array, nine digits in three steps so that no product leaves 64 bits."""
    rest, made = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        made, rest = made * 1000 + rest // (total + 2 * terms), rest % (total + 2 * terms)
    return made + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Group:
    """One group's terms within a block, with their shares and the share of a term that it lacks."""

    def __init__(self, row: dict):
        self.source, self.block_terms = row["source"].as_py(), row["block_terms"].as_py()
        entries = row["entries"].values
        self.ids = entries.field("id").to_numpy()
        if row["terms"].as_py():
            made = shares(np.append(entries.field("count").to_numpy(), 0), row["total"].as_py(), row["terms"].as_py())
        else:
            made = np.ones(1, np.int64)
        self.p, self.lacking = made[:-1], made[-1]


def merged(x: Group, y: Group) -> int:
    """The divergence of two groups over a block of terms."""
    if len(x.ids) > len(y.ids):
        x, y = y, x
    if not len(y.ids):
        return x.block_terms * int(gap(x.lacking, y.lacking))
    # The shorter array gallops through the longer: numpy goes on from where the last search ended.
    at = np.minimum(np.searchsorted(y.ids, x.ids), len(y.ids) - 1)
    both = y.ids[at] == x.ids
    only_y = np.ones(len(y.ids), bool)
    only_y[at[both]] = False
    neither = x.block_terms - len(y.ids) - int((~both).sum())
    return (int(gap(x.p[both], y.p[at[both]]).sum()) + int(gap(x.p[~both], y.lacking).sum())
            + int(gap(x.lacking, y.p[only_y]).sum()) + neither * int(gap(x.lacking, y.lacking)))


def merge_bundles(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Each unordered pair of a group on the left and one on the right, priced once and given in both directions."""
    lang, a, b, _ = (k.as_py() for k in key)
    groups = lambda table: [Group({c: table.column(c)[i] for c in table.column_names}) for i in range(len(table))]
    others = groups(right)
    pairs = [(x.source, y.source, merged(x, y)) for x in groups(left) for y in others if a != b or x.source < y.source]
    pairs += [(y, x, value) for x, y, value in pairs]
    return pa.table({"lang": pa.array([lang] * len(pairs), pa.string()),
                     "source": pa.array([p[0] for p in pairs], pa.string()),
                     "item": pa.array([p[1] for p in pairs], pa.string()),
                     "value": pa.array([p[2] for p in pairs], pa.int64())})


def pair_divergences(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value for every two groups of a language.

    Takes lang, source, total and terms of each group, and the common terms.
    """
    most = groups.agg(F.max("terms")).first()[0] or 0
    blocks = math.ceil(most / BLOCK_TERMS) or 1
    ids = counts.where("first").select("lang", "term", F.monotonically_increasing_id().alias("id"))
    sizes = ids.groupBy("lang", (F.col("id") % blocks).cast("int").alias("block")).agg(F.count("*").alias("block_terms"))
    arrays = (counts.join(ids, ["lang", "term"]).groupBy("lang", "source", (F.col("id") % blocks).cast("int").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("entries")))
    bundles = groups.groupBy("lang").agg(F.ceil(F.count("*") / BUNDLE_GROUPS).cast("int").alias("bundles"))
    vectors = (
        groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .join(arrays, ["lang", "source", "block"], "left").join(sizes, ["lang", "block"], "left").join(bundles, "lang")
        .select("lang", "block", "source", "total", "terms", "bundles",
                F.coalesce("block_terms", F.lit(0).cast("long")).alias("block_terms"),
                F.coalesce("entries", F.array().cast("array<struct<id:bigint,count:bigint>>")).alias("entries"),
                F.pmod(F.xxhash64("source"), "bundles").cast("int").alias("own")))
    vectors = materialize(vectors, "divergence")
    key = ["lang", "a", "b", "block"]
    fields = ["source", "total", "terms", "block_terms", "entries"]
    left = vectors.select("lang", "block", *fields, F.col("own").alias("a"),
                          F.explode(F.sequence("own", F.col("bundles") - 1)).alias("b"))
    right = vectors.select("lang", "block", *fields, F.col("own").alias("b"),
                           F.explode(F.sequence(F.lit(0), "own")).alias("a"))
    merged_blocks = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        merge_bundles, "lang string, source string, item string, value long")
    return merged_blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, item (a term) and value of the terms that a group uses more than its language does."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    priced = (counts.join(groups, ["lang", "source"]).join(langs, "lang")
              .withColumns({"p": share("count", "total", "terms"), "q": share("lang_count", "lang_total", "terms")}))
    return priced.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def diverge(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part `pair` ranks for each source of a language all others by divergence;
    part `term` its top terms. Equal values rank by item, in byte order.

    Takes text, lang and source; nulls are empty strings, and other columns
    play no part. Repeated rows count each time. Groups without terms take
    part; a language whose terms are all rare has pairs of value 0. An empty
    table gives an empty one.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(common_terms(docs, min_docs), "divergence")
    sizes = counts.groupBy("lang").agg(F.count_if("first").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    groups = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", number("total"), number("terms")), "divergence")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumns({"rank": F.row_number().over(order), "part": F.lit(part)})
    return (ranked(pair_divergences(groups, counts), "pair")
            .unionByName(ranked(telling_terms(groups, counts), "term").where(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))

"""Near copies of documents, found with an LSH forest over MinHash signatures.

A document's set holds its distinct five-word shingles. Documents with equal
sets form one class, which its smallest id stands for. Every class has a
signature of minima; each tree of the forest sorts the classes by the
signature read from another place. Classes next to each other in a tree have
the longest common prefix, and are candidates from a prefix of three on. In a
sparse region all classes meet; in a crowded one, where thousands share the
prefix, the order goes deeper and only the closest neighbours meet at first.
Signatures then rule out most candidates, and the full sets decide.

Neighbours alone hold a crowd of near copies together, but can miss a class at
its edge. So in crowded regions, classes that no links join yet meet once more:
those outside the region's largest group are held against all others there, in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.llm.components import smallest_reachable
from acadstar.llm.text import mix, shingle_sets
from acadstar.session import materialize

MIN_PERCENT = 75
TREES = 24
PREFIX = 3
MINIMA = TREES * PREFIX
# A region with more classes than this is crowded.
REGION = 16
# In crowded regions a class first meets this many followers in each tree.
CROWDED_STEPS = 2
# Classes in a block of a crowded region, on average.
BLOCK = 128
# Candidates whose signatures agree less than this (four standard errors below the limit) can't be links.
MIN_AGREEING = int(MINIMA * (MIN_PERCENT / 100 - 4 * (0.75 * 0.25 / MINIMA) ** 0.5))
_FACTORS = np.random.default_rng(7).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The signature of one set: the least value under each of MINIMA hash functions."""
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 2000):
        part = (shingles[at:at + 2000, None] * _FACTORS) >> np.uint64(32)
        np.minimum(out, part.min(axis=0), out=out)
    return out.astype(np.uint32)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, sets in shingle_sets(batch.column("text")):
            ids = batch.column("doc_id").slice(at, len(sets))
            key = [(int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s), initial=np.uint64(0)))) for s in sets]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([a.to_bytes(8) + b.to_bytes(8) if len(s) else None for (a, b), s in zip(key, sets)], pa.binary()),
                pa.array([minima(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "signature"])


def tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and tree: the region (hash of tree and prefix) and the next four minima, to sort by."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, MINIMA)
        turned = np.concatenate((signature, signature[:, :PREFIX + 4]), axis=1).astype(np.uint64)
        for tree in range(TREES):
            values = turned[:, tree * PREFIX:]
            region = np.full(n, tree, np.uint64)
            for i in range(PREFIX):
                region = mix(region * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
            deeper = np.zeros(n, np.uint64)
            for i in range(PREFIX, PREFIX + 4):
                deeper = (deeper << np.uint64(16)) | (values[:, i] & np.uint64(0xFFFF))
            yield pa.RecordBatch.from_arrays([
                pa.array(region.view(np.int64)), pa.array(deeper.view(np.int64)), batch.column("class_id"),
                batch.column("n_shingles")], ["region", "deeper", "class_id", "n_shingles"])


def neighbour_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among sorted tree rows; the last REGION rows of a batch meet those of the next."""
    names = ("region", "class_id", "n_shingles")
    held = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in names]
        old = 0 if held is None else len(held[0])
        region, ids, n = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        held = [x[-REGION:] for x in (region, ids, n)]
        starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        crowded = np.repeat(np.diff(np.append(starts, len(region))), np.diff(np.append(starts, len(region)))) > REGION
        found = []
        for step in range(1, min(REGION, len(region) - 1) + 1):
            later = np.arange(max(step, old), len(region))
            first = later - step
            meet = (region[first] == region[later]) & (~crowded[later] | (step <= CROWDED_STEPS))
            meet &= 100 * np.minimum(n[first], n[later]) >= MIN_PERCENT * np.maximum(n[first], n[later])
            found.append(np.stack((ids[first[meet]], ids[later[meet]])))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])


def agreeing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, MINIMA) for c in "xy")
            keep = pa.array((x == y).sum(axis=1) >= MIN_AGREEING)
            yield batch.select(["a", "b"]).filter(keep)


def confirmed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are as similar as a link asks."""
    for batch in batches:
        sets = {c: [s for _, part in shingle_sets(batch.column(c)) for s in part] for c in "xy"}
        keep = []
        for x, y in zip(sets["x"], sets["y"]):
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(common > 0 and 100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def brief_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures cut down to one byte for each minimum."""
    for batch in batches:
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
        brief = signature.astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([
            batch.column("class_id"), batch.column("n_shingles"),
            pa.array([brief[i:i + MINIMA] for i in range(0, len(brief), MINIMA)], pa.binary())],
            ["class_id", "n_shingles", "brief"])


def block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates between the classes of two blocks that belong to different groups."""
    def fields(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        rows = block.values
        return (*(rows.field(i).to_numpy() for i in range(3)),
                np.frombuffer(b"".join(rows.field(3).to_pylist()), np.uint8).reshape(-1, MINIMA))

    for batch in batches:
        found = [np.zeros((2, 0), np.int64)]
        for x, y in zip(batch.column("x"), batch.column("y")):
            (ids, group, n, brief), (ids_y, group_y, n_y, brief_y) = fields(x), fields(y)
            meet = group[:, None] != group_y
            meet &= 100 * np.minimum(n[:, None], n_y) >= MIN_PERCENT * np.maximum(n[:, None], n_y)
            at, at_y = np.nonzero(meet)
            near = np.count_nonzero(brief[at] == brief_y[at_y], axis=1) >= MIN_AGREEING
            found.append(np.stack((ids[at[near]], ids_y[at_y[near]])))
        pairs = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])


def forest(classes: DataFrame) -> DataFrame:
    return classes.select("class_id", "n_shingles", "signature").mapInArrow(
        tree_batches, "region long, deeper long, class_id long, n_shingles long")


def neighbours(classes: DataFrame) -> DataFrame:
    """Candidates (a, b): classes close to each other in a tree, with signatures that agree enough."""
    near = (forest(classes).repartition("region").sortWithinPartitions("region", "deeper", "class_id")
            .mapInArrow(neighbour_batches, "a long, b long").where("a <> b").distinct())
    signed = classes.select("class_id", "signature")
    return (near.join(signed.toDF("a", "x"), "a").join(signed.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(agreeing_batches, "a long, b long"))


def strangers(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates (a, b) in crowded regions between classes of different `groups` (node, component).

    A block meets another as one row under that block's own key, so a region
    with very many classes is spread over all tasks.
    """
    trees = forest(classes).select("region", "class_id")
    crowded = trees.groupBy("region").count().where(F.col("count") > REGION).select("region")
    members = materialize(
        trees.join(crowded, "region").join(groups, F.col("class_id") == F.col("node"), "left")
        .select("region", "class_id", F.coalesce("component", "class_id").alias("group")), "near-copies")
    mixed = (members.groupBy("region", "group").count().groupBy("region")
             .agg(F.sum("count").alias("size"), F.max_by("group", "count").alias("largest"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("region", "largest", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    brief = classes.select("class_id", "n_shingles", "signature").mapInArrow(
        brief_batches, "class_id long, n_shingles long, brief binary")
    placed = (members.join(mixed, "region").join(brief, "class_id")
              .withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks"))
              .withColumn("row", F.struct("class_id", "group", "n_shingles", "brief")))
    others = placed.groupBy("region", "block").agg(F.collect_list("row").alias("y"))
    outside = (placed.where("group <> largest").groupBy("region", "blocks", "block").agg(F.collect_list("row").alias("x"))
               .select("region", "x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))
    return outside.join(others, ["region", "block"]).select("x", "y").mapInArrow(block_batches, "a long, b long").distinct()


def confirmed(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """The candidates that full texts confirm as links."""
    likely = materialize(candidates, "near-copies")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "near-copies")
    return (likely.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(confirmed_batches, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (doc_id = component_id) of every row of `docs`.

    component_id is the smallest doc_id that links lead to. A null, empty or
    blank text has no shingles and no links; a text of one to four words has
    its whole word sequence as its one shingle. Rows that share a doc_id count
    as one document. A row without a doc_id is its own document: its
    component_id is null and it is kept. Other columns play no part.
    """
    sketched = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, set_key binary, signature binary"), "near-copies")
    known = sketched.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # Equal sets have equal signatures, so any will do.
    classes = materialize(known.groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "near-copies")
    members = known.select("doc_id", "set_key").join(classes.select("set_key", "class_id"), "set_key")
    copies = members.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = smallest_reachable(confirmed(neighbours(classes), docs))
    late = confirmed(strangers(classes, groups), docs)
    found = smallest_reachable(groups.toDF("a", "b").unionByName(late).unionByName(copies))
    return (sketched.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all columns of `docs`, whatever their names.

    A row that repeats both doc_id and text goes too. Different texts under one
    id all stay or go with it; rows without an id stay.
    """
    gone = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("id"),
                       F.sha2("text", 256).alias("digest"))
    stay = rows.join(gone, F.col("id") == F.col("gone"), "left_anti")
    nameless = stay.where("id IS NULL")
    return stay.where("id IS NOT NULL").dropDuplicates(["id", "digest"]).unionByName(nameless).select("doc.*")

"""Nearest vectors by one-bit codes of randomly rotated vectors.

A vector is turned by a fixed random rotation and kept as one bit for each
dimension, with two correction scalars: its length and how well the bits
follow it. From these the inner product with a query is estimated, with a
bound on the error. The best estimates are measured exactly first; then so is
every vector whose bound leaves it a chance to be nearer.

Queries meet all rows, in blocks of both: the codes cut the cost of a pair,
and no index has to guess where a neighbour lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.session import materialize

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
# An estimate that is off by more standard deviations than this may cost a neighbour.
DEVIATIONS = 3.0
# The exact distances of this many times k best estimates set the first limit.
FIRST_LOOK = 4


@cache
def rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the packed bits, length and fit (inner product of the unit vector with its code) of each vector."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for dim in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dim))
            vectors = matrix(part.column("vector"))
            turned = vectors @ rotation(int(dim))
            length = np.sqrt((vectors**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([
                *part.columns, pa.array(map(bytes, np.packbits(turned > 0, axis=1)), pa.binary()), pa.array(length),
                pa.array(np.abs(turned).sum(axis=1) / np.sqrt(dim) / length)], [*part.schema.names, "code", "length", "fit"])


def nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one block for each of its queries, by exact distance."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        wanted, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        targets, vectors = matrix(queries["vector"]), matrix(rows["vector"])
        dim = vectors.shape[1]
        packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=dim).astype(np.float32) * 2 - 1
        length, fit = rows["length"].to_numpy(), rows["fit"].to_numpy()
        error = DEVIATIONS * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / max(dim - 1, 1))
        sizes = np.sqrt((targets**2).sum(axis=1))
        products = ((targets @ rotation(dim)).astype(np.float32) @ signs.T) / np.sqrt(dim)
        for i, query in enumerate(wanted):
            # Squared distances: the estimate, and the least that its error leaves possible.
            base = length**2 + sizes[i]**2
            guess = base - 2 * length * products[i] / fit
            guess[ids == query] = np.inf
            least = guess - 2 * length * sizes[i] * error
            first = np.argpartition(guess, min(FIRST_LOOK * k, len(ids)) - 1)[:FIRST_LOOK * k]
            exact = ((vectors[first] - targets[i])**2).sum(axis=1)
            exact[ids[first] == query] = np.inf
            limit = np.partition(exact, k - 1)[k - 1] if len(exact) >= k else np.inf
            near = np.flatnonzero((least <= limit) & (ids != query))
            score = np.sqrt(((vectors[near] - targets[i])**2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append((np.full(len(best), query), ids[near[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components and with one that is not zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's k nearest other vectors.

    Takes vec_id and vector; `is_query` picks the queries among the rows. Ties
    go to the smaller vec_id. Vectors that are null, zero or hold a null or
    non-finite component, and rows without an id, take no part; vectors of
    different dimension never meet. Repeated rows count once; an id with
    several vectors counts by its nearest.
    """
    coded = materialize(
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct()
        .mapInArrow(code_batches, "vec_id long, vector array<double>, is_query boolean, code binary, length double, "
                                  "fit double"), "nearest")
    n, asked = coded.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    spread = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dim = F.size("vector").alias("dim")
    rows = coded.select("vec_id", "vector", "code", "length", "fit", dim, spread(blocks, 1).alias("block"),
                        every(query_blocks).alias("query_block"))
    queries = coded.where("is_query").select("vec_id", "vector", dim, spread(query_blocks, 2).alias("query_block"),
                                             every(blocks).alias("block"))
    keys = ["dim", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda q, r: nearest_in_block(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

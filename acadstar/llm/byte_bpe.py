"""Byte-level BPE: encode texts to token ids and decode ids to bytes, as DuckDB queries inside each task.

Spark spreads the texts over tasks. A task splits its texts into pre-tokens
and gives those it has not met yet to one recursive query: every row is a
symbol at a position of a pre-token; each step joins neighbouring symbols
with the merge table, contracts the leftmost pair of lowest rank per
pre-token, and ends when no pair is left. Decoding joins ids with the
vocabulary and puts the pieces together in order of position.

Prose repeats its words, so both directions keep what they have worked out
for as long as the worker process lives: the KEPT latest entries, and those of
the KEPT before them that are still in use.

A very long pre-token, such as an encoded image, is worked out in overlapping
windows. Two windows are joined where they agree on the symbols on both sides
of a cut: byte-pair encoding is settled by neighbouring symbols, so the whole
is what the pre-token gives in one piece. Where windows never agree, wider ones
take their place, up to the whole pre-token.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from acadstar.llm.text import byte_steps

# White space as Unicode defines it; the control characters 0x1C-0x1F are not part of it.
WHITE = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + WHITE + r"\p{L}\p{N}]+|["
             + WHITE + r"]+(?![^" + WHITE + r"])|[" + WHITE + "]+")
# Rows that the steps of one recursive query may add up to, at most.
ROWS_PER_QUERY = 8_000_000
KEPT = 300_000
# Bytes of the first windows of a long pre-token. Half of it is a multiple of 2, 3 and 4, as are the bytes of a character.
WINDOW = 192

# place: the pre-token's number in the upper 32 bits, the position in the lower ones. pair: two symbols, likewise.
ENCODE_SQL = """
WITH RECURSIVE step(round, place, sym) AS (
  SELECT 0, place, sym FROM symbols
  UNION ALL
  (WITH near AS (
     SELECT *, lead(place) OVER w AS next, lead(sym) OVER w AS following, lag(place) OVER w AS before
     FROM step WINDOW w AS (ORDER BY place)),
   best AS (
     SELECT place >> 32 AS word, min(merged::BIGINT << 32 | (place & 4294967295)) AS best
     FROM near JOIN merges ON pair = (sym::BIGINT << 32 | following)
     WHERE next >> 32 = place >> 32 GROUP BY word),
   pick AS (SELECT word, word << 32 | (best & 4294967295) AS chosen, (best >> 32)::INTEGER AS merged FROM best)
   SELECT round + 1, place, CASE WHEN place = chosen THEN merged ELSE sym END
   FROM near JOIN pick ON word = place >> 32 WHERE before IS DISTINCT FROM chosen)
)
SELECT word, list(sym ORDER BY place) AS ids
FROM step JOIN (SELECT place >> 32 AS word, max(round) AS last FROM step GROUP BY word)
  ON word = place >> 32 AND round = last
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT run, list(piece ORDER BY pos) AS pieces
FROM ids JOIN vocabulary USING (id) GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (about a megabyte), which go to every task with the operator's code."""
    with open(path, "rb") as f:
        return f.read()


class Recent(dict):
    """Worked-out entries: the latest KEPT, and behind them the KEPT before those."""

    def __init__(self):
        self.older = {}

    def missing(self, keys: set) -> list:
        """Those of `keys` that have to be worked out; afterwards, and once those are added, all are here."""
        absent = keys - self.keys()
        if len(self) + len(absent) > KEPT:
            self.older = dict(self)
            self.clear()
            absent = keys
        found = absent & self.older.keys()
        self.update((k, self.older[k]) for k in found)
        return list(absent - found)


class Codec:
    """A worker's merge table, vocabulary and the pre-tokens it has worked out. Lists of ids are int32 bytes here."""

    def __init__(self, rank_file: bytes):
        import duckdb

        lines = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_to_id = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.id_bytes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.id_bytes[list(self.ranks.values())] = [len(t) for t in self.ranks]
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        pair, merged = zip(*pairs) if pairs else ((), ())
        self.db = duckdb.connect(config={"threads": 1})
        for name, table in (
                ("merges", pa.table({"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int32())})),
                ("vocabulary", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "piece": list(self.ranks)}))):
            self.db.register("given", table)
            self.db.sql("SELECT * FROM given").create(name)
            self.db.unregister("given")
        self.split = regex.compile(PRE_TOKEN)
        self.spaced = regex.compile(f"[{WHITE}] | [{WHITE}]|\0")
        self.opens_run = np.zeros(len(self.id_bytes), bool)
        self.opens_run[[r for t, r in self.ranks.items() if t[:1] == b" "]] = True
        self.chunk_ids = Recent()
        self.run_bytes = Recent()

    def run(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.db.register(name, table)
        out = self.db.sql(sql).to_arrow_table()
        for name in tables:
            self.db.unregister(name)
        return out

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, by the recursive query."""
        out = []
        rows = np.cumsum([len(w) ** 2 for w in words]) // ROWS_PER_QUERY
        cuts = [0, *(np.flatnonzero(np.diff(rows)) + 1).tolist(), len(words)]
        for part in (words[a:b] for a, b in zip(cuts, cuts[1:]) if b > a):
            size = np.array([len(w) for w in part])
            start = np.cumsum(size) - size
            table = self.run(ENCODE_SQL, symbols=pa.table({
                "place": np.arange(size.sum()) + np.repeat((np.arange(len(size)) << 32) - start, size),
                "sym": self.bytes_to_id[np.frombuffer(b"".join(part), np.uint8)]}))
            out += slices(table["ids"], lambda ids: (ids.to_numpy().tobytes(), np.arange(len(ids) + 1) * 4))
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one long word, from windows that overlap by half."""
        width = WINDOW
        while width < len(word):
            step = width // 2
            starts = range(0, len(word) - step, step)
            parts = [np.frombuffer(i, np.int32) for i in self.merge([word[s:s + width] for s in starts])]
            cuts = [s + np.cumsum(self.id_bytes[p])[:-1] for s, p in zip(starts, parts)]
            out, since = [], 0
            for left, right, x, y in zip(parts, parts[1:], cuts, cuts[1:]):
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                agree = np.flatnonzero((left[i] == right[j]) & (left[i + 1] == right[j + 1]))
                if not len(agree):
                    break
                out.append(left[since:i[agree[0]] + 1])
                since = j[agree[0]] + 1
            else:
                return np.concatenate([*out, parts[-1][since:]]).tobytes()
            width *= 2
        return self.merge([word])[0]

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that encode alone as they do in place: cut before single spaces, else by pre-token."""
        if self.spaced.search(text):
            return self.split.findall(text)
        parts = text.replace(" ", "\0 ").split("\0")
        return parts[1:] if parts[0] == "" else parts

    def encode(self, texts: list[str]) -> pa.Array:
        parts = [self.chunks(t) for t in texts]
        fresh = self.chunk_ids.missing(set().union(*parts))
        if fresh:
            pieces = [[w.encode() for w in self.split.findall(c)] for c in fresh]
            words = {w for p in pieces for w in p}
            short = [w for w in words if len(w) <= WINDOW]
            ids = dict(zip(short, self.merge(short)))
            ids.update((w, self.merge_long(w)) for w in words if len(w) > WINDOW)
            self.chunk_ids.update((c, b"".join([ids[w] for w in p])) for c, p in zip(fresh, pieces))
        rows = [b"".join(map(self.chunk_ids.__getitem__, p)) for p in parts]
        offsets = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each id list; ids are looked up in runs, each of which starts at a token with a leading space."""
        values = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        edges = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
        opens = self.opens_run[values]
        opens[edges[:-1][edges[:-1] < len(values)]] = True
        cuts = np.append(np.flatnonzero(opens), len(values))
        raw, at = values.tobytes(), (cuts * 4).tolist()
        runs = [raw[a:b] for a, b in zip(at, at[1:])]
        fresh = self.run_bytes.missing(set(runs))
        if fresh:
            size = np.array([len(r) // 4 for r in fresh])
            table = self.run(DECODE_SQL, ids=pa.table({
                "run": np.repeat(np.arange(len(size), dtype=np.int32), size),
                "pos": np.arange(size.sum(), dtype=np.int64),
                "id": np.frombuffer(b"".join(fresh), np.int32)}))
            self.run_bytes.update(zip(fresh, slices(table["pieces"], lambda pieces: (
                pieces.buffers()[2].to_pybytes(),
                np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1, 4 * pieces.offset)))))
        texts = list(map(self.run_bytes.__getitem__, runs))
        first = np.searchsorted(cuts[:-1], edges).tolist()
        return pa.array([b"".join(texts[a:b]) for a, b in zip(first, first[1:])], pa.large_binary())


def slices(lists: pa.ChunkedArray, flat: Callable[[pa.Array], tuple[bytes, np.ndarray]]) -> list[bytes]:
    """The bytes of each list, given how its values lie in one run of bytes: the run, and where each value starts."""
    out = []
    for chunk in lists.chunks:
        data, places = flat(chunk.flatten())
        at = places[np.append(0, np.cumsum(chunk.value_lengths().to_numpy()))].tolist()
        out += [data[a:b] for a, b in zip(at, at[1:])]
    return out


@lru_cache(maxsize=1)
def worker_codec(rank_file: bytes) -> Codec:
    """The worker process's codec, which its later tasks go on using."""
    return Codec(rank_file)


def round_trip_batches(batches: Iterator[pa.RecordBatch], rank_file: bytes, keys: list[str], encode: bool,
                       decode: bool) -> Iterator[pa.RecordBatch]:
    """Keys, then token_ids and/or decoded, for the batch column `text` or `token_ids`."""
    for batch in batches:
        codec = worker_codec(rank_file)
        kept = [batch.column(k) for k in keys]
        source = batch.column("text" if encode else "token_ids")
        steps = [(at, len(o) - 1) for at, _, o in byte_steps(source)] if encode else [
            (i, min(500, len(source) - i)) for i in range(0, len(source), 500)]
        for at, n in steps:
            part = source.slice(at, n)
            made = {}
            if encode:
                part = codec.encode([t or "" for t in part.to_pylist()])
                made["token_ids"] = part
            if decode:
                made["decoded"] = codec.decode(part).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(k.slice(at, n) for k in kept), *made.values()], [*keys, *made])


def encode(docs: DataFrame, rank_file: bytes, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every whole text: `keys` and token_ids array<int>. Null and empty texts have no ids."""
    schema = docs.select(*keys).schema.add("token_ids", ArrayType(IntegerType()))
    return docs.select(*keys, "text").mapInArrow(
        lambda b: round_trip_batches(b, rank_file, list(keys), True, False), schema)


def decode(tokens: DataFrame, rank_file: bytes, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The bytes that lists of ids stand for: `keys` and decoded binary. A null list decodes to no bytes."""
    schema = tokens.select(*keys).schema.add("decoded", "binary")
    return tokens.select(*keys, "token_ids").mapInArrow(
        lambda b: round_trip_batches(b, rank_file, list(keys), False, True), schema)


def encode_and_decode(docs: DataFrame, rank_file: bytes, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Both directions in one pass over the texts: `keys`, token_ids and the bytes decoded from them."""
    schema = docs.select(*keys).schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "binary")
    return docs.select(*keys, "text").mapInArrow(
        lambda b: round_trip_batches(b, rank_file, list(keys), True, True), schema)


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))

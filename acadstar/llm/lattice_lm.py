"""Language-model scores of documents from a subword lattice.

A public merge vocabulary gives the pieces. It ranks them but has no
probabilities, so they start from weights that fall as one over the rank. A
word can be cut into pieces in many ways; its probability is the sum over all
of them, found by a forward recursion in log space. A word that training
documents hold has one more way: as a piece of its own. How much that way
weighs follows from how often training meets new words. A text is its words,
each opened by the space mark, and one end token, so its score is the sum of
theirs.

From those weights, the pieces' own probabilities are fitted to the distinct
words of the training documents by expected counts over the same lattice. A
plain word-unigram score is given beside it, for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from acadstar.session import materialize

SPACE_MARK = "▁"
FITTING_ROUNDS = 2
# Word counts sent along with the scoring code; rarer words are looked up by a join.
COMMON_WORDS = 100_000
WORDS_AT_ONCE = 300_000
CHARS_AT_ONCE = 400_000
RARE = ArrayType(StructType().add("word", "binary").add("n", "long").add("spelt", "double"))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def fold(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased. Bytes split exactly at the space and the controls 0x09-0x0D."""
    return text.encode().lower().split() if text else []


class Lattice:
    """Pieces of a vocabulary with their log probabilities, natural base. The last entry: a byte outside them."""

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.log_p = log_p
        points = [np.array([ord(c) for c in p], np.uint64) for p in pieces]
        self.longest = max(map(len, points), default=1)
        keys = np.zeros(len(points), np.uint64)
        for i, p in enumerate(points):
            for c in p.tolist():
                keys[i] = np.uint64((int(keys[i]) * int(_BASE) + c + 1) % 2**64)
        self.keys, self.unknown = keys, len(pieces)
        # Direct-address tables under different hashes of the key; what collides in one goes to the next.
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        rest, factor = np.arange(len(keys)), 0xD6E8FEB86659FD93
        while len(rest):
            slots = np.full(1 << 22, -1, np.int32)
            at = (keys[rest] * np.uint64(factor)) >> np.uint64(42)
            slots[at] = rest
            self.tables.append((np.uint64(factor), slots))
            rest, factor = rest[slots[at] != rest], factor * 0xA0761D6478BD642F % 2**64

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        for factor, slots in self.tables:
            at = slots[(keys * factor) >> np.uint64(42)]
            hit = (at >= 0) & (self.keys[at] == keys)
            found[hit] = at[hit]
        return found

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Edges of all words' lattices (end position, length, piece, weight), sorted by end, and where words begin.

        Positions run through all words; each word has one more position than characters.
        """
        sizes = np.array([len(w) for w in words])
        begins = np.concatenate(([0], np.cumsum(sizes + 1)))
        points = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
        room = np.repeat(begins[1:] - 1, sizes + 1) - np.arange(len(points))
        keys, ends, lengths, pieces = np.zeros(len(points), np.uint64), [], [], []
        single = np.zeros(len(points), bool)
        for n in range(1, self.longest + 1):
            starts = np.flatnonzero(room >= n)
            if not len(starts):
                break
            keys[starts] = keys[starts] * _BASE + points[starts + n - 1] + np.uint64(1)
            piece = self.find(keys[starts])
            hit = piece >= 0
            if n == 1:
                single[starts[hit]] = True
            ends.append(starts[hit] + n)
            lengths.append(np.full(hit.sum(), n))
            pieces.append(piece[hit])
        # A character that is no piece of its own counts as its UTF-8 bytes.
        odd = np.flatnonzero(~single & (room >= 1))
        ends.append(odd + 1)
        lengths.append(np.ones(len(odd), int))
        pieces.append(np.full(len(odd), self.unknown))
        ends, lengths, pieces = (np.concatenate(x) for x in (ends, lengths, pieces))
        weights = self.log_p[pieces].copy()
        n_bytes = 1 + (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
        weights[len(weights) - len(odd):] *= n_bytes[odd]
        return ends, lengths, pieces, weights, begins

    def forward(self, words: list[str], with_uses: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word and, if asked for, the expected uses of each piece in them."""
        ends, lengths, pieces, weights, begins = self.edges(words)
        place = ends - begins[np.searchsorted(begins, ends, "right") - 1]
        log_sum = np.full(begins[-1], -np.inf)
        log_sum[begins[:-1]] = 0

        def steps(target: np.ndarray, at: np.ndarray, source: np.ndarray, level: np.ndarray, down: bool) -> None:
            """Add up edges level by level; edges of one level that share a target lie together."""
            order = np.lexsort((at, -level if down else level))
            at, source, level, w = at[order], source[order], level[order], weights[order]
            cuts = np.flatnonzero(np.concatenate(([True], level[1:] != level[:-1], [True])))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                value = target[source[a:b]] + w[a:b]
                first = np.flatnonzero(np.concatenate(([True], at[a + 1:b] != at[a:b - 1])))
                top = np.maximum.reduceat(value, first)
                spread = np.repeat(top, np.diff(np.append(first, b - a)))
                target[at[a:b][first]] = top + np.log(np.add.reduceat(np.exp(value - spread), first))

        steps(log_sum, ends, ends - lengths, place, False)
        total = log_sum[begins[1:] - 1]
        if not with_uses:
            return total, None
        rest = np.full(begins[-1], -np.inf)
        rest[begins[1:] - 1] = 0
        steps(rest, ends - lengths, ends, place - lengths, True)
        word = np.searchsorted(begins, ends, "right") - 1
        uses = np.exp(log_sum[ends - lengths] + weights + rest[ends] - total[word])
        return total, np.bincount(pieces, uses, self.unknown + 1)

    def of_words(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, space mark included."""
        out = np.zeros(len(words))
        for part in runs(words):
            out[part] = self.forward([SPACE_MARK + words[i].decode() for i in part])[0]
        return out


def runs(words: list[bytes]) -> Iterator[np.ndarray]:
    """Numbers of words, in runs of about CHARS_AT_ONCE characters of similar length."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    run = np.cumsum(sizes[order] + 2) // CHARS_AT_ONCE
    yield from (x for x in np.split(order, np.flatnonzero(np.diff(run)) + 1) if len(x))


def read_vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a vocabulary file and their starting log probabilities.

    Scores of a merge vocabulary are ranks below zero; they stand for
    probabilities that fall as one over the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = [i for i in range(model.piece_size())
               if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    weight = 1 / (10 - np.array([model.get_score(i) for i in numbers]))
    log_p = np.log(np.append(weight, weight.min()))
    return [model.id_to_piece(i) for i in numbers], log_p - np.log(np.exp(log_p).sum())


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, passed on whenever a task has gathered WORDS_AT_ONCE of them."""
    seen: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                           ["word", "n"])
        seen.clear()
        return batch
    for batch in batches:
        for text in batch.column("text"):
            seen.update(fold(text.as_py()))
            if len(seen) > WORDS_AT_ONCE:
                yield flush()
    yield flush()


def use_batches(batches: Iterator[pa.RecordBatch], pieces: list[str], log_p: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Expected uses of each piece in a task's words."""
    lattice, total = Lattice(pieces, log_p), np.zeros(len(log_p))
    for batch in batches:
        words = batch.column("word").to_pylist()
        for part in runs(words):
            total += lattice.forward([SPACE_MARK + words[i].decode() for i in part], True)[1]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "uses"])


def fit_pieces(counts: DataFrame, pieces: list[str], log_p: np.ndarray,
               rounds: int = FITTING_ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces after some rounds of expected counts over all distinct words."""
    for _ in range(rounds):
        now = log_p
        uses = np.full(len(log_p), 0.5)
        for row in (counts.mapInArrow(lambda b: use_batches(b, pieces, now), "piece long, uses double")
                    .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()):
            uses[row["piece"]] += row["uses"]
        log_p = np.log(uses / uses.sum())
    return log_p


def score_batches(batches: Iterator[pa.RecordBatch], pieces: list[str], log_p: np.ndarray,
                  common: dict[bytes, tuple[float, float]], known_share: float, keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Per text: tokens, known tokens and both scores of its common words, and its rarer words with their lattice score.

    common: of each common word the share of training tokens and the base score.
    """
    lattice, known = Lattice(pieces, log_p), {}
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts = [Counter(fold(t)) for t in part.column("text").to_pylist()]
            fresh = {w for t in texts for w in t if w not in known}
            if len(known) + len(fresh) > 2 * WORDS_AT_ONCE:
                known.clear()
                fresh = {w for t in texts for w in t}
            fresh = list(fresh)
            own = np.array([common.get(w, (0.0, 0.0))[0] for w in fresh])
            log_10 = np.logaddexp(np.log(np.maximum(known_share * own, 1e-300)),
                                  np.log(1 - known_share) + lattice.of_words(fresh)) / np.log(10)
            known.update(zip(fresh, log_10.tolist()))
            rows = []
            for t in texts:
                rare = [{"word": w, "n": n, "spelt": known[w]} for w, n in t.items() if w not in common]
                usual = [(known[w], common[w][1], n) for w, n in t.items() if w in common]
                rows.append((sum(t.values()) + 1, sum(n for *_, n in usual), sum(s * n for s, _, n in usual),
                             sum(b * n for _, b, n in usual), rare))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                     pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64()), ("spelt", pa.float64())])))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in keys), *(pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))],
                [*keys, "n_tokens", "common_tokens", "common_score", "common_base", "rare"])


def score(docs: DataFrame, vocabulary: tuple[list[str], np.ndarray], held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Rows where `held_out` is false or null are learnt from. score is the log10
    probability of the text under the lattice, base_score under smoothed word
    counts. A null, empty or blank text is its end token alone. Repeated rows
    are learnt from and scored as often as they come.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = marked.where("NOT held_out")
    counts = materialize(training.select("text").mapInArrow(count_batches, "word binary, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "lattice")
    texts = training.count()
    words, distinct, once = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    total, kinds = words + texts, distinct + (texts > 0)
    scale = float(total + 0.5 * (kinds + 1))
    # Words met once tell how likely the next word is a new one; half a word more keeps both ways open.
    known_share = 1 - (once + 0.5) / (total + 1)
    # The least power of two that at most COMMON_WORDS words reach.
    sizes = {r["size"]: r["count"] for r in
             counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect()}
    least = 2**next(s for s in range(64) if sum(c for size, c in sizes.items() if size >= s) <= COMMON_WORDS)
    frequent = counts.where(F.col("n") >= least).toArrow()
    n = frequent["n"].to_numpy()
    common = dict(zip(frequent["word"].to_pylist(), zip((n / max(total, 1)).tolist(), np.log10((n + 0.5) / scale).tolist())))

    pieces, log_p = vocabulary
    fitted = fit_pieces(counts, pieces, log_p)
    scored = materialize(marked.mapInArrow(
        lambda b: score_batches(b, pieces, fitted, common, known_share, ["doc_id", "held_out"]),
        docs.select("doc_id").schema.add("held_out", "boolean").add("n_tokens", "long").add("common_tokens", "long")
        .add("common_score", "double").add("common_base", "double").add("rare", RARE))
        .withColumn("row", F.monotonically_increasing_id()), "lattice")
    seen = F.coalesce(F.col("c"), F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*")
            .join(counts.where(F.col("n") < least).select("word", F.col("n").alias("c")), "word", "left")
            .groupBy("row").agg(
                F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("rare_tokens"),
                F.sum(F.col("n") * F.when(seen == 0, F.col("spelt")).otherwise(
                    F.log10(known_share / max(total, 1) * seen + F.pow(F.lit(10.0), "spelt")))).alias("rare_score"),
                F.sum(F.col("n") * F.log10((seen + 0.5) / scale)).alias("rare_base")))
    end = np.log10(max(known_share * texts, 0.5) / max(total, 1)), np.log10((texts + 0.5) / scale)
    both = lambda name, last: F.col(f"common_{name}") + F.coalesce(f"rare_{name}", F.lit(0)) + F.lit(last)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("tokens", int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), both("base", float(end[1])).alias("base_score"),
        both("score", float(end[0])).alias("score"))

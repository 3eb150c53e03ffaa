"""A classifier of documents that are fit for training, co-trained on two views.

One classifier sees only the text: its distinct words and how it is written.
The other sees only what is known about the page: source, language and size.
In each round a view labels the unlabelled documents it is sure of for the
other view to learn from. Labelled documents held back from both then weigh
and calibrate the two scores, and every document is scored.

Both are fitted on bounded samples on one machine; scoring runs where the
documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.llm.text import HASHED_BYTES, byte_steps, mix, word_hashes

LABELLED_DOCS = 15_000
POOL_DOCS = 5_000
ROUNDS = 3
# A view passes on labels only where it is this sure.
SURE = 0.98
THRESHOLD = 0.5
WIDTH = 1 << 18
# Features learn only where chance alone explains their split between good and bad this badly (a G statistic).
MIN_EVIDENCE = 12.0

# Letters and digits stay, A-Z lower-cased; other ASCII characters part words.
_WORDS = np.arange(256, dtype=np.uint8)
_WORDS[65:91] += 32
_WORDS[[b for b in range(128) if not chr(b).isalnum()]] = 32
_KINDS = [np.isin(np.arange(256), list(s)) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b" ")]


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, all their feature numbers below WIDTH, and where each row's begin."""
    for at, data, offsets in byte_steps(texts, HASHED_BYTES):
        n = len(offsets) - 1
        hashes, before = word_hashes(_WORDS[data], offsets)
        row = np.repeat(np.arange(n), np.diff(before))
        found = [np.unique(row * WIDTH + (hashes % np.uint64(WIDTH)).astype(np.int64))]
        size = np.maximum(np.diff(offsets), 1)
        distinct = np.bincount(found[0] // WIDTH, minlength=n)
        n_words = np.diff(before)
        shares = [distinct / np.maximum(n_words, 1), n_words / size]
        for kind in _KINDS:
            total = np.concatenate(([0], np.cumsum(kind[data])))
            shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
        for i, share in enumerate(shares):
            # Half-octave steps of the share.
            step = np.round(2 * np.log2(share * 1000 + 1)).astype(np.uint64)
            found.append(np.arange(n) * WIDTH + (mix(step * np.uint64(64) + np.uint64(i)) % np.uint64(WIDTH)).astype(np.int64))
        keys = np.sort(np.concatenate(found))
        yield at, keys % WIDTH, np.searchsorted(keys, np.arange(n + 1) * WIDTH)


def page_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the page view (source, language, octave of the size), as `text_features` gives them."""
    size = np.log2(np.maximum(batch.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False), 0) + 1).astype(int)
    names = [[f"{c}={v}" for v in batch.column(c).to_pylist()] for c in ("source", "lang")] + [[f"size={s}" for s in size]]
    known = {name: int.from_bytes(name.encode()[-40:]) % 1_000_003 % WIDTH for column in names for name in set(column)}
    numbers = np.array([[known[v] for v in column] for column in names], np.int64).reshape(3, -1).T
    return numbers.ravel(), np.arange(batch.num_rows + 1) * 3


@dataclass
class Rows:
    """Feature numbers of many documents, end to end."""

    numbers: np.ndarray
    begins: np.ndarray

    def take(self, which: np.ndarray) -> Rows:
        sizes = np.diff(self.begins)[which]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(begins[-1]) - np.repeat(begins[:-1] - self.begins[:-1][which], sizes)
        return Rows(self.numbers[at], begins)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(weights[self.numbers], dtype=np.float64)))
        return total[self.begins[1:]] - total[self.begins[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(seen: np.ndarray, seen_good: np.ndarray, share: float) -> np.ndarray:
    """G statistic of each feature: seen in so many documents, so many of them good, against the share of good ones."""
    part = lambda n, expected: n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * (part(seen_good, seen * share) + part(seen - seen_good, seen * (1 - share)))


def fit(rows: Rows, good: np.ndarray, steps: int = 150, decay: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by Adam over all rows."""
    owner = np.repeat(np.arange(len(good)), np.diff(rows.begins))
    weights, m, v = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    weights[-1] = np.log(share / (1 - share))
    kept = (evidence(np.bincount(rows.numbers, minlength=WIDTH), np.bincount(rows.numbers, good[owner], WIDTH), share)
            >= MIN_EVIDENCE)[rows.numbers]
    numbers, owner = rows.numbers[kept], owner[kept]
    for step in range(1, steps + 1):
        margin = np.bincount(owner, weights[numbers], len(good)) + weights[-1]
        error = (sigmoid(margin) - good) / len(good)
        gradient = np.append(np.bincount(numbers, error[owner], WIDTH), error.sum())
        gradient[:-1] += decay / len(good) * weights[:-1]
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        weights -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class Classifier:
    """Weights of both views and how their scores combine: a weight each and an intercept."""

    text: np.ndarray
    page: np.ndarray
    blend: tuple[float, float, float]

    def score(self, text: Rows, page: Rows) -> np.ndarray:
        return sigmoid(self.blend[0] * (text.sums(self.text) + self.text[-1])
                       + self.blend[1] * (page.sums(self.page) + self.page[-1]) + self.blend[2])


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two views' scores, by Newton steps with a pull towards their sum."""
    x, prior = np.column_stack((scores, np.ones(len(good)))), np.array([1.0, 1.0, 0.0])
    w = np.array([1.0, 0.5, 0.0])
    for _ in range(25):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - good) + (w - prior)), -1, 1)
    return float(w[0]), float(w[1]), float(w[2])


def cotrain(text: Rows, page: Rows, good: np.ndarray, rounds: int = ROUNDS) -> Classifier:
    """Fit both views. good: 1 or 0 for labelled documents, -1 for those without a label."""
    labelled, pool = np.flatnonzero(good >= 0), np.flatnonzero(good < 0)
    held = labelled[::5]
    own = np.setdiff1d(labelled, held) if len(labelled) >= 10 else labelled
    views, lent = {"text": text, "page": page}, {v: (np.zeros(0, int), np.zeros(0)) for v in ("text", "page")}
    for _ in range(rounds):
        weights = {v: fit(rows.take(np.concatenate((own, lent[v][0]))), np.concatenate((good[own], lent[v][1])))
                   for v, rows in views.items()}
        for v, other in (("text", "page"), ("page", "text")):
            p = sigmoid(views[v].take(pool).sums(weights[v]) + weights[v][-1])
            sure = (p >= SURE) | (p <= 1 - SURE)
            lent[other] = pool[sure], np.round(p[sure])
    scores = np.column_stack([views[v].take(held).sums(weights[v]) + weights[v][-1] for v in ("text", "page")])
    return Classifier(weights["text"].astype(np.float32), weights["page"].astype(np.float32), calibrate(scores, good[held]))


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, numbers, begins in text_features(batch.column("text")):
            part = batch.slice(at, len(begins) - 1)
            page, page_begins = page_features(part)
            lists = [pa.ListArray.from_arrays(b.astype(np.int32), n.astype(np.int32))
                     for n, b in ((numbers, begins), (page, page_begins))]
            yield pa.RecordBatch.from_arrays([part.column("good"), *lists], ["good", "text", "page"])


def train(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS, pool_docs: int = POOL_DOCS) -> Classifier:
    """Fit on at most labelled_docs labelled and pool_docs unlabelled documents, picked by a hash of their id."""
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg(F.min(F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)).alias("good")))
    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    picked = by_hash(known.join(ids, "doc_id", "left_semi"), labelled_docs).unionByName(
        by_hash(ids.join(known, "doc_id", "left_anti"), pool_docs).withColumn("good", F.lit(-1)))
    # At most labelled_docs + pool_docs small rows, so sending them to every task spares the texts a shuffle.
    got = (docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(picked), "doc_id")
           .mapInArrow(feature_batches, "good int, text array<int>, page array<int>").toArrow())
    good = got["good"].to_numpy().astype(float)
    if not (good >= 0).any():
        return Classifier(np.zeros(WIDTH + 1, np.float32), np.zeros(WIDTH + 1, np.float32), (1.0, 1.0, 0.0))
    views = [Rows(pa.concat_arrays(got[v].chunks).flatten().to_numpy(),
                  np.concatenate(([0], np.cumsum(pa.concat_arrays(got[v].chunks).value_lengths().to_numpy())))) for v in ("text", "page")]
    return cotrain(*views, good)


def score_batches(batches: Iterator[pa.RecordBatch], classifier: Classifier, keys: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, numbers, begins in text_features(batch.column("text")):
            part = batch.slice(at, len(begins) - 1)
            score = classifier.score(Rows(numbers, begins), Rows(*page_features(part)))
            yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keys), pa.array(score)], [*keys, "fit_score"])


def classify(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",),
             threshold: float = THRESHOLD) -> DataFrame:
    """The columns `keep` of every document, fit_score (probability that it is fit for training) and kept.

    `docs` has doc_id, text, source, lang and n_chars; `labels` has doc_id,
    quality and toxic. A document is fit if its quality is 1 and it isn't
    toxic; of several labels the worst counts. Null texts score as empty ones,
    null page data as a value of their own. Without labels every score is a
    half, and everything is kept.
    """
    classifier = train(docs, labels)
    schema = docs.select(*keep).schema.add("fit_score", "double")
    needed = dict.fromkeys([*keep, "text", "source", "lang", "n_chars"])
    return (docs.select(*needed).mapInArrow(lambda b: score_batches(b, classifier, list(keep)), schema)
            .withColumn("kept", F.col("fit_score") >= threshold))

"""The language of every word and document, by a linear-chain conditional random field.

A word speaks for a language through its first and last letters, its letter
sequences, and its place in a lexicon of words met in training. Learned
transitions tie each word to its neighbours, so a text that switches languages
is told apart word by word: forward-backward gives the probability of each
language at each word. A document's language has the largest mean of these.

The field is fitted to short passages that are joined across languages, so
that it learns what a switch looks like. Everything from bytes to
probabilities works on whole Arrow batches in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.llm.text import LETTER_BYTES, byte_steps, word_hashes

UNDETERMINED = "und"
# The field is fitted to one passage of each of about this many documents a language, drawn from
# SAMPLE_PARTS parts of the table, so that no task has to rank all documents of a language.
SAMPLE_DOCS = 3000
SAMPLE_PARTS = 8
PASSAGE_CHARS = 300
# A sequence is a line; longer lines are labelled in runs of this many words.
RUN_WORDS = 64
# Words of one language in a row in the joined training passages.
SWITCH_WORDS = (3, 40)
LEXICON_COUNT = 3
FEATURE_BITS = 18
EPOCHS = 6
BATCH_WORDS = 20_000
RATE = 0.3

LETTERS = np.frombuffer(LETTER_BYTES, np.uint8)
SPACE = 32


class Words:
    """Features of the words in a run of text bytes, as rows of the weight table.

    grams: for each letter byte, the sequences of two to four bytes about it.
    marks: for each word, its first letters, its last letters and its place in the lexicon.
    """

    def __init__(self, data: np.ndarray, lexicon: np.ndarray):
        letters = np.concatenate(([SPACE], LETTERS[data], [SPACE] * 3)).astype(np.uint8)
        # Capitals such as É are two bytes, the second of which is 32 less than in é.
        letters[1:][(letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] <= 0x9E)] += 32
        solid = letters != SPACE
        first = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
        last = np.flatnonzero(solid[:-1] & ~solid[1:])
        self.at, self.length = first - 1, last - first + 1
        wide = letters.astype(np.uint32)
        place = np.flatnonzero(solid)
        two = wide[place] | wide[place + 1] << 8
        three = two << 8 | wide[place - 1]
        four = np.where(solid[place + 1], three | wide[place + 2] << 24, 0)
        row = lambda key, salt: (key * np.uint32(2 * salt + 0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)
        self.grams = [row(two, 11), row(three, 23), row(four, 37)]
        # A word of one letter takes in the space before or after it.
        start = wide[first] | wide[first + 1] << 8 | np.where(solid[first + 1], wide[first + 2], SPACE) << 16
        end = wide[last] | wide[last - 1] << 8 | np.where(solid[last - 1], wide[last - 2], SPACE) << 16
        self.hashes = word_hashes(letters, np.array([0, len(letters)]))[0]
        known = np.searchsorted(lexicon, self.hashes)
        known[known == len(lexicon)] = 0
        found = lexicon[known] == self.hashes if len(lexicon) else np.zeros(len(first), bool)
        self.marks = [row(start, 53), row(end, 71), (1 << FEATURE_BITS) + np.where(found, known + 1, 0)]
        self.starts = np.concatenate(([0], np.cumsum(self.length)[:-1])).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The score of every language for every word. A word's sequences count by their mean."""
        if not len(self.at):
            return np.zeros((0, weights.shape[1]), np.float32)
        grams = weights.take(self.grams[0], axis=0)
        for rows in self.grams[1:]:
            grams += weights.take(rows, axis=0)
        scores = np.add.reduceat(grams, self.starts) / self.length[:, None].astype(np.float32)
        for rows in self.marks:
            scores += weights.take(rows, axis=0)
        return scores

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        """What each weight adds to the errors of the words."""
        spread = np.repeat(errors / self.length[:, None], self.length, axis=0)
        return np.stack([
            sum(np.bincount(rows, spread[:, k], size) for rows in self.grams)
            + sum(np.bincount(rows, errors[:, k], size) for rows in self.marks)
            for k in range(errors.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words in sequences that begin at `starts`: forward shares, evidence from the word on, and probabilities.

    All sequences advance together, a word at a time.
    """
    lengths = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = [starts[:k] for k in np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")]
    step = np.exp(moves)
    here = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    ahead, behind = here / here.sum(axis=1, keepdims=True), here.copy()
    for t, begun in enumerate(running[1:], 1):
        reached = (ahead[begun + t - 1] @ step) * here[begun + t]
        ahead[begun + t] = reached / reached.sum(axis=1, keepdims=True)
    back = np.ones_like(here)
    for t in range(len(running) - 1, 0, -1):
        at = running[t] + t
        told = behind[at] @ step.T
        told /= told.sum(axis=1, keepdims=True)
        back[at - 1] = told
        behind[at - 1] = here[at - 1] * told
    both = ahead * back
    return ahead, behind, both / both.sum(axis=1, keepdims=True)


@dataclass
class Field:
    """A fitted field: languages, hashes of the lexicon's words, feature weights and transition scores."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def joined(passages: list[tuple[int, bytes]], rng: np.random.Generator) -> tuple[list[list[bytes]], list[list[int]]]:
    """Sequences of RUN_WORDS words or more with the language of each word, from stretches in random order."""
    stretches = []
    for language, passage in passages:
        words = passage.translate(LETTER_BYTES).split()
        while words:
            n = int(rng.integers(*SWITCH_WORDS))
            stretches.append((language, words[:n]))
            words = words[n:]
    texts, labels, text, label = [], [], [], []
    for i in rng.permutation(len(stretches)):
        language, words = stretches[i]
        text, label = text + words, label + [language] * len(words)
        if len(text) >= RUN_WORDS:
            texts.append(text)
            labels.append(label)
            text, label = [], []
    return texts + [text] * bool(text), labels + [label] * bool(text)


def fit(passages: list[tuple[str, str]], seed: int = 13) -> Field:
    """Fit a field to (language, text) passages by stochastic gradient steps."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in passages})
    texts, labels = joined([(languages.index(language), text.encode()) for language, text in sorted(passages)], rng)
    none = np.zeros(0, np.uint64)
    everything = np.frombuffer(b" ".join(word for text in texts for word in text), np.uint8)
    hashes, counts = np.unique(Words(everything, none).hashes, return_counts=True)
    lexicon = hashes[counts >= LEXICON_COUNT]

    k = len(languages)
    size = (1 << FEATURE_BITS) + len(lexicon) + 1
    weights, moves = np.zeros((size, k), np.float32), np.zeros((k, k))
    seen_w, seen_m = np.full((size, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    batches, batch, held = [], [], 0
    for i, label in enumerate(labels):
        batch.append(i)
        held += len(label)
        if held >= BATCH_WORDS or i == len(labels) - 1:
            words = Words(np.frombuffer(b" ".join(w for j in batch for w in texts[j]), np.uint8), lexicon)
            starts = np.cumsum([0, *[len(labels[j]) for j in batch[:-1]]])
            batches.append((words, starts, np.concatenate([labels[j] for j in batch])))
            batch, held = [], 0
    for _ in range(EPOCHS):
        for b in rng.permutation(len(batches)):
            words, starts, truth = batches[b]
            ahead, behind, likely = forward_backward(words.scores(weights), starts, moves)
            later = np.setdiff1d(np.arange(len(truth)), starts)
            pairs = ahead[later - 1][:, :, None] * np.exp(moves) * behind[later][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            actual = np.bincount(truth[later - 1] * k + truth[later], minlength=k * k).reshape(k, k)
            for value, seen, slope in (
                    (weights, seen_w, words.gradient(np.eye(k)[truth] - likely, size) / len(truth)),
                    (moves, seen_m, (actual - expected) / len(truth))):
                seen += slope**2
                value += RATE * slope / np.sqrt(seen)
    return Field(languages, lexicon, weights, moves)


def sequence_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words that begin a sequence: the first of each line, and every RUN_WORDS-th after it."""
    line = np.searchsorted(np.flatnonzero(data == 10), at)
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    nth = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    return np.flatnonzero(nth % RUN_WORDS == 0)


def label_texts(texts: pa.Array, field: Field) -> Iterator[pa.RecordBatch]:
    """lang_pred, score and spans of texts, for runs of rows. A text without words gets null and 0."""
    wide = pa.large_string()
    ended = pc.binary_join_element_wise(texts.cast(wide).fill_null(""), pa.scalar("\n", wide), pa.scalar("", wide))
    names = pa.array(field.languages, pa.string())
    for _, data, offsets in byte_steps(ended):
        words = Words(data, field.lexicon)
        before = np.searchsorted(words.at, offsets)
        if len(words.at):
            likely = forward_backward(words.scores(field.weights), sequence_starts(data, words.at), field.moves)[2]
        else:
            likely = np.zeros((0, len(names)))
        n = np.diff(before)
        some = np.flatnonzero(n)
        mean = np.zeros((len(n), len(names)))
        if len(some):
            mean[some] = np.add.reduceat(likely, before[:-1][some]) / n[some, None]
        best = likely.argmax(axis=1)
        new = np.ones(len(best), bool)
        new[1:] = best[1:] != best[:-1]
        new[before[:-1][some]] = True
        start = np.flatnonzero(new)
        own = np.repeat(before[:-1], n)[start]
        spans = pa.StructArray.from_arrays(
            [pa.array(start - own, pa.int32()), pa.array(np.append(start[1:], len(best)) - own, pa.int32()),
             names.take(pa.array(best[start]))], ["start", "end", "lang"])
        yield pa.record_batch({
            "lang_pred": names.take(pa.array(mean.argmax(axis=1), mask=n == 0)),
            "score": pa.array(np.minimum(mean.max(axis=1), 1.0)),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, before), pa.int32()), spans)})


def passages(docs: DataFrame, usable: Column, sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """(language, passage) of up to `sample_docs` labelled documents a language, from anywhere in their texts."""
    pick = F.xxhash64("doc_id", "text")
    start = 1 + F.pmod(pick, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int")
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", pick.alias("pick"), F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
    order = Window.partitionBy("lang", F.pmod("pick", F.lit(SAMPLE_PARTS))).orderBy("pick", "passage")
    return [(r["lang"], r["passage"]) for r in rows.withColumn("nth", F.row_number().over(order))
            .where(F.col("nth") <= -(-sample_docs // SAMPLE_PARTS)).collect()]


def identify(docs: DataFrame, held_out: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """doc_id, held_out, lang_pred, score and spans of every document.

    Takes doc_id, text and lang; other columns play no part. Rows that are
    `held_out` or have no lang teach nothing. `spans` lists runs of words in one
    language, from start up to end, counted in words of letters. score is the mean
    probability of lang_pred over all words. A text that is null or has no letter
    is "und" with score 0, as is every text where nothing could be learned.
    Repeated rows are labelled each time; equal means go to the first language
    in order of name. An empty table gives an empty one.
    """
    held = F.coalesce(held_out, F.lit(False))
    learned = passages(docs, ~held, sample_docs)
    field = fit(learned) if learned else None
    rows = docs.select("doc_id", held.alias("held_out"),
                       F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    spans = "spans array<struct<start: int, end: int, lang: string>>"
    if field is None:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(spans.split(" ", 1)[1]).alias("spans"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in label_texts(batch.column("text"), field):
                ids = batch.slice(at, part.num_rows).select(["doc_id", "held_out"])
                yield pa.RecordBatch.from_arrays([*ids.columns, *part.columns], [*ids.schema.names, *part.schema.names])
                at += part.num_rows

    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(label, f"doc_id {kind}, held_out boolean, lang_pred string, score double, {spans}").withColumn(
        "lang_pred", F.coalesce("lang_pred", F.lit(UNDETERMINED)))

"""Count the tokens of texts under a BPE piece model, without making the tokens.

All pre-tokens of a batch lie end to end in ragged numpy arrays of symbol ids.
In every round each pre-token applies its own lowest-rank pair, all of them at
once, and pre-tokens without a pair to merge leave the arrays. What is left
of a pre-token are its tokens; characters outside the vocabulary count as
their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acadstar.llm.text import byte_steps

SPACE_MARK = "▁"
NEVER = np.int64(2**62)
KEPT = 500_000


def read_model(path: str) -> bytes:
    """The model file's bytes (half a megabyte), which go to every task with the operator's code."""
    with open(path, "rb") as f:
        return f.read()


class PieceMerger:
    """Merge table of a piece model: which neighbours join, at which rank, into which piece."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(processor.piece_size())
                 if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))]
        ids = {processor.id_to_piece(i): i for i in plain}
        scores = np.array([processor.get_score(i) for i in range(processor.piece_size())])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.size = processor.piece_size() + 8
        chars = {c: i for c, i in ids.items() if len(c) == 1}
        found: dict[int, tuple[int, int]] = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                a, b = ids.get(piece[:cut]), ids.get(piece[cut:])
                # A single character outside the vocabulary never merges, so its pairs need no entry.
                if a is not None and b is not None:
                    found[a * self.size + b] = (int(rank[i]), i)
        self.keys = np.array(sorted(found), np.int64)
        self.rank, self.merged = (np.array([found[k][n] for k in self.keys.tolist()], np.int64) for n in (0, 1))
        # Equal pairs of one pre-token may merge in the same round if no merge with the new piece comes before them.
        soonest = np.full(self.size, NEVER)
        np.minimum.at(soonest, self.keys // self.size, self.rank)
        np.minimum.at(soonest, self.keys % self.size, self.rank)
        self.together = np.zeros(self.size, bool)
        self.together[:len(rank)] = soonest[:len(rank)] > rank
        self.char_ids = np.zeros(0x110000, np.int32)
        points = np.arange(0x110000)
        self.char_ids[:] = processor.piece_size() + 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        self.char_ids[[ord(c) for c in chars]] = list(chars.values())
        self.pieces = processor.piece_size()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.rank[at], NEVER), np.where(hit, self.merged[at], -1)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Surviving symbols of each pre-token."""
        sizes = np.array([len(w) for w in pre_tokens], np.int64)
        symbols = self.char_ids[np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)].astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # An unknown character is worth its bytes: they are added here, its own symbol counts as one below.
        totals = np.bincount(owner, np.maximum(symbols - self.pieces - 1, 0), len(sizes)).astype(np.int64)
        inside = np.append(owner[1:] == owner[:-1], False)
        rank, merged = self.look_up(symbols, np.append(symbols[1:], 0))
        rank[~inside] = NEVER
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NEVER
            totals[owner[starts[done]]] += lengths[done]
            if done.any():
                stay = np.repeat(~done, lengths)
                symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(lowest, lengths)
            at = np.flatnonzero(chosen)
            # Of pairs that share a symbol, every second one merges, from the left.
            run = np.append(True, at[1:] != at[:-1] + 1)
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            leads = np.append(True, owner[at[1:]] != owner[at[:-1]])
            at = at[leads | np.repeat(np.logical_and.reduceat(self.together[merged[at]], np.flatnonzero(leads)),
                                      np.diff(np.append(np.flatnonzero(leads), len(at))))]
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = np.cumsum(stay) - 1
            at = moved[at]
            symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
            near = np.unique(np.concatenate((at, at[at > 0] - 1)))
            following = np.minimum(near + 1, len(symbols) - 1)
            rank[near], merged[near] = self.look_up(symbols[near], symbols[following])
            rank[near[(near + 1 >= len(symbols)) | (owner[near] != owner[following])]] = NEVER
        return totals


MARKED_WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def pre_tokens(text: str) -> list[str]:
    """Parts that no merge crosses: runs of space marks with the word after them. Every text opens with one mark."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " " or SPACE_MARK in text:
        return MARKED_WORD.findall(SPACE_MARK + text.replace(" ", SPACE_MARK))
    return [SPACE_MARK + w for w in text.split(" ")]


def count_batches(batches: Iterator[pa.RecordBatch], model: bytes, keys: list[str]) -> Iterator[pa.RecordBatch]:
    merger, known = None, {}
    for batch in batches:
        merger = merger or PieceMerger(model)
        texts = batch.column("text")
        for at, data, offsets in byte_steps(texts):
            n = len(offsets) - 1
            parts = [pre_tokens(t or "") for t in texts.slice(at, n).to_pylist()]
            fresh = {w for p in parts for w in p if w not in known}
            if fresh:
                if len(known) + len(fresh) > KEPT:
                    known.clear()
                    fresh = {w for p in parts for w in p}
                fresh = list(fresh)
                known.update(zip(fresh, merger.count(fresh).tolist()))
            counts = [sum(map(known.__getitem__, p)) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(at, n) for k in keys), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(counts, pa.int64())], [*keys, "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model: bytes, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keys`, n_bytes (UTF-8) and n_tokens of every whole text, row by row; null and empty texts count 0."""
    schema = docs.select(*keys).schema.add("n_bytes", "long").add("n_tokens", "long")
    return docs.select(*keys, "text").mapInArrow(lambda b: count_batches(b, model, list(keys)), schema)

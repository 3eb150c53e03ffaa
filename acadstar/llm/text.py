"""Words, lines and word shingles of documents, as Column expressions and as vectorised hashes.

A word is a maximal run of characters other than the space and the ASCII
controls 0x09-0x0D. The Column helpers stay inside the JVM. `shingle_sets`
works on whole Arrow batches: it hashes every word of a batch in a few numpy
passes over the raw bytes, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \x09-\x0D]+"
WORD_CHAR = r"[^ \x09-\x0D]"
SHINGLE_WORDS = 5
# Bytes of letters, for bytes.translate: a-z and all beyond ASCII stay, A-Z are lower-cased, the rest are spaces.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Text bytes worked on at a time.
STEP_BYTES = 2_000_000
# The same where words are hashed, with several 8-byte temporaries for each byte: keeps each of them near 4 MB.
HASHED_BYTES = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over `value`, which is computed once per row however often the body names it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """All words of a text, in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


_RNG = np.random.default_rng(20_240_229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _b in (0x20, *range(0x09, 0x0E)):
    _BYTE[_b] = 0
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RNG.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _place_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * HASHED_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def byte_steps(texts: pa.Array, size: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes: first row, their bytes, and row offsets from 0."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and for each text the number of words before it (one entry more than texts)."""
    solid = _BYTE[data] != 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    up, down = _place_values(len(data))
    values = (_LOWER_BYTE if lower else _BYTE)[data] * up[:len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), before


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For runs of rows: the first row, and each row's sorted distinct shingle hashes.

    A shingle is five consecutive words with A-Z lower-cased. A text of one to
    four words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    for at, data, offsets in byte_steps(texts, HASHED_BYTES):
        hashes, before = word_hashes(data, offsets)
        n = len(hashes)
        windows = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            windows += hashes[i:i + len(windows)] * _PLACE[i]
        windows = mix(windows)
        sets = []
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                one = np.sort(windows[a:b - SHINGLE_WORDS + 1])
                sets.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
            elif b > a:
                whole = (hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([whole], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield at, sets

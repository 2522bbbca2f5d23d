"""Words of a text as numbers: splitting and hashing without a Python loop per word."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte classes: 0 separates words, 1 belongs to a word. Letters, digits and every
# byte of a non-ASCII character belong to words; A-Z becomes a-z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], dtype=np.uint8)
# The same table for bytes.split(): separators become blanks.
WORDS_ONLY = bytes(LOWER[b] if IS_WORD[b] else 32 for b in range(256))
# Class 2 gathers runs of marks such as "!!" or "|" into tokens of their own.
WORDS_AND_MARKS = np.array([1 if IS_WORD[b] else 0 if b <= 32 or b == 127 else 2 for b in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def token_hashes(text: str | None, classes: np.ndarray = IS_WORD) -> np.ndarray:
    """A 64-bit hash of each token of ``text``, in order; equal tokens have equal hashes.

    A token is a longest run of bytes of one non-zero class. Hashes are
    differences of one running sum over the text, so the cost is per byte.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    kind = classes[data]
    edge = np.flatnonzero(np.diff(kind)) + 1
    bounds = np.concatenate(([0], edge, [len(data)]))
    inside = kind[bounds[:-1]] > 0
    starts, ends = bounds[:-1][inside], bounds[1:][inside]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text that has words is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + words[i:len(words) - size + 1 + i]
    return mix(out)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds`` (a NULL key counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

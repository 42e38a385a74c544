"""Hashes of runs of words, for whole arrays at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstat.llm.words import words_of

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _power(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(1 << max(12, count.bit_length()), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads hashes over all 64 bits, so that their order is random."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of ``words`` (unsigned 64-bit hashes), equal for equal sequences."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_FACTOR, len(words)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power(_INVERSE, len(words) + 1)[starts]
    return mixed(found + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by its start."""
    starts = np.arange(max(0, len(words) - length + 1))
    return range_hashes(words, starts, starts + length)

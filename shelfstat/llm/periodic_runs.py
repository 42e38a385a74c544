"""Finding stretches of a text that repeat themselves with a fixed period.

Many texts are searched at once, as one array of word numbers. For each scale,
the array is cut into blocks whose length is a power of two. A run with a period
of two to four blocks holds a block that occurs again one period later. The
sums of squared differences between a block and every place of the window after
it are convolutions, computed exactly by a number-theoretic transform; a sum of
zero is an occurrence. Its distance is then extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import text_of

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 12, 2
#: The transform works modulo this prime, whose multiplicative group ``GENERATOR`` generates.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Words searched at once, and numbers transformed at once; both bound a task's memory.
SLICE_WORDS, CHUNK = 1 << 20, 1 << 19


def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of the root of unity of order ``2 * half``, which one step of the transform multiplies with."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    powers, step = np.ones(1, np.uint64), pow(root, -1, PRIME) if inverse else root
    while len(powers) < half:  # doubles the table
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row (length a power of two), in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        a, b = pairs[:, 0], pairs[:, 1]
        rows = np.stack([(a + b) % np.uint64(PRIME), (a + np.uint64(PRIME) - b) * _roots(half, False) % np.uint64(PRIME)], axis=1)
        half //= 2
    return rows.reshape(shape)


def transform_back(rows: np.ndarray) -> np.ndarray:
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(-1, 2, half)
        a, b = pairs[:, 0], pairs[:, 1] * _roots(half, True) % np.uint64(PRIME)
        rows = np.stack([(a + b) % np.uint64(PRIME), (a + np.uint64(PRIME) - b) % np.uint64(PRIME)], axis=1)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % np.uint64(PRIME)


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The summed squared differences, modulo the prime, between each block and every place of its window."""
    prime, (count, length) = np.uint64(PRIME), blocks.shape
    places = windows.shape[1] - length + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, count, size), np.uint64)
    padded[0, :, :length], padded[1, :, : windows.shape[1]] = blocks[:, ::-1], windows
    both = transform(padded.reshape(2 * count, size)).reshape(2, count, size)
    products = transform_back(both[0] * both[1] % prime)[:, length - 1 : length - 1 + places]
    squares = np.zeros((count, windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % prime, axis=1, out=squares[:, 1:])
    sums = (squares[:, length:] - squares[:, :places]) % prime + (blocks * blocks % prime).sum(axis=1, keepdims=True) % prime
    return (sums + np.uint64(2) * (prime - products)) % prime


def equal_words(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, most: int | None = None) -> np.ndarray:
    """How many words from each ``at`` on, in direction ``step``, equal the words ``distance`` further.

    With ``most`` the count ends there at the latest.
    """
    found, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(active):
        width = min(2 * width, max(8, CHUNK // len(active)))
        ahead = at[active, None] + step * (found[active, None] + np.arange(width))
        behind = ahead + distance[active, None]
        same = (ahead >= 0) & (behind < len(words))
        same &= words[np.where(same, ahead, 0)] == words[np.where(same, behind, 0)]
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        found[active] += run
        active = active[(run == width) & (found[active] < (most or len(words)))]
    return found


class RunSearch:
    """The runs of several texts, given as one array of word numbers that no two texts share."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.words = words
        self.end = np.repeat(np.cumsum(lengths), lengths)  # where each word's text ends
        order = np.argsort(words, kind="stable")
        again = words[order[1:]] == words[order[:-1]]
        self.next = np.full(len(words), len(words) + 1)  # distance to the same word's next occurrence
        self.next[order[:-1][again]] = np.diff(order)[again]
        self.longest = int(lengths.max(initial=0))
        # the known run around each word that reaches furthest
        self.known_end, self.known_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
        self.runs: list[np.ndarray] = []

    def find(self) -> np.ndarray:
        """Rows of (start, end, period), ordered by start and period."""
        block, shortest = 2, 1
        while shortest * LEAST_PERIODS <= self.longest:
            longest = 4 * block - 2
            starts = self._blocks(block, shortest, longest)
            rows = max(1, CHUNK // (4 * block))
            seeds = [self._occurrences(starts[i : i + rows], block, shortest, longest) for i in range(0, len(starts), rows)]
            if seeds:
                self._extend(*np.concatenate(seeds, axis=1), block)
            block, shortest = 2 * block, longest + 1
        runs = np.concatenate([np.empty((0, 3), np.int64), *self.runs])
        # a run is also found by multiples of its period
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        first = np.ones(len(runs), bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        return runs[first][np.lexsort((runs[first][:, 2], runs[first][:, 0]))]

    def _blocks(self, block: int, shortest: int, longest: int) -> np.ndarray:
        """Where the blocks start that may occur again at the given distances."""
        count = len(self.words) // block
        starts = np.flatnonzero((self.next[: count * block] <= longest).reshape(count, block).all(axis=1)) * block
        starts = starts[starts + block + shortest <= self.end[starts]]
        # inside a known run of a period up to the block's length, it occurs at multiples of that period only
        inside = (self.known_end[starts] >= starts + longest + block) & (self.known_period[starts] <= block)
        return starts[~inside]

    def _occurrences(self, starts: np.ndarray, block: int, shortest: int, longest: int) -> np.ndarray:
        """(start, distance) of each block that occurs again."""
        inside = starts[:, None] + np.arange(block)
        after = starts[:, None] + np.arange(shortest, longest + block)
        values = np.where(after < len(self.words), self.words[np.minimum(after, len(self.words) - 1)] + 1, 0)
        found, place = np.nonzero(mismatches((self.words[inside] + 1).astype(np.uint64), values.astype(np.uint64)) == 0)
        at, distance = starts[found], place + shortest
        new = (self.known_end[at] < at + distance + block) | (distance % self.known_period[at] != 0)
        at, distance = at[new], distance[new]
        # a sum may also be a multiple of the prime
        true = equal_words(self.words, at, distance, 1, block) >= block
        return np.stack([at[true], distance[true]])

    def _extend(self, at: np.ndarray, distance: np.ndarray, block: int) -> None:
        """Extends occurrences as far as they go and keeps those that make a run."""
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        # neighbouring blocks at one distance are one stretch
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(distance) != 0) | (np.diff(at) != block)
        last = np.append(first[1:], True)[: len(at)]
        low, high, distance = at[first], at[last] + block, distance[first]
        low = low - equal_words(self.words, low - 1, distance, -1)
        high = high + equal_words(self.words, high, distance, 1)
        long = high - low >= np.maximum(LEAST_WORDS - distance, (LEAST_PERIODS - 1) * distance)
        runs = np.unique(np.stack([low, high + distance, distance], axis=1)[long], axis=0)
        self.runs.append(runs)
        for start, end, period in runs.tolist():
            further = self.known_end[start:end] < end
            self.known_end[start:end][further] = end
            self.known_period[start:end][further] = period


def search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """For each text, its runs as rows of (start, length, period) and the words that are kept."""
    lengths = np.array([len(t) for t in texts], np.int64)
    numbers = pd.factorize(np.array([w for t in texts for w in t] or [b""], object))[0][: lengths.sum()]
    own = np.repeat(np.arange(len(texts)), lengths) * (numbers.max(initial=0) + 1) + numbers
    runs = RunSearch(pd.factorize(own)[0].astype(np.int64), lengths).find()
    dropped = np.zeros(len(own) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    starts = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(own)))
    for words, start, low, high in zip(texts, starts.tolist(), bounds, bounds[1:]):
        found = runs[low:high]
        if low < high:
            words = [w for w, gone in zip(words, dropped[start : start + len(words)]) if not gone]
        yield np.stack([found[:, 0] - start, found[:, 1] - found[:, 0], found[:, 2]], axis=1), words


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, size, first = [], 0, 0
        for row, text in enumerate(batch["text"], 1):
            texts.append(text.split())  # bytes are split at ASCII white space only
            size += len(texts[-1])
            if size >= SLICE_WORDS or row == len(batch):
                runs, kept = zip(*search(texts))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[first:row],
                        "starts": [r[:, 0] for r in runs],
                        "lengths": [r[:, 1] for r in runs],
                        "periods": [r[:, 2] for r in runs],
                        "collapsed": [b" ".join(words) for words in kept],
                    }
                )
                texts, size, first = [], 0, row


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of the words of every row of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods in which words one period apart are equal, as long as it can be;
    its period is the smallest there is. Returns doc_id, runs (an array of
    start, length, period, ordered by start and period) and collapsed: the words,
    one space between them, without those that a run repeats after its first
    period. Null and empty texts have no run and no words. Rows that repeat an id
    are searched each. Periods may have up to 2^26 words. Other columns are ignored.
    """
    fields = "doc_id long, starts array<long>, lengths array<long>, periods array<long>, collapsed binary"
    found = docs.select("doc_id", text_of().cast("binary").alias("text")).mapInPandas(describe, fields)
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), F.col("collapsed").cast("string").alias("collapsed"))

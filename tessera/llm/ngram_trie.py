"""A compact trie of word pairs: Elias-Fano coded levels with quantised log values.

The first level holds words, the second the pairs in the order of (first word, second word), so the
successors of a context are a contiguous run. Two monotone sequences are stored in Elias-Fano form:
the keys ``context * words + word`` and the pointers to the first successor of every word. All parts
are flat buffers, read in place without parsing.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class EliasFano:
    """A sorted sequence of distinct or repeated integers below ``universe``.

    The low bits of each value are packed; the high bits are coded in unary.
    """

    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        self.size = len(values)
        self.low_bits = max(0, (int(universe) // max(1, self.size)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(self.low_bits, dtype=np.uint64) & _ONE).astype(np.uint8)
        packed = np.packbits(bits.ravel(), bitorder="little")
        self.low = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        unary = np.zeros((int(universe) >> self.low_bits) + self.size + 2, np.uint8)
        unary[high + np.arange(self.size)] = 1
        self.high = np.packbits(unary, bitorder="little")
        self._begins = None

    def __getstate__(self):
        return self.__dict__ | {"_begins": None}

    def _directory(self) -> np.ndarray:
        """First position of each high part, derived from the unary code when first needed."""
        if self._begins is None:
            zeros = np.flatnonzero(np.unpackbits(self.high, bitorder="little") == 0)
            self._begins = np.concatenate([[0], zeros - np.arange(len(zeros))]).astype(np.int32)
        return self._begins

    def _lows(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), np.uint64)
        bit = at.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        upper = (self.low[word + 1] << _ONE) << (np.uint64(63) - shift)
        return (self.low[word] >> shift | upper) & np.uint64((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.size)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | self._lows(np.arange(self.size))

    def find(self, keys: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Position of each key between its ``start`` and ``stop``, or -1 if it is not there."""
        begins = self._directory()
        keys = keys.astype(np.uint64)
        high, low = (keys >> np.uint64(self.low_bits)).astype(np.int64), keys & np.uint64((1 << self.low_bits) - 1)
        at, end = np.maximum(begins[high], start), np.minimum(begins[high + 1], stop)
        found = np.full(len(keys), -1, np.int64)
        left = np.flatnonzero(at < end)
        at, stop, low = at[left], end[left], low[left]
        first, last = at, stop
        while (open_ := first < last).any():  # halve the runs of equal high parts
            middle = (first + last) >> 1
            below = (self._lows(np.minimum(middle, self.size - 1)) < low) & open_
            first, last = np.where(below, middle + 1, first), np.where(below | ~open_, last, middle)
        hit = first < stop
        hit[hit] = self._lows(first[hit]) == low[hit]
        found[left[hit]] = first[hit]
        return found


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes and their 256 levels, spread evenly over the sorted values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    levels = np.quantile(values, (np.arange(256) + 0.5) / 256)
    return np.clip(np.searchsorted((levels[1:] + levels[:-1]) / 2, values), 0, 255).astype(np.uint8), levels


class WordIndex:
    """Positions of 64-bit word hashes in a sorted table."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.begins = np.searchsorted(hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        high = (hashes >> np.uint64(44)).astype(np.int64)
        at, end = self.begins[high].astype(np.int64), self.begins[high + 1]
        found = np.full(len(hashes), -1, np.int64)
        left = np.flatnonzero(at < end)
        while len(left):
            equal = self.hashes[at[left]] == hashes[left]
            found[left[equal]] = at[left[equal]]
            left = left[~equal]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


class NgramTrie:
    """Frequent words with their counts, and under each the frequent pairs that begin with it.

    ``hashes`` are sorted. Every pair carries one number, stored as one of 256 levels.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self.index = WordIndex(hashes)
        self.counts = counts
        self.add_pairs(np.zeros(0, np.uint64), np.zeros(0))

    def __getstate__(self):
        return self.__dict__ | {"_first": None}

    @property
    def words(self) -> int:
        return len(self.counts)

    def add_pairs(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Set the pairs, given as sorted keys ``context * words + word``, and their numbers."""
        contexts = keys // np.uint64(max(1, self.words))
        self.successors = EliasFano(keys, self.words ** 2 + 1)
        self.pointers = EliasFano(np.searchsorted(contexts, np.arange(self.words + 1, dtype=np.uint64)), len(keys) + 1)
        self.codes, self.levels = _quantise(values)
        self._first = None

    def find_pairs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Position of each pair of word positions among the successors of its context, or -1."""
        if self._first is None:
            self._first = self.pointers.values().astype(np.int64)
        return self.successors.find(contexts * self.words + words, self._first[contexts], self._first[contexts + 1])

    def values(self, pairs: np.ndarray) -> np.ndarray:
        return self.levels[self.codes[pairs]]

"""A compressed full-text index over integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector with ranks: one bit a place and one count for each 64."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of ones before each place."""
        block = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class FMIndex:
    """Backward search over the wavelet matrix of the Burrows-Wheeler transform.

    ``symbols`` are integers from 0 up and end in a 0, which no pattern may
    hold: it ends each of the texts they are made of.  ``order`` lists the suffixes in order,
    so the matches of a pattern are one stretch of it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = _suffix_order(symbols)
        last = symbols[self.order - 1]
        kinds = int(symbols.max(initial=0)) + 1
        self._below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=kinds))))
        self._levels, starts, values = [], np.zeros(kinds, np.int64), np.arange(kinds)
        for level in range(max(1, (kinds - 1).bit_length()) - 1, -1, -1):
            bits = (last >> level) & 1 == 1
            row = _Bits(bits)
            self._levels.append((level, row))
            starts = self._step(row, (values >> level) & 1 == 1, starts)
            last = np.concatenate([last[~bits], last[bits]])
        self._starts = starts

    @staticmethod
    def _step(row: _Bits, one: np.ndarray, place: np.ndarray) -> np.ndarray:
        ones = row.ones(place)
        return np.where(one, row.zeros + ones, place - ones)

    def _move(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, row in self._levels:
            place = self._step(row, (symbol >> level) & 1 == 1, place)
        return place

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end of each pattern's matches in ``order``; patterns are the rows."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order), np.int64)
        for symbol in patterns.T[::-1]:
            base = self._below[symbol] - self._starts[symbol]
            low, high = base + self._move(symbol, low), base + self._move(symbol, high)
        return low, high


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by doubling the length that is compared."""
    size = len(symbols)
    rank, span = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(0, size - span)] = rank[span:] + 1
        keys = rank * (size + int(rank.max(initial=0)) + 2) + following
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([False], keys[order][1:] != keys[order][:-1]))
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        if not size or rank[order[-1]] == size - 1:
            return order
        span *= 2

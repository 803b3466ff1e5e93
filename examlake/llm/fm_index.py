"""A compressed full-text index over sequences of numbers.

The Burrows-Wheeler transform of all sequences is kept as a wavelet matrix of
packed bits, in which the number of times a symbol occurs before any place is
found with a few array operations. Backward search extends many patterns by one
symbol at a time, all in step.
"""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
_BEFORE = np.array([(0xFF00 >> i) & 0xFF for i in range(8)], dtype=np.uint8)


class _Bits:
    """Packed bits with counts before each byte."""

    def __init__(self, bits: np.ndarray) -> None:
        self._bytes = np.append(np.packbits(bits), np.uint8(0))
        self._counts = np.concatenate([[0], np.cumsum(_ONES[self._bytes[:-1]], dtype=np.int64)])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        byte = at >> 3
        return self._counts[byte] + _ONES[self._bytes[byte] & _BEFORE[at & 7]]


class FmIndex:
    """Index of ``symbols`` (1 or more; 0 ends a sequence)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = self._suffix_order(symbols)
        n_symbols = int(symbols.max(initial=0)) + 1
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        column = symbols[self.order - 1]
        self._levels: list[tuple[int, _Bits, int]] = []
        for level in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            bits = (column >> level) & 1
            ones = bits.astype(bool)
            self._levels.append((level, _Bits(bits.astype(np.uint8)), int((~ones).sum())))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(n_symbols)
        self._first = self._walk(every, np.zeros(n_symbols, dtype=np.int64))

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffix array by doubling; each end of a sequence counts as a symbol of its own."""
        ends = symbols == 0
        rank = symbols.astype(np.int64) + int(ends.sum())
        rank[ends] = np.arange(int(ends.sum()))
        step, n = 1, len(symbols)
        while True:
            after = np.concatenate([rank[step:] + 1, np.zeros(min(step, n), dtype=np.int64)])
            values, rank = np.unique(rank * (int(after.max(initial=0)) + 1) + after, return_inverse=True)
            if len(values) == n:
                return np.argsort(rank)
            step *= 2

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self._levels:
            ones = bits.ones_before(at)
            at = np.where((symbol >> level) & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of ``order`` whose suffixes start with each row of ``patterns``."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.order), dtype=np.int64)
        for column in patterns.T[::-1]:
            start = self._smaller[column] - self._first[column]
            low, high = start + self._walk(column, low), start + self._walk(column, high)
        return low, high

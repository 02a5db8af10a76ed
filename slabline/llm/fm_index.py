"""A compressed full-text index over integer symbols.

The Burrows-Wheeler transform of the text is held in a wavelet matrix, and
patterns are found by backward search, many at a time. Suffixes are ordered
by their first DEPTH symbols only, which is enough for patterns up to that
length.
"""

from __future__ import annotations

import numpy as np

DEPTH = 8


class _Bits:
    """A bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class FMIndex:
    """Index of a text of symbols from 1; 0 ends each sequence in it."""

    def __init__(self, text: np.ndarray):
        n, self.symbols = len(text), int(text.max(initial=0)) + 1
        rank, span = text.astype(np.int64), 1
        while span < DEPTH:  # rank by twice as many symbols each time
            after = np.zeros(n, np.int64)
            after[: n - span] = rank[span:] + 1
            rank = np.unique(rank * (n + self.symbols + 1) + after, return_inverse=True)[1]
            span *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        last = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.levels = []
        for bit in reversed(range(max(self.symbols - 1, 1).bit_length())):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, _Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        self.origin = self._descend(np.arange(self.symbols), np.zeros(self.symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> bit) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with symbol, then with what those in
        [low, high) start with."""
        shift = self.first[symbol] - self.origin[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift

"""FM-index over integer symbols: wavelet-matrix ranks, backward search and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffix array by prefix doubling. The last symbol must be smaller than all others.

    With ``depth``, suffixes need only be in order by that many symbols.
    """
    n, key, span = len(symbols), symbols.astype(np.int64), 1
    base = int(key.max()) + 2
    while base * base < 1 << 62 and span < n:  # several symbols fit into one sort key
        key = key * base + np.append(key[span:] + 1, np.zeros(span, np.int64))
        base, span = base * base + base, span * 2
    while True:
        order = np.argsort(key)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        if rank[order[-1]] == n - 1 or span > n or depth and span >= depth:
            return order
        key = rank * np.int64(n + 1) + np.append(rank[span:] + 1, np.zeros(span, np.int64))
        span *= 2


class Bits:
    """A bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.ones = int(counts.sum())
        self.zeros = len(bits) - self.ones

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Ranks of any symbol in a sequence, one bit vector per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[int, Bits]] = []
        for bit in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            self._levels.append((bit, Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before position ``at``, for arrays of both."""
        start = np.zeros(len(at), dtype=np.int64)
        for bit, bits in self._levels:
            one = (symbol >> bit) & 1 == 1
            low, high = bits.rank(start), bits.rank(at)
            start = np.where(one, bits.zeros + low, start - low)
            at = np.where(one, bits.zeros + high, at - high)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """Symbols at positions ``at``."""
        out = np.zeros(len(at), dtype=np.int64)
        for bit, bits in self._levels:
            one, ones = bits.get(at), bits.rank(at)
            out |= one.astype(np.int64) << bit
            at = np.where(one, bits.zeros + ones, at - ones)
        return out

    def symbols_within(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct symbol of every range [low, high), with its ranks at both ends.

        All ranges are split level by level; a side without symbols ends there.
        """
        symbol = start = np.zeros(len(low), dtype=np.int64)
        for bit, bits in self._levels:
            base, a, b = bits.rank(start), bits.rank(low), bits.rank(high)
            zero, one = np.flatnonzero(b - a < high - low), np.flatnonzero(a < b)
            split = lambda x, ones: np.concatenate([(x - ones)[zero], (bits.zeros + ones)[one]])
            low, high, start = split(low, a), split(high, b), split(start, base)
            symbol = np.concatenate([symbol[zero], symbol[one] | 1 << bit])
        return symbol, low - start, high - start


class FMIndex:
    """Index of a sequence of symbols above 0; finds every occurrence of a phrase."""

    SAMPLE = 16

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.size = len(text)
        self._ranks = WaveletMatrix(text[order - 1])
        self._before = np.append(0, np.cumsum(np.bincount(text)))
        sampled = order % self.SAMPLE == 0
        self._sampled, self._positions = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) that start with each row of ``phrases``, by backward search."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            c = symbol[alive]
            known = c < len(self._before) - 1
            low[alive[~known]] = high[alive[~known]] = 0
            alive, c = alive[known], c[known]
            low[alive] = self._before[c] + self._ranks.rank(c, low[alive])
            high[alive] = self._before[c] + self._ranks.rank(c, high[alive])
            alive = alive[low[alive] < high[alive]]
        empty = low >= high
        low[empty] = high[empty] = 0
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, stepping back to the nearest sampled one."""
        out = np.zeros(len(rows), dtype=np.int64)
        left, at, steps = np.arange(len(rows)), rows, 0
        while len(left):
            hit = self._sampled.get(at)
            out[left[hit]] = self._positions[self._sampled.rank(at[hit])] + steps
            left, at = left[~hit], at[~hit]
            c = self._ranks.symbol(at)
            at = self._before[c] + self._ranks.rank(c, at)
            steps += 1
        return out

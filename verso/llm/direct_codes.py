"""Directly addressable variable-length codes for unsigned integers.

A value is cut into 8-bit chunks. Level 0 holds the lowest chunk of every value, level 1 the next
chunk of the values that have one, and so on. A bitmap per level marks the values that continue,
and a directory of running bit counts turns "the i-th value continues" into its place on the next
level. So any value is read with one probe per level, and small values take one byte.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers."""
    rest = np.ascontiguousarray(values, dtype="<u4")
    parts = []
    while True:
        more = rest > 0xFF
        words = np.packbits(np.append(more, np.zeros(-len(more) % 64, bool)), bitorder="little").view("<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        parts.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes(), words.tobytes(), ranks.astype("<u4").tobytes()))
        rest = rest[more] >> 8
        if not len(rest):
            break
    header = np.array([len(parts), *(p[0] for p in parts)], dtype="<u4").tobytes()
    return header + b"".join(x for p in parts for x in p[1:])


class DirectCodes:
    """Reads values of ``encode`` at any positions without decoding the others."""

    def __init__(self, raw: bytes):
        levels = int(np.frombuffer(raw, "<u4", 1)[0])
        sizes = np.frombuffer(raw, "<u4", levels, 4).tolist()
        at = 4 * (levels + 1)
        self._levels = []
        for n in sizes:
            blocks = -(-n // 64)
            chunks = np.frombuffer(raw, np.uint8, n, at)
            words = np.frombuffer(raw, "<u8", blocks, at + n)
            ranks = np.frombuffer(raw, "<u4", blocks, at + n + 8 * blocks)
            self._levels.append((chunks, words, ranks))
            at += n + 12 * blocks
        self.size = sizes[0]

    def __len__(self) -> int:
        return self.size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Values at ``positions``, in that order."""
        where = np.asarray(positions, dtype=np.int64)
        out = np.zeros(len(where), dtype="<u4")
        target = np.arange(len(where))
        for shift, (chunks, words, ranks) in enumerate(self._levels):
            out[target] |= chunks[where].astype("<u4") << np.uint32(8 * shift)
            word, bit = words[where >> 6], (where & 63).astype(np.uint64)
            more = (word >> bit) & np.uint64(1) == 1
            below = word[more] & ((np.uint64(1) << bit[more]) - np.uint64(1))
            target = target[more]
            where = ranks[where[more] >> 6].astype(np.int64) + np.bitwise_count(below)
            if not len(target):
                break
        return out

    def range(self, start: int, end: int) -> np.ndarray:
        """Values from ``start`` up to, not including, ``end``."""
        return self.at(np.arange(start, end))

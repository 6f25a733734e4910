"""Whole-batch text primitives on numpy arrays, used inside Spark tasks.

A batch of texts is one byte buffer plus document offsets. Words are found and hashed for the
whole buffer at once, so the cost per word is a few array passes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)

# Byte classes. A word is a maximal run of bytes for which the table holds True.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_HEAD = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


@dataclass
class Texts:
    """Texts of one block: document ids, their UTF-8 bytes end to end, and where each begins."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


def text_block(ids: pa.Array, text: pa.Array) -> Texts:
    """View Arrow columns as a ``Texts``; a null text is empty."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    raw = text.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]] if len(offsets) else data
    return Texts(ids.to_numpy(zero_copy_only=False).astype(np.int64), data, offsets - offsets[0])


def blocks(
    batches: Iterable[pa.RecordBatch], key: str = "doc_id", text: str = "text", max_bytes: int = 4 << 20
) -> Iterator[Texts]:
    """Cut Arrow batches into blocks of about ``max_bytes``; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = text_block(batch.column(key), batch.column(text))
        at = 0
        while at < len(whole):
            end = int(np.searchsorted(whole.offsets, whole.offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(whole))
            lo, hi = whole.offsets[at], whole.offsets[end]
            yield Texts(whole.ids[at:end], whole.data[lo:hi], whole.offsets[at : end + 1] - lo)
            at = end


@dataclass
class Words:
    """Words of a block: byte spans in order, and the index of each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(block: Texts, table: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes in the class ``table``; a run never crosses documents."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = table[block.data]
    border = np.zeros(len(block.data) + 1, dtype=bool)
    border[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """One 64-bit hash per word, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = words.ends - words.starts
    out = mix(length.astype(U64) + BASE)
    left = np.arange(len(out))
    at = 0
    while len(left):
        rest = length[left] - at
        piece = eight[words.starts[left] + at] & _HEAD[np.minimum(rest, 8)]
        out[left] = mix(out[left] * BASE + piece)
        left = left[rest > 8]
        at += 8
    return out


def rolling_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash (mod 2**64) of each ``size`` consecutive values, built by doubling.

    Entry i covers values[i : i + size]; the result has len(values) - size + 1 entries.
    """
    if len(values) < size:
        return np.zeros(0, dtype=U64)
    power, span = values.astype(U64, copy=False), 1
    out, done = None, 0
    factor = int(BASE)
    while True:
        if size & span:
            if out is None:
                out, done = power, span
            else:
                n = len(values) - done - span + 1
                out, done = out[:n] * U64(factor) + power[done : done + n], done + span
        if done == size:
            return out
        n = len(power) - span
        power = power[:n] * U64(factor) + power[span : span + n]
        factor, span = factor * factor % 2**64, span * 2


def rolling_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    low, span = values, 1
    while span * 2 <= size:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    n = len(values) - size + 1
    return np.minimum(low[:n], low[size - span : size - span + n])


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the windows of ``size`` items that lie within one document."""
    last = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], last)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate starts[i], starts[i] + 1, ... (counts[i] of them)."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    begin = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - begin, counts)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions below ``size`` that lie in any span [start, end)."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def planes(values: np.ndarray) -> bytes:
    """Bytes of ``values`` with the low bytes first, then the next, so that a codec packs the zeros."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype: str) -> np.ndarray:
    """Inverse of ``planes``."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def binary_column(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose i-th value is the next counts[i] items of ``data``."""
    ends = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts * data.itemsize, out=ends[1:])
    large = pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return large.cast(pa.binary())

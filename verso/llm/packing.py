"""Packing documents into fixed-length training sequences by repeated length patterns.

Only lengths matter for packing, and there are at most ``capacity`` of them. So the plan is made
on the histogram of lengths: enumerate patterns of two or three lengths that fill a sequence
exactly, fit how often to repeat each by non-negative least squares, round down, and pack what is
left best-fit, largest first. Spark then numbers the pieces of each length and hands every piece
the slot with its number. The plan's size depends on ``capacity``, not on the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verso.llm.arrays import blocks, ranges
from verso.llm.tokens import Encoder
from verso.session import cut

FITTED = 0.8  # share of the fitted repeats that is used; the rest gives best fit enough to choose from

Pattern = tuple[tuple[int, ...], int]


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of the given lengths that add up to ``capacity``, one per row (0: unused)."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    keep = (a >= b) & (c >= 0) & (c <= b)
    a, b, c = a[keep], b[keep], c[keep]
    keep = (c == 0) | present[c]
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats x that bring the lengths used by ``patterns`` close to ``histogram``.

    Accelerated projected gradient; a pattern's column holds how often it uses each length. A length
    weighs as much as its tokens, since long pieces that are left over are the hardest to place.
    """
    size = len(histogram)
    weight = np.arange(size) / size

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, j], x, size) for j in range(patterns.shape[1]))
        total[0] = 0
        return total

    def gradient(x: np.ndarray) -> np.ndarray:
        rest = (used(x) - histogram) * weight
        return rest[patterns].sum(axis=1)

    # Row sums of A^T W A bound its largest eigenvalue.
    step = 1.0 / max(float((used(np.ones(len(patterns))) * weight)[patterns].sum(axis=1).max()), 1e-9)
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(y - step * gradient(y), 0)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns with repeats that use each length exactly as often as ``histogram`` says.

    ``histogram[n]`` counts the pieces of length n, 1 <= n <= capacity.
    """
    left = histogram.astype(np.int64).copy()
    plan: list[Pattern] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = FITTED * fit_repeats(patterns, left.astype(float))
        # Fractions carry over to the next pattern, so that many small repeats still add up.
        whole = np.diff(np.floor(np.cumsum(repeats) + 1e-6), prepend=0).astype(np.int64)
        for i in np.flatnonzero(whole):
            parts = tuple(int(n) for n in patterns[i] if n)
            fits = min(int(whole[i]), *(int(left[n]) // parts.count(n) for n in parts))
            if fits:
                plan.append((parts, fits))
                for n in parts:
                    left[n] -= fits
    return plan + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack the counted lengths largest first, each into the fullest sequence that has room."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    free = np.zeros(capacity + 1, dtype=bool)
    for n in np.flatnonzero(left)[::-1].tolist():
        count = int(left[n])
        while count:
            room = n + int(np.argmax(free[n:])) if free[n:].any() else capacity
            if free[room]:
                parts, there = next(iter(open_[room].items()))
                put, each = min(count, there), 1
                open_[room][parts] -= put
                if put == there:
                    del open_[room][parts]
                    free[room] = bool(open_[room])
            else:
                each = min(capacity // n, count)
                parts, put = (), count // each
            count -= put * each
            after = room - n * each
            full = parts + (n,) * each
            open_[after][full] = open_[after].get(full, 0) + put
            free[after] = True
    return [(parts, times) for group in open_.values() for parts, times in group.items()]


class Slots:
    """Where the k-th piece of each length goes, looked up for whole arrays."""

    def __init__(self, plan: list[Pattern], capacity: int):
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        sequence = 0
        for parts, times in plan:
            offset = 0
            for n in parts:
                runs[n].append((times, sequence, offset))
                offset += n
            sequence += times
        self.sequences = sequence
        lengths = sorted(runs)
        flat = np.array([r for n in lengths for r in runs[n]], dtype=np.int64).reshape(-1, 3)
        of = np.repeat(lengths, [len(runs[n]) for n in lengths]).astype(np.int64)
        before = np.cumsum(flat[:, 0]) - flat[:, 0]
        self._start = before
        self._base = np.zeros(capacity + 2, dtype=np.int64)
        first = np.searchsorted(of, lengths)
        self._base[lengths] = before[first] if len(lengths) else 0
        self._sequence, self._offset = flat[:, 1], flat[:, 2]

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for piece ``number`` (from 0) of each ``length``."""
        place = self._base[length] + number
        run = np.searchsorted(self._start, place, side="right") - 1
        return self._sequence[run] + place - self._start[run], self._offset[run]


def _count_up(values: np.ndarray) -> np.ndarray:
    """For each item, how many equal items come before it."""
    order = np.argsort(values, kind="stable")
    new = np.flatnonzero(np.diff(values[order], prepend=-1))
    out = np.empty(len(values), dtype=np.int64)
    out[order] = np.arange(len(values)) - np.repeat(new, np.diff(np.append(new, len(values))))
    return out


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, spaces: bool, capacity: int) -> DataFrame:
    """Token lengths of all documents, longer ones cut; pieces of a length are numbered within a partition."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer, end_id, spaces), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for block in blocks(batches):
            ids, first = encoder.encode(block)
            sizes = np.diff(first)
            count = -(-sizes // capacity)
            head = sizes - (count - 1) * capacity
            doc = np.repeat(np.arange(len(block)), count)
            piece = ranges(np.zeros(len(count), np.int64), count)
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[doc], capacity)
            at = first[:-1][doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
            number = seen[length] + _count_up(length)
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.record_batch(
                [pa.array(block.ids[doc]), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64()), pa.array(np.full(len(doc), part, np.int32)), pa.array(number)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, spaces: bool = True, capacity: int = 1024
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` (unique, not null) and ``text``; a null text is empty and takes one token, the
    end id. A document longer than ``capacity`` is cut into full pieces, the first of which may be
    shorter. Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``; the pieces of a sequence follow each other without gaps. An empty table gives no rows.
    """
    pieces = cut(cut_pieces(docs, tokenizer, end_id, spaces, capacity))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        histogram[row["length"]] = row["n"]
    slots = Slots(plan_sequences(histogram, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = slots.of(length, number)
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch(
                [*kept, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    numbered = pieces.join(bases, ["length", "part"]).withColumn("number", F.col("base") + F.col("number"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )

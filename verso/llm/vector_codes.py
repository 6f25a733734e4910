"""Compressing vectors to one byte per part, with entries found by orchard search.

Vectors are cut into equal parts, and each part is replaced by the nearest entry of its own codebook.
Every entry keeps a list of all others by their distance from it. A search walks the list of the best
entry so far; when one is nearer to the vector, it goes on in the list of that one. It can stop at
entries that are more than twice as far from the best one as the vector is: none of them is nearer.

All arithmetic is on integers, so results do not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.session import cut

SCALE = 1024
LARGEST = 1 << 18  # components of this size would overflow the sum of squares
AT_ONCE = 4096


class Codebook:
    """Entries of one part of the vectors, each with the other entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self._near = np.argsort(self._between, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, the lower index of equal ones, and its squared distance."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        place = np.zeros(len(points), np.int64)  # in the list of the best entry
        active = np.arange(len(points))
        while len(active):
            entry = self._near[best[active], place[active]]
            # Twice the distance, squared. Entries exactly that far may still tie with the best one.
            inside = self._between[best[active], entry] <= 4 * distance[active]
            active, entry = active[inside], entry[inside]
            place[active] += 1
            new = ~visited[active, entry]
            who, entry = active[new], entry[new]
            visited[who, entry] = True
            found = ((points[who] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[who]) | (found == distance[who]) & (entry < best[who])
            who = who[better]
            best[who], distance[who], place[who] = entry[better], found[better], 0
            active = active[place[active] < len(self.entries)]
        return best, distance


def _points(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as integers, (rows, parts, components)."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            rows = batch.slice(at, AT_ONCE)
            flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield rows, np.floor(flat * SCALE).astype(np.int64).reshape(rows.num_rows, parts, -1)


def _usable(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """Rows whose vector can be coded: as long as the one of the smallest id, with numbers throughout."""
    sound = F.forall(F.col("vector"), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    found = vectors.withColumn("vector", F.col(column)).where(F.col("vector").isNotNull() & (F.size("vector") > 0) & sound)
    first = found.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    if first and first["n"] % parts:
        raise ValueError(f"vectors of {first['n']} components cannot be cut into {parts} equal parts")
    return found.where(F.size("vector") == (first["n"] if first else 0))


def train_codebooks(usable: DataFrame, parts: int, entries: int, rounds: int) -> list[Codebook]:
    """Codebooks that start from the vectors with the smallest ids and move to the mean of what they attract."""
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return []
    (_, start), = _points(iter([first.combine_chunks().to_batches()[0]]), parts)
    width = start.shape[2]
    books = [Codebook(start[:, p]) for p in range(parts)]
    for _ in range(rounds):
        shared = usable.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, entries, width + 1), np.int64)  # the last column counts
            for _, points in _points(batches, parts):
                for p, book in enumerate(shared.value):
                    np.add.at(total[p], book.nearest(points[:, p])[0], np.insert(points[:, p], width, 1, axis=1))
            part, entry = np.nonzero(total[:, :, width])
            yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                  names=["part", "entry", "sums"])

        sums = usable.select("vector").mapInArrow(add_up, "part long, entry long, sums array<long>")
        moved = sums.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
        centres = [book.entries.copy() for book in books]
        for row in moved.collect():  # one row per entry
            centres[row["part"]][row["entry"]] = [row[f"s{i}"] // row[f"s{width}"] for i in range(width)]
        books = [Codebook(c) for c in centres]
    return books


def encode_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code every vector by the nearest entry of each part's codebook.

    Takes ``vec_id``, ``label`` and the vectors in ``column``; other columns are ignored. Rows are dropped
    where the vector is null or empty, holds a null, NaN or infinite component or one of 2**18 or more, or
    is not as long as the vector with the smallest id. Components are multiplied by 1024 and rounded down.
    Codebooks start from the ``entries`` smallest ids, null last, and are moved ``rounds`` times.

    Returns ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared distance from what the code
    stands for), ``label_error`` (its sum over the rows with the same label, null being one) and
    ``codebooks_sha256``. Repeated rows are coded each. Without any usable vector there are no rows.
    """
    usable = _usable(vectors.select("vec_id", "label", column), column, parts)
    books = train_codebooks(usable, parts, entries, rounds)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in _points(batches, parts):
            found = [book.nearest(points[:, p]) for p, book in enumerate(shared.value)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.record_batch([rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                   pa.array(error)], names=["vec_id", "label", "code", "error"])

    kinds = dict(usable.dtypes)
    coded = cut(usable.select("vec_id", "label", "vector").mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    ))
    per_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    numbers = ",".join(str(x) for book in books for x in book.entries.ravel())
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )

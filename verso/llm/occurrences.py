"""Finding the earliest of equal pieces of text across a corpus.

A piece (a window of words, a stretch of bytes) is known by a 64-bit hash. Each block of documents
settles its own repeats and sends one entry per distinct hash. Entries travel packed, thousands to
a row, in buckets that depend only on content; so equal pieces meet, and one that fills a third of
the corpus arrives once per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.arrays import Texts, from_planes, planes

SPANS = "doc_id long, spans binary"


def n_buckets(spark: SparkSession) -> int:
    """Buckets for packed entries: some for each shuffle partition, so that their sizes even out."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 32)


def in_id_order(block: Texts) -> np.ndarray:
    """Document indices of a block by ascending id."""
    return np.argsort(block.ids, kind="stable")


def first_seen(*keys: np.ndarray) -> np.ndarray:
    """Mask of the items that no earlier item equals in all ``keys``."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    out = np.zeros(len(order), dtype=bool)
    out[order[new]] = True
    return out


@dataclass
class Entries:
    """Pieces with their document, start, length in starts, and one or more hashes."""

    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hashes: tuple[np.ndarray, ...]

    def take(self, which: np.ndarray) -> "Entries":
        return Entries(self.doc[which], self.start[which], self.size[which], tuple(h[which] for h in self.hashes))

    def sorted(self) -> "Entries":
        """By document and start, so that the first of equal pieces is the earliest."""
        return self.take(np.lexsort((self.start, self.doc)))


def pack(entries: Entries, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; entries keep their order within it."""
    order = np.argsort(bucket, kind="stable")
    entries, bucket = entries.take(order), bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = entries.take(slice(a, b))
        new = np.flatnonzero(np.append(True, np.diff(part.doc) != 0))
        step = np.diff(part.start, prepend=0).astype("<i4")
        head = np.array([b - a, len(new), len(part.hashes)], "<i4").tobytes()
        rows.append(head + planes(part.doc[new].astype("<i8")) + planes(np.diff(np.append(new, b - a)).astype("<i4"))
                    + planes(step) + planes(part.size.astype("<i4")) + b"".join(h.tobytes() for h in part.hashes))
    return pa.record_batch([pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array(rows, pa.binary())],
                           names=["bucket", "entries"])


def unpack(rows: pa.ChunkedArray) -> Entries:
    """All entries of the packed rows, one after the other."""
    parts = []
    for value in rows:
        raw = value.as_buffer()
        n, docs, hashes = np.frombuffer(raw, "<i4", 3).tolist()
        at, fields = 12, []
        for kind, count in (("<i8", docs), ("<i4", docs), ("<i4", n), ("<i4", n)):
            size = np.dtype(kind).itemsize * count
            fields.append(from_planes(raw[at : at + size], kind))
            at += size
        found = tuple(np.frombuffer(raw, "<u8", n, at + 8 * n * i) for i in range(hashes))
        parts.append((np.repeat(fields[0], fields[1]), np.cumsum(fields[2], dtype=np.int64), fields[3], found))
    columns = list(zip(*parts))
    return Entries(*(np.concatenate(c) for c in columns[:3]), tuple(np.concatenate(h) for h in zip(*columns[3])))


def span_rows(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Spans [start, end) merged where they overlap or touch, one row per document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        # Offsetting each document's spans keeps them apart under one running maximum.
        width = int(end.max()) + 2
        shift = np.cumsum(np.diff(doc, prepend=doc[0]) != 0) * width
        reach = np.maximum.accumulate(end + shift)
        new = np.append(True, (start + shift)[1:] > reach[:-1])
        last = np.append(new[1:], True)
        doc, start, end = doc[new], start[new], (reach - shift)[last]
    cuts = np.flatnonzero(np.append(True, np.diff(doc) != 0)) if len(doc) else np.zeros(0, np.int64)
    pairs = np.stack([start, end], axis=1).astype("<i4")
    values = [pairs[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(doc)))]
    return pa.record_batch([pa.array(doc[cuts]), pa.array(values, pa.binary())], names=["doc_id", "spans"])


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, spans``: every document with the list of its packed spans, null without any."""
    listed = spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    return docs.select("doc_id", "text").join(listed, "doc_id", "left")


def block_spans(lists: list[list[bytes] | None], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of a block's documents as positions in the block."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for values, offset in zip(lists, offsets.tolist()):
        if values:
            pairs = np.frombuffer(b"".join(values), "<i4").reshape(-1, 2).astype(np.int64) + offset
            starts.append(pairs[:, 0])
            ends.append(pairs[:, 1])
    return np.concatenate(starts), np.concatenate(ends)

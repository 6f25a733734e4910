"""Removing passages of words that already occur earlier in the corpus.

Every window of consecutive words gets a Rabin-Karp hash. Spark brings equal hashes together, all
but the earliest window of a hash are repeats, and overlapping repeats merge into maximal removal
intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verso.llm.arrays import blocks, covered, find_words, hash_words, mix, ranges, rolling_hash, rolling_min
from verso.llm.occurrences import (
    SPANS, Entries, block_spans, first_seen, in_id_order, n_buckets, pack, span_rows, unpack, with_spans,
)

ANCHOR = 5  # words whose least hash in a window picks the bucket


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Word spans of each document that windows with an earlier equal cover (packed, several rows per document)."""
    buckets = n_buckets(docs.sparkSession)
    anchor = min(ANCHOR, window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block)
            order = in_id_order(block)
            count = np.maximum(words.counts[order] - window + 1, 0)
            at = ranges(words.first[:-1][order], count)
            if not len(at):
                continue
            hashes = hash_words(block.data, words)
            # Neighbouring windows mostly share their least anchor, and so their bucket.
            low = rolling_min(mix(rolling_hash(hashes, anchor)), window - anchor + 1)[at]
            start = at - np.repeat(words.first[:-1][order], count)
            found = Entries(np.repeat(block.ids[order], count), start, np.ones(len(at), np.int32),
                            (rolling_hash(hashes, window)[at],))
            new = first_seen(found.hashes[0])
            yield pack(found.take(new), (low[new] % np.uint64(buckets)).astype(np.int64))
            old = found.take(~new)
            if len(old.doc):  # settled here; size 0 tells the next step to pass them on
                old.size[:] = 0
                yield pack(old, (mix(old.doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64))

    def settle(table: pa.Table) -> pa.Table:
        found = unpack(table.column("entries"))
        settled = found.size == 0
        old, found = found.take(settled), found.take(~settled).sorted()
        again = found.take(~first_seen(found.hashes[0]))
        doc, start = np.append(old.doc, again.doc), np.append(old.start, again.start)
        return pa.Table.from_batches([span_rows(doc, start, start + window)])

    packed = docs.select("doc_id", "text").mapInArrow(windows, "bucket int, entries binary")
    return packed.groupBy("bucket").applyInArrow(settle, SPANS)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Windows
    are judged on the input, not on what is left. Takes ``doc_id`` (unique, not null) and ``text``;
    words are separated by ASCII white space, and a null text has none. Windows are equal when
    their 64-bit hashes and buckets are.

    Returns ``doc_id, n_words, n_removed, text`` for every document, with the words that stay
    joined by one blank.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, done = batch.column("spans").to_pylist(), 0
            for block in blocks([batch]):
                words = find_words(block)
                n = len(words.starts)
                gone = covered(n, *block_spans(spans[done : done + len(block)], words.first))
                done += len(block)
                kept = np.flatnonzero(~gone)
                size = words.ends[kept] - words.starts[kept] + 1
                data = np.append(block.data, np.uint8(0))[ranges(words.starts[kept], size)]
                ends = np.append(0, np.cumsum(size))
                data[ends[1:] - 1] = 0x20
                per_doc = ends[np.searchsorted(kept, words.first)]
                texts = [data[a : max(b - 1, a)].tobytes() for a, b in zip(per_doc[:-1], per_doc[1:])]
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                yield pa.record_batch(
                    [pa.array(block.ids), pa.array(words.counts), pa.array(removed),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return with_spans(docs, repeated_passages(docs, window)).mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string"
    )

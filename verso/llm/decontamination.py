"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of ten words. Each block of documents gets an FM-index, in
which all windows are searched at once; their occurrences are located and merged into spans.
Words that no window uses cannot be part of an occurrence, so the index holds only stretches of
benchmark words that are long enough for the shortest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.llm.arrays import ALNUM, LOWER, Texts, blocks, covered, find_words, hash_words, ranges, text_block
from verso.llm.fm_index import FMIndex

MATCHES = "doc_id long, n_words long, items array<long>, hit_from array<int>, hit_to array<int>, from_byte array<int>, to_byte array<int>"


@dataclass
class Phrases:
    """Distinct windows of the benchmark as rows of symbols, by length, with the items that hold each."""

    words: np.ndarray
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # windows, first item of each, items


def _lower(block: Texts) -> Texts:
    return Texts(block.ids, LOWER[block.data], block.offsets)


def make_phrases(items: pa.Table, window: int) -> Phrases:
    """Cut items (``item_id``, ``text``) into windows; a shorter item is one window."""
    items = items.combine_chunks()
    texts = _lower(text_block(items["item_id"].combine_chunks(), items["text"].combine_chunks()))
    found = find_words(texts, ALNUM)
    words, symbols = np.unique(hash_words(texts.data, found), return_inverse=True)
    symbols = symbols.astype(np.int64) + 2
    by_length = []
    sizes = np.minimum(found.counts, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == size)
        count = found.counts[own] - size + 1
        starts = ranges(found.first[:-1][own], count)
        rows, which = np.unique(symbols[starts[:, None] + np.arange(size)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.repeat(texts.ids[own], count)], axis=1), axis=0)
        by_length.append((rows, np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1]))
    return Phrases(words, by_length)


def match_block(block: Texts, phrases: Phrases) -> pa.RecordBatch:
    """Words, matching items and hit spans (in words and in bytes) of each document in a block."""
    lower = _lower(block)
    words = find_words(lower, ALNUM)
    n = len(words.starts)
    hit = np.zeros(n, dtype=bool)
    pairs = np.zeros((0, 2), dtype=np.int64)
    if n and phrases.by_length:
        hashes = hash_words(lower.data, words)
        at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
        known = phrases.words[at] == hashes
        # Stretches of known words within one document, long enough for the shortest window.
        border = np.zeros(n + 1, dtype=bool)
        border[words.first] = True
        first = np.flatnonzero(known & (border[:-1] | ~np.append(False, known[:-1])))
        last = np.flatnonzero(known & (border[1:] | ~np.append(known[1:], False))) + 1
        long = last - first >= phrases.by_length[0][0].shape[1]
        first, size = first[long], (last - first)[long]
        if len(first):
            # Each stretch ends with the separator 1, whose place belongs to no word.
            place = ranges(first, size + 1)
            symbols = at[np.minimum(place, n - 1)] + 2
            symbols[np.cumsum(size + 1) - 1] = 1
            index = FMIndex(symbols)
            found = []
            doc_of = words.doc_of()
            for rows, item_at, items in phrases.by_length:
                low, high = index.search(rows)
                which = np.repeat(np.arange(len(rows)), high - low)
                start = place[index.locate(ranges(low, high - low))]
                hit |= covered(n, start, start + rows.shape[1])
                seen = np.unique(np.stack([doc_of[start], which], axis=1), axis=0)
                count = np.diff(item_at)[seen[:, 1]]
                found.append(np.stack([np.repeat(seen[:, 0], count), items[ranges(item_at[seen[:, 1]], count)]], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
    border = np.zeros(n + 1, dtype=bool)
    border[words.first] = True
    start = np.flatnonzero(hit & (border[:-1] | ~np.append(False, hit[:-1])))
    end = np.flatnonzero(hit & (border[1:] | ~np.append(hit[1:], False))) + 1
    doc = np.searchsorted(words.first, start, side="right") - 1
    spans = np.searchsorted(doc, np.arange(len(block) + 1)).astype(np.int32)

    def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))

    offset, word0 = block.offsets[doc], words.first[doc]
    return pa.record_batch(
        [
            pa.array(block.ids), pa.array(words.counts),
            lists(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(block) + 1)), pa.int64()),
            lists(start - word0, spans, pa.int32()), lists(end - word0, spans, pa.int32()),
            lists(words.starts[start] - offset, spans, pa.int32()), lists(words.ends[end - 1] - offset, spans, pa.int32()),
        ],
        names=["doc_id", "n_words", "items", "hit_from", "hit_to", "from_byte", "to_byte"],
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, items_at_once: int = 100_000) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Takes documents (``doc_id`` unique and not null, ``text``) and items (``item_id``, ``text``).
    Words are runs of letters and digits, A-Z in lower case; a null text has none. An item with
    fewer words is one window; one without words, or without an id, matches nothing.

    Returns one row per document: ``doc_id, n_words, n_hit`` (words inside any occurrence),
    ``items`` (sorted ids) and ``spans``, the merged byte ranges of the hit words. The benchmark is
    sent to the tasks in blocks of ``items_at_once``; with more items, documents are read once per
    block.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    n_blocks = max(-(-items.count() // items_at_once), 1)
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    source, parts = docs.select("doc_id", "text"), []
    for b in range(n_blocks):
        phrases = docs.sparkSession.sparkContext.broadcast(make_phrases(items.where(block_of == b).toArrow(), window))

        def match(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                yield match_block(block, phrases.value)

        parts.append(source.mapInArrow(match, MATCHES))
    spans = {c: F.col(c) for c in ("hit_from", "hit_to", "from_byte", "to_byte")}
    found = parts[0].select("doc_id", "n_words", "items", F.arrays_zip(*spans.values()).alias("spans"))
    if n_blocks > 1:
        for part in parts[1:]:
            found = found.unionAll(part.select("doc_id", "n_words", "items", F.arrays_zip(*spans.values()).alias("spans")))
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        ).withColumn("spans", F.expr(_MERGE))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["hit_to"] - s["hit_from"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), "items",
        F.transform("spans", lambda s: F.struct(s["from_byte"].alias("start"), s["to_byte"].alias("end"))).alias("spans"),
    )


# Joins sorted spans that overlap or touch in words.
_MERGE = """
aggregate(spans, slice(spans, 1, 0), (done, s) -> CASE
  WHEN size(done) = 0 OR element_at(done, -1).hit_to < s.hit_from THEN array_append(done, s)
  ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
    'hit_from', element_at(done, -1).hit_from, 'hit_to', greatest(element_at(done, -1).hit_to, s.hit_to),
    'from_byte', element_at(done, -1).from_byte, 'to_byte', greatest(element_at(done, -1).to_byte, s.to_byte)))
END)
"""

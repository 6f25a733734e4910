"""Removing byte strings that already occur earlier in the corpus, by suffix sorting.

Suffix structures need their text in one place, so the corpus is first cut to what can repeat. The
least 32-byte hash in a 100-byte window is its anchor; equal windows have equal anchors. Windows
with one anchor that follow each other form a context. Spark groups contexts by anchor:

* an anchor with one context has no repeats;
* of identical contexts, all but the earliest are repeats from end to end;
* different contexts under one anchor may share some windows. Only their text is gathered, in
  shards. There, stretches whose windows do not recur are set aside, and of identical stretches all but
  the earliest are repeats. Of the rest, a Burrows-Wheeler transform tells which suffixes share at least
  100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verso.llm.arrays import U64, blocks, covered, mix, ranges, rolling_hash, rolling_min
from verso.llm.fm_index import WaveletMatrix, suffix_order
from verso.llm.occurrences import (
    SPANS, Entries, block_spans, first_seen, in_id_order, n_buckets, pack, span_rows, unpack, with_spans,
)
from verso.session import cut

BYTE_HASH = mix(np.arange(1, 257, dtype=U64))
STEP = 0xC2B2AE3D27D4EB4F
CHUNK = 4 << 20  # bytes of text that are compared at once, where anchors allow


def shared_prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Mask over ``order``: True where a suffix and the one before it share fewer than ``length`` symbols.

    Starts from the interval of all suffixes and extends strings to the left, one symbol per round,
    on the Burrows-Wheeler transform. Round k finds the borders with exactly k shared symbols. An
    interval that brings no new border is not extended, and the search stops at ``length``.
    """
    n = len(text)
    transform = WaveletMatrix(text[order - 1])
    before = np.append(0, np.cumsum(np.bincount(text, minlength=int(text.max()) + 1)))
    border = np.zeros(n + 1, dtype=bool)
    border[0] = border[n] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        symbol, start, end = transform.symbols_within(low, high)
        start, end = before[symbol] + start, before[symbol] + end
        new = np.flatnonzero(~border[end] | (end == n))
        if len(new):
            new = new[np.unique(end[new], return_index=True)[1]]
        border[end[new]] = True
        low, high = start[new], end[new]
        if not len(low):
            break
    return border[:n]


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2**64."""
    out = np.full(count, base, dtype=U64)
    out[:1] = 1
    return np.cumprod(out)


def recurring_stretches(text: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``length`` bytes recur, by their hash: first window and number of windows of each stretch.

    Piece i of ``text`` has ``count[i]`` windows, from ``first[i]`` on.
    """
    at = ranges(first, count)
    hashes = mix(rolling_hash(BYTE_HASH[text], length))[at]
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    again = np.sort(order[np.append(equal, False) | np.append(False, equal)])
    piece = np.repeat(np.arange(len(first)), count)[again]
    new = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
    return at[again[new]], np.diff(np.append(new, len(again)))


def repeated_windows(text: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the joined ``text`` in which every string of ``length`` bytes occurs earlier too.

    A string lies within one piece. Pieces are given in order, with at least ``length`` bytes each.
    """
    data = np.frombuffer(b"".join(text), np.uint8)
    sizes = np.array([len(t) for t in text])
    begin, count = recurring_stretches(data, np.cumsum(sizes) - sizes, sizes - length + 1, length)
    known: set[bytes] = set()
    new = np.zeros(len(begin), dtype=bool)
    parts = []
    for i, (a, b) in enumerate(zip(begin.tolist(), (begin + count + length - 1).tolist())):
        part = data[a:b].tobytes()
        if part not in known:
            known.add(part)
            parts.append(part)
            new[i] = True
    start, end = begin[~new], (begin + count)[~new] + length - 1
    if not parts:
        return start, end
    begin, count = begin[new], count[new]
    symbols = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8).astype(np.int64) + 1  # no UTF-8 text has byte 255
    symbols = np.append(symbols, 0)
    order = suffix_order(symbols, depth=length)
    group = np.empty(len(symbols), dtype=np.int64)
    group[order] = np.cumsum(shared_prefix_borders(symbols, order, length))
    again = ~first_seen(group[ranges(np.cumsum(count + length) - count - length, count)])
    found = ranges(begin, count)[again]
    return np.append(start, found), np.append(end, found + length)


def _contexts(docs: DataFrame, length: int, gram: int, buckets: int) -> DataFrame:
    """Packed entries: contexts with the hash of their anchor and of their bytes."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=2 << 20):
            size = np.diff(block.offsets)
            order = in_id_order(block)
            order = order[size[order] >= length]
            if not len(order):
                continue
            values = BYTE_HASH[block.data]
            grams = mix(rolling_hash(values, gram))
            anchors = rolling_min(grams, length - gram + 1)
            # A window that begins with its anchor is the last for it, even if an equal one follows.
            # So a context has one anchor, and no two of its windows are equal.
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (grams[: len(anchors) - 1] == anchors[:-1]))
            new[block.offsets[:-1][order]] = True
            starts = np.flatnonzero(new)
            last = np.searchsorted(starts, block.offsets[:-1][order] + size[order] - length, side="right")
            first = np.searchsorted(starts, block.offsets[:-1][order])
            own = ranges(first, last - first)
            doc = np.repeat(order, last - first)
            begin = starts[own]
            end = np.minimum(np.append(starts[1:], len(anchors))[own], block.offsets[1:][doc] - length + 1)
            sums = np.append(U64(0), np.cumsum(values * _powers(STEP, len(values))))
            content = (sums[end + length - 1] - sums[begin]) * _powers(pow(STEP, -1, 2**64), len(values))[begin]
            found = Entries(block.ids[doc], begin - block.offsets[doc], (end - begin).astype(np.int32),
                            (anchors[begin], mix(content + (end - begin).astype(U64))))
            new = first_seen(found.hashes[1])
            old = found.take(~new)
            old.hashes[1][:] = 0  # settled here; hash 0 tells the next step to pass them on
            found = found.take(new)
            yield pack(found, (found.hashes[0] % U64(buckets)).astype(np.int64))
            if len(old.doc):
                yield pack(old, (mix(old.doc.astype(U64)) % U64(buckets)).astype(np.int64))

    return docs.select("doc_id", "text").mapInArrow(contexts, "bucket int, entries binary")


def repeated_bytes(docs: DataFrame, length: int, gram: int = 32) -> DataFrame:
    """Byte spans of each document that strings with an earlier equal cover (packed, several rows per document)."""
    buckets = n_buckets(docs.sparkSession)

    def settle(table: pa.Table) -> pa.Table:
        """Spans of repeated contexts (kind 0) and of contexts whose text must be compared (kind 1)."""
        found = unpack(table.column("entries"))
        passed = found.hashes[1] == 0
        old, found = found.take(passed), found.take(~passed).sorted()
        new = first_seen(found.hashes[1])
        again, found = found.take(~new), found.take(new)
        _, group, count = np.unique(found.hashes[0], return_inverse=True, return_counts=True)
        open_ = found.take(count[group] > 1)
        doc, start = np.append(old.doc, again.doc), np.append(old.start, again.start)
        end = start + np.append(old.size, again.size) + length - 1
        parts = [span_rows(doc, start, end), span_rows(open_.doc, open_.start, open_.start + open_.size)]
        return pa.concat_tables([
            pa.Table.from_batches([p.append_column("kind", pa.array(np.full(p.num_rows, k, np.int32)))])
            for k, p in enumerate(parts)
        ])

    def open_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Text of the open contexts, cut again where a second anchor changes, for the shard of that anchor."""
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch.column("spans")))
            spans, done = batch.column("spans").to_pylist(), 0
            for block in blocks([batch], max_bytes=2 << 20):
                start, end = block_spans(spans[done : done + len(block)], block.offsets[:-1])
                done += len(block)
                at = np.flatnonzero(covered(len(block.data), start, end))
                if not len(at):
                    continue
                anchors = rolling_min(mix(rolling_hash(BYTE_HASH[block.data], gram) ^ U64(STEP)), length - gram + 1)[at]
                doc = np.searchsorted(block.offsets, at, side="right") - 1
                new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0)
                                     | np.append(True, anchors[1:] != anchors[:-1]))
                begin, size = at[new], np.diff(np.append(new, len(at)))
                text = [block.data[a:b].tobytes() for a, b in zip(begin, begin + size + length - 1)]
                yield pa.record_batch(
                    [pa.array((anchors[new] % U64(buckets)).astype(np.int32)), pa.array(anchors[new].view(np.int64)),
                     pa.array(block.ids[doc[new]]), pa.array(begin - block.offsets[doc[new]]), pa.array(text, pa.binary())],
                    names=["shard", "anchor", "doc_id", "start", "text"],
                )

    def compare(table: pa.Table) -> pa.Table:
        """Strings of a shard that start earlier in it too; equal ones have the same anchor."""
        table = table.sort_by([(c, "ascending") for c in ("anchor", "doc_id", "start")])
        anchor, doc, start = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
        ends = np.cumsum(pa.compute.binary_length(table.column("text")).to_numpy().astype(np.int64))
        borders = np.flatnonzero(np.diff(anchor)) + 1
        # The last border of each chunk; an anchor with more text than that is a chunk of its own.
        borders = borders[np.diff(ends[borders - 1] // CHUNK, append=-1) != 0]
        found = [span_rows(doc[:0], start[:0], start[:0])]
        for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(doc)]):
            text = table.column("text")[a:b].to_pylist()
            low, high = repeated_windows(text, length)
            first = np.cumsum([0, *map(len, text)])
            piece = np.searchsorted(first, low, side="right") - 1
            shift = start[a:b][piece] - first[piece]
            found.append(span_rows(doc[a:b][piece], low + shift, high + shift))
        return pa.Table.from_batches(found)

    packed = _contexts(docs, length, gram, buckets)
    settled = cut(packed.groupBy("bucket").applyInArrow(settle, f"{SPANS}, kind int"))
    wanted = with_spans(docs, settled.where("kind = 1").select("doc_id", "spans"))
    shards = wanted.mapInArrow(open_text, "shard int, anchor long, doc_id long, start long, text binary")
    compared = shards.groupBy("shard").applyInArrow(compare, SPANS)
    return settled.where("kind = 0").select("doc_id", "spans").unionAll(compared)


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Strings
    are judged on the input, not on what is left, and never cross documents. Takes ``doc_id``
    (unique, not null) and ``text``, read as UTF-8; a null text is empty.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for every document. ``kept`` is binary,
    since a removed span can begin or end within a character.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, done = batch.column("spans").to_pylist(), 0
            for block in blocks([batch]):
                gone = covered(len(block.data), *block_spans(spans[done : done + len(block)], block.offsets[:-1]))
                done += len(block)
                border = np.zeros(len(gone) + 1, dtype=bool)
                border[block.offsets] = True
                begins = gone & (border[:-1] | ~np.append(False, gone[:-1])) if len(gone) else gone
                per_doc = [np.diff(np.append(0, np.cumsum(x))[block.offsets]) for x in (gone, begins, ~gone)]
                kept, at = block.data[~gone].tobytes(), np.append(0, np.cumsum(per_doc[2])).tolist()
                yield pa.record_batch(
                    [pa.array(block.ids), pa.array(np.diff(block.offsets)), pa.array(per_doc[0]), pa.array(per_doc[1]),
                     pa.array([kept[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return with_spans(docs, repeated_bytes(docs, length)).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

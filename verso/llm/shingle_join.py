"""Joining documents whose sets of word n-grams (shingles) overlap.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Only documents
that share a key are compared, and then only within a tile of similar set sizes:

1. Documents with equal sets become one; the least id stands for them.
2. Each set gets ``BANDS`` keys of ``ROWS`` min-hashes. A pair right at a similarity of 0.75 shares
   no key with probability 3e-9, and more similar pairs with less.
3. Most links are found cheaply first: each document is compared with one other, the best connected
   of those it shares keys with, and then with others outside its group. That joins near copies
   without listing their pairs.
4. In tiles, pairs that are still apart are tried. A bitmap per set bounds their overlap from
   above: every bit in which two bitmaps differ stands for a shingle that only one of them has.
5. Documents with a pair that passes meet once more in their tile, with their sets. Pairs are decided
   there and never listed: a tile returns only the links that join its components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.llm.arrays import LOWER, U64, Texts, binary_column, blocks, find_words, hash_words, mix, rolling_hash
from verso.llm.components import components
from verso.llm.occurrences import n_buckets
from verso.session import cut

BANDS, ROWS = 36, 3
BITS = 1024
_SEEDS = mix(np.arange(2 * BANDS * ROWS, dtype=U64)).astype(np.uint32)


def shingle_sets(block: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, end to end, and where each document's begin.

    A document of fewer than ``size`` words has one shingle, all of it; one without words has none.
    """
    data = LOWER[block.data]
    words = find_words(block)
    hashes = hash_words(data, words)
    grams = mix(rolling_hash(hashes, size))
    sets = []
    for start, count in zip(words.first[:-1].tolist(), words.counts.tolist()):
        if count >= size:
            sets.append(np.unique(grams[start : start + count - size + 1]))
        else:
            sets.append(mix(rolling_hash(hashes[start : start + count], count) + U64(count)) if count else hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, digest, keys and bitmap of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, first = shingle_sets(block, size)
            count = np.diff(first)
            full = np.flatnonzero(count)
            digest = np.zeros((2, len(block)), dtype=U64)
            keys = np.zeros((len(full), BANDS), dtype=U64)
            if len(full):
                at = first[:-1][full]
                digest[0, full] = np.add.reduceat(mix(values), at)
                digest[1, full] = np.add.reduceat(mix(values ^ U64(0x5555555555555555)), at)
                short = (values >> U64(32)).astype(np.uint32)
                for i in range(BANDS * ROWS):
                    low = np.minimum.reduceat((short ^ _SEEDS[2 * i]) * (_SEEDS[2 * i + 1] | np.uint32(1)), at)
                    keys[:, i // ROWS] = mix(keys[:, i // ROWS] * U64(31) + low + U64(i))
            place = np.repeat(np.arange(len(block)), count) * BITS + (values % U64(BITS)).astype(np.int64)
            bits = np.packbits(np.bincount(place, minlength=len(block) * BITS) & 1)
            offsets = np.append(0, np.cumsum((count > 0) * BANDS)).astype(np.int32)
            yield pa.record_batch(
                [pa.array(block.ids), pa.array(count), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                 binary_column(bits, np.full(len(block), BITS // 8))],
                names=["doc_id", "n_shingles", "digest1", "digest2", "keys", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest1 long, digest2 long, keys array<long>, bits binary"
    )


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Sorted shingle sets of the documents in ``wanted`` (``doc_id``)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, first = shingle_sets(block, size)
            yield pa.record_batch([pa.array(block.ids), binary_column(values, np.diff(first))], names=["id", "shingles"])

    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(collect, "id long, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets overlap enough, by intersecting sorted arrays."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), "<u8") for v in (x, y))
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(decide, "a long, b long")


def _undecided_in_tiles(members: DataFrame, bits: DataFrame, percent: int, size: int = 10_000) -> DataFrame:
    """Documents that may overlap enough with one of another component that shares a key, by tile.

    ``members`` has ``key, id, component, n_shingles``, and ``bits`` the bitmap of each ``id``. A tile holds one key and one band of
    set sizes, with the next larger band as guests; sizes further apart cannot reach the threshold. Returns ``tile, low, high, id,
    component``: tiles are dealt into pairs of blocks (``low``, ``high``) of ``size`` documents, and a document stands in
    those where it has a partner.
    """
    band = F.floor(F.log(F.col("n_shingles") / F.lit(1.0)) / F.log(F.lit(100.0 / percent)) + F.lit(1e-9)).cast("long")
    tiles = members.withColumn("band", band).withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1))))
    tiles = tiles.withColumn("tile", F.xxhash64("key", F.col("band") - F.col("guest")))
    # A tile matters only if it holds more than one component.
    mixed = tiles.groupBy("tile").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l <> h")
    # Bitmaps are wide, so they join only what is left to compare.
    tiles = tiles.drop("key", "band").join(mixed, "tile", "left_semi").join(bits, "id")
    bucket = F.pmod("tile", F.lit(n_buckets(members.sparkSession))).alias("bucket")

    def compare(table: pa.Table) -> pa.Table:
        tile, n, guest, part, doc = (
            table.column(c).to_numpy() for c in ("tile", "n_shingles", "guest", "component", "id")
        )
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), "<u8").reshape(len(tile), -1)
        order = np.lexsort((n, guest, tile))
        tile, n, guest, part, doc, bits = (x[order] for x in (tile, n, guest, part, doc, bits))
        block = (np.arange(len(tile)) - np.searchsorted(tile, tile)) // size
        partner = np.zeros((len(tile), int(block.max()) + 1), dtype=bool)  # in which blocks of its tile a document has one
        left, step = np.flatnonzero(guest == 0), 1
        while True:  # each document with the one `step` places further on in its tile
            left = left[left + step < len(tile)]
            left = left[tile[left] == tile[left + step]]
            if not len(left):
                break
            for a in np.array_split(left, -(-len(left) // 100_000)):
                a = a[part[a] != part[a + step]]
                b = a + step
                apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                # overlap <= (n_a + n_b - apart) / 2, and it must reach percent of the union
                ok = (100 + percent) * (n[a] + n[b] - apart) >= 2 * percent * (n[a] + n[b])
                partner[a[ok], block[b[ok]]] = True
                partner[b[ok], block[a[ok]]] = True
            step += 1
        row, other = np.nonzero(partner)
        low, high = np.minimum(block[row], other), np.maximum(block[row], other)
        return pa.table({"tile": tile[row], "low": low, "high": high, "id": doc[row], "component": part[row]})

    rows = tiles.select(bucket, "tile", "id", "component", "n_shingles", "guest", "bits")
    return rows.groupBy("bucket").applyInArrow(compare, "tile long, low long, high long, id long, component long")


def _links_between(undecided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the components of each tile wherever two of their sets overlap enough.

    Sets are compared where they meet, and only links that join two components are returned. So there are fewer
    links than documents, however many pairs there were to compare.
    """

    def join(table: pa.Table) -> pa.Table:
        doc, part = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
        shingles = [np.frombuffer(v.as_buffer(), "<u8") for v in table.column("shingles")]
        n = np.array([len(s) for s in shingles])
        start = np.cumsum(n) - n
        words, place = np.unique(np.concatenate(shingles), return_inverse=True)
        names, count = np.unique(part, return_counts=True)
        links = []
        # Of two components, one is not the largest: its documents are compared with all others.
        for i in np.flatnonzero(part != names[count.argmax()]).tolist():
            if (part == part[i]).all():
                break
            mine = np.zeros(len(words), dtype=bool)
            mine[place[start[i] : start[i] + n[i]]] = True
            both = np.add.reduceat(mine[place], start, dtype=np.int64)
            near = np.flatnonzero((100 * both >= percent * (n[i] + n - both)) & (part != part[i]))
            joined, first = np.unique(part[near], return_index=True)
            links += [(doc[i], doc[j]) for j in near[first].tolist()]
            part[np.isin(part, joined)] = part[i]
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return undecided.join(sets, "id").groupBy("tile", "low", "high").applyInArrow(join, "a long, b long")


def _joined(found: DataFrame, more: DataFrame) -> DataFrame:
    """Edges of the components ``found`` so far, each as a star, and ``more`` links."""
    return found.select(F.col("id").alias("a"), F.col("found").alias("b")).unionAll(more)


def _one_each(shared: DataFrame, found: DataFrame | None) -> DataFrame:
    """For each document, one document of another component to compare it with.

    Every key names one of its documents: the one that meets the most others in its keys, or, once
    components are ``found``, an arbitrary one. A document takes the name that most of its keys agree on.
    """
    if found is None:
        members = shared.withColumn("component", F.col("id"))
        reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
        members = members.join(reach, "id")
    else:
        members = shared.join(found, "id", "left").withColumn("component", F.coalesce("found", "id"))
        members = members.withColumn("reach", F.xxhash64("id"))
    named = members.groupBy("key").agg(
        F.max_by(F.struct(F.col("id").alias("other"), F.col("component").alias("there")), F.struct("reach", -F.col("id"))).alias("x")
    )
    pairs = members.join(named, "key").where("component <> x.there").groupBy("id", "x.other").count()
    best = pairs.groupBy("id").agg(F.max_by("other", F.struct("count", -F.col("other"))).alias("other"))
    return best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by sharing ``percent`` % or more of their shingles.

    Takes ``doc_id`` (unique, not null) and ``text``; A-Z count as lower case, and words are
    separated by ASCII white space. A document without words has no shingles and no links.

    Returns ``doc_id, n_shingles, component_id`` for every document; ``component_id`` is the least
    ``doc_id`` that links lead to.
    """
    signed = cut(_signatures(docs, size))
    digest = ["digest1", "digest2", "n_shingles"]
    same = signed.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("id"))
    same = cut(same)
    lead = signed.join(same.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")

    keys = lead.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut(keys.join(groups, "key"))
    sets = cut(_sets(docs, shared.select(F.col("id").alias("doc_id")).distinct(), size))
    found = components(_linked(_one_each(shared, None), sets, percent)).withColumnRenamed("component", "found")
    more = _linked(_one_each(shared, found), sets, percent)
    found = components(_joined(found, more)).withColumnRenamed("component", "found")
    members = (
        shared.select("id", "key").join(found, "id", "left")
        .join(lead.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
        .select("key", "id", F.coalesce("found", "id").alias("component"), "n_shingles")
    )
    undecided = _undecided_in_tiles(members, lead.select(F.col("doc_id").alias("id"), "bits"), percent)
    more = _links_between(undecided, sets, percent)
    joined = components(_joined(found, more))
    joined = same.join(joined, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", *digest).join(joined, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )

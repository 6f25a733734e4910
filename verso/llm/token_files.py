"""Token-id files with random access to every token.

Documents are tokenised in ``doc_id`` order and written as shards. A shard is one binary value:
a directory of document ids and their token offsets, then the ids as directly addressable codes.
Shards travel in a Parquet table, so Spark's commit protocol covers them and any store that Spark
reads can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verso.llm.arrays import blocks
from verso.llm.direct_codes import DirectCodes, encode
from verso.llm.tokens import Encoder

SHARD_SCHEMA = "part int, shard int, n_tokens long, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaces: bool = False) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write shards to ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON text of a tokenizer; ``end_id`` follows every document. A null text
    is empty and gives the end id alone. ``(part, shard)`` orders the shards. An empty table writes
    no shard.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer, end_id, spaces), TaskContext.get().partitionId()
        for number, block in enumerate(blocks(batches)):
            ids, first = encoder.encode(block)
            head = np.array([len(block)], "<i8").tobytes()
            payload = head + block.ids.astype("<i8").tobytes() + first.astype("<i8").tobytes() + encode(ids)
            yield pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)]), pa.array([payload])],
                names=["part", "shard", "n_tokens", "payload"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


class TokenShard:
    """One shard: ``ids`` of the documents, ``first`` token offset of each, and the ``codes``."""

    def __init__(self, payload: bytes):
        n = int(np.frombuffer(payload, "<i8", 1)[0])
        self.ids = np.frombuffer(payload, "<i8", n, 8)
        self.first = np.frombuffer(payload, "<i8", n + 1, 8 * (n + 1))
        self.codes = DirectCodes(memoryview(payload)[8 * (2 * n + 2) :])

    def tokens(self, doc_id: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Token ids ``start`` to ``end`` of one document, read without the rest of the shard."""
        i = int(np.searchsorted(self.ids, doc_id))
        if i == len(self.ids) or self.ids[i] != doc_id:
            raise KeyError(doc_id)
        lo, hi = int(self.first[i]), int(self.first[i + 1])
        return self.codes.range(lo + start, hi if end is None else min(hi, lo + end))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so this window stays small however large the corpus is.
    parts = parts.select(
        "part", F.coalesce(F.sum("part_tokens").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = sizes.select("part", "shard", within.alias("shard_start")).join(parts, "part")
    starts = starts.select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, payload in zip(*(batch.column(c) for c in ("part", "shard", "payload"))):
                found = TokenShard(payload.as_buffer())
                ids = found.codes.range(0, len(found.codes))
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
                n = len(crc)
                yield pa.record_batch(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([shard.as_py()] * n, pa.int32()),
                     pa.array(found.ids), pa.array(found.first[:-1]), pa.array(np.diff(found.first)),
                     pa.array(crc, pa.int64())],
                    names=["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    docs = shards.mapInArrow(read, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )

"""Exact document deduplication by a tree merge of sorted digest runs.

Each document becomes a narrow row: SHA-256 digest, byte length, id. Rows are dealt into runs by
a hash of their id, and runs are merged in rounds of ``FAN_IN`` until one is left. A run holds a
digest once, so a text that fills a third of the table reaches each later merge as a few rows.
Every merge sorts by digest and keeps the surviving id, the number of copies and the runs that
hold the digest. On the way back only digests with copies are sent to the runs that need them.

Everything is DataFrame expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = 64  # one bit each in a bigint
FAN_IN = 8


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: its group of identical texts and whether it is the one to keep.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored. ``keep`` is
    ``smallest`` or ``largest`` and says which ``doc_id`` of a group stays. A null text counts as
    an empty one, so all null and empty texts form one group. An empty table gives no rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when their
    SHA-256 digests and byte lengths are.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"),
    )
    # The id is kept inside a struct, for which Spark aggregates by sorting: each merge reads and
    # writes runs in digest order.
    merged = rows.select(
        "digest", "n_bytes", "run", F.struct("doc_id").alias("best"), F.lit(1).cast("long").alias("copies"),
        F.expr("shiftleft(1L, run)").alias("runs"),
    )
    width = RUNS
    while True:
        merged = merged.groupBy("digest", "n_bytes", "run").agg(
            best("best").alias("best"), F.sum("copies").alias("copies"), F.bit_or("runs").alias("runs")
        )
        if width == 1:
            break
        width //= FAN_IN
        merged = merged.withColumn("run", F.expr(f"run div {FAN_IN}").cast("int"))
    holders = F.filter(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.call_function("getbit", F.col("runs"), r) == 1)
    groups = merged.where("copies > 1").select(
        "digest", "n_bytes", F.explode(holders).alias("run"), F.col("best.doc_id").alias("best_id"), "copies"
    )
    keep_id = F.coalesce("best_id", "doc_id")
    return rows.join(groups, ["digest", "n_bytes", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""A Merkle manifest of a document table: one digest per source and one for everything.

Each source's documents are the leaves of a tree in which up to 16 consecutive nodes share a parent;
the sources' top nodes are the leaves of one more tree. A tree is an append log: its nodes stand in
the order in which they complete, so a parent follows its last child. Builders own aligned stretches
of 4096 leaves, whose part of the log is complete in itself. Where a node stands follows from the
sizes of the subtrees before it, so a proof reads its siblings from the log by position alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verso.session import cut

FAN_OUT = 16
LEVELS = 3  # that a builder completes
STRETCH = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MEMBER = "struct<rank: bigint, digest: string, doc_id: bigint, found: string>"
PATH = "array<struct<left: string, right: string>>"
SEGMENT = f"tree string, size bigint, block bigint, members array<{MEMBER}>, log array<string>"

DESCENT = f"tree string, rank bigint, found string, top string, above {PATH}"

Path = list[dict[str, str]]


def parent_of(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while FAN_OUT**levels < leaves:
        levels += 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to ``levels`` above the leaves, in the order in which they complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels)]
    for i, digest in enumerate(leaves):
        log.append(digest)
        for run in runs:
            run.append(digest)
            if len(run) < FAN_OUT and i + 1 < len(leaves):
                break
            digest = parent_of(run)
            run.clear()
            log.append(digest)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where the ``index``-th node of a level stands in the log of a tree with so many leaves."""
    last = min((index + 1) * FAN_OUT**level, leaves) - 1
    inner, span = 0, FAN_OUT
    while span <= last:
        inner += last // span
        span *= FAN_OUT
    return last + inner + level


def sibling_paths(log: list[str], leaves: int, levels: int, above: Path) -> list[Path]:
    """For each leaf, what stands left and right of it and of each node over it; ``above`` ends every path."""
    paths = [above]
    for level in reversed(range(levels)):
        width = -(-leaves // FAN_OUT**level)
        below = []
        for parent, path in enumerate(paths):
            children = range(parent * FAN_OUT, min((parent + 1) * FAN_OUT, width))
            run = [log[position(level, k, leaves)] for k in children]
            below += [[{"left": "".join(run[:k]), "right": "".join(run[k + 1 :])}, *path] for k in range(len(run))]
        paths = below
    return paths


def fold(digest: str, path: Path) -> str:
    """The top digest that a leaf's digest and its siblings lead to."""
    for step in path:
        digest = parent_of([step["left"], digest, step["right"]])
    return digest


def leaf_digest(text: Column | str = "text") -> Column:
    """SHA-256 of a row: every field as its byte length, ``:`` and its value, or ``-`` where it is null."""
    values = [F.col(f).cast("string") for f in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    ]), 256)


def _ranked(leaves: DataFrame, order: str) -> DataFrame:
    """Leaves with ``rank``, their place in their tree by (order, digest), and ``size``, the leaves of that tree.

    Rows are sorted over all tasks, and places come from counts per tree and task, so no tree has to
    fit a task.
    """
    by = ("tree", order, "digest")
    placed = cut(
        leaves.repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    )
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).withColumns({
        "before": F.expr("sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows"),
        "size": F.expr("sum(rows) OVER (PARTITION BY tree)"),
    })
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") - F.col("first") + F.col("before"))


def _levels(size: int) -> int:
    return LEVELS if size > STRETCH else height(size)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logs = [completion_log([m["digest"] for m in members.as_py()], _levels(size.as_py()))
                for size, members in zip(batch.column("size"), batch.column("members"))]
        yield pa.record_batch([*batch.columns, pa.array(logs, pa.list_(pa.string()))], names=[*batch.schema.names, "log"])


def _forest(leaves: DataFrame, order: str) -> list[DataFrame]:
    """The logs of all trees, with leaves in the order of a column. Each further round builds on the top nodes of the stretches before it."""
    nodes, rounds = _ranked(leaves, order), []
    while True:
        members = F.array_sort(F.collect_list(F.struct("rank", "digest", "doc_id", "found")))
        stretches = nodes.groupBy("tree", "size", F.expr(f"rank div {STRETCH}").alias("block")).agg(members.alias("members"))
        rounds.append(cut(stretches.mapInArrow(_build, SEGMENT)))
        nodes = rounds[-1].where(F.col("size") > STRETCH).select(
            "tree", F.ceil(F.col("size") / STRETCH).alias("size"), F.col("block").alias("rank"),
            F.element_at("log", -1).alias("digest"), F.lit(None).cast("bigint").alias("doc_id"),
            F.lit(None).cast("string").alias("found"),
        )
        if nodes.isEmpty():
            return rounds


def _top_nodes(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest): the last node that each tree's log holds."""
    out = None
    for segments in rounds:
        done = segments.where(F.col("size") <= STRETCH).select("tree", F.element_at("log", -1).alias("digest"))
        out = done if out is None else out.unionByName(done)
    return out


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each segment with their paths."""
    for batch in batches:
        for row in batch.to_pylist():
            members = row["members"]
            for m, path in zip(members, sibling_paths(row["log"], len(members), _levels(row["size"]), row["above"])):
                yield pa.RecordBatch.from_pylist(
                    [{"tree": row["tree"], "rank": m["rank"], "found": m["found"], "top": row["top"], "above": path}],
                    schema=pa.schema([("tree", pa.string()), ("rank", pa.int64()), ("found", pa.string()), ("top", pa.string()),
                                      ("above", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))]),
                )


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check the members of each segment: fold what was found of each with its siblings."""
    for batch in batches:
        for row in batch.to_pylist():
            members = row["members"]
            paths = sibling_paths(row["log"], len(members), _levels(row["size"]), row["above"])
            yield pa.record_batch([
                pa.array([m["doc_id"] for m in members], pa.int64()),
                pa.array([m["digest"] for m in members]),
                pa.array([row["top"]] * len(members)),
                pa.array([parent_of([s[side] for s in path for side in ("left", "right")]) for path in paths]),
                pa.array([fold(m["found"], path) for m, path in zip(members, paths)]),
            ], names=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def _under(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The segments that hold the leaves, each with the path ``above`` its top node.

    ``tops`` has (tree, top, above) for every tree's last node.
    """
    segments = None
    for k in reversed(range(len(rounds))):
        done = rounds[k].where(F.col("size") <= STRETCH).join(tops, "tree")
        if segments is not None:
            over = segments.mapInArrow(_descend, DESCENT)
            part = rounds[k].where(F.col("size") > STRETCH).join(
                over.select("tree", F.col("rank").alias("block"), "top", "above"), ["tree", "block"]
            )
            done = done.unionByName(part)
        segments = done
    return segments


def check_against_manifest(docs: DataFrame, found_text: Column | str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of every row against it.

    Takes ``doc_id`` (bigint), ``source``, ``lang``, ``n_chars`` and ``text``; other columns are
    ignored. ``found_text`` is the text that the copy holds; its other fields are the row's own.

    Returns one row per row of ``docs``: ``doc_id``, ``leaf`` (its digest), ``subroot`` (of its source),
    ``root`` (of the table), ``proof_sha256`` (over its siblings from leaf to root, left to right),
    ``folded_root`` (what the copy and these siblings lead to) and ``verified`` (it is the root).

    Sources stand in bytewise order, null first, and rows within one by ``doc_id``, null first; rows with
    the same ``doc_id`` stand by digest, so equal rows may swap places without any effect. A tree of one
    leaf is that leaf. An empty table gives no rows.
    """
    leaves = docs.select(
        # '-' sorts before '=', so null comes before all names.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-")).alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"), leaf_digest().alias("digest"), leaf_digest(found_text).alias("found"),
    )
    rounds = _forest(leaves, "doc_id")
    sources = _top_nodes(rounds)
    # One tree over the sources, in which ``found`` carries each one's name.
    over = _forest(sources.select(
        F.lit("").alias("tree"), F.lit(None).cast("bigint").alias("doc_id"), "digest", F.col("tree").alias("found")
    ), "found")
    root = _top_nodes(over).first()
    start = _top_nodes(over).select("tree", F.col("digest").alias("top"), F.array().cast(PATH).alias("above"))
    paths = _under(over, start).mapInArrow(_descend, DESCENT).select(F.col("found").alias("tree"), "above")
    tops = sources.join(paths, "tree").withColumnRenamed("digest", "top")
    proved = _under(rounds, cut(tops)).mapInArrow(
        _prove, "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    root_digest = F.lit(root["digest"] if root else None).cast("string")
    return proved.select(
        "doc_id", "leaf", "subroot", root_digest.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root_digest).alias("verified"),
    )

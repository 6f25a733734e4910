"""Commit lines kept between runs, so that reading an old history again costs no search for them.

The index is append-only, like the history: new commits add their own lines and forks, and what is
stored never changes. It lives in a folder of versions; each holds ``placed`` and one ``forks-<k>`` per
level, in parts ``batch=<n>``. A batch counts once its ``placed`` is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from ..sources.history_log import batches
from ..sources.tables import History
from .ancestry import Ancestry

PLACED = "commit_sha string, parent_sha string, generation bigint, line string, steps bigint"
FORKS = "line string, into string, since bigint, upto bigint, commits bigint"


def _parts(commits: DataFrame, root: str, table: str, counted: list[int], schema: str) -> DataFrame | None:
    spark = commits.sparkSession
    own = sorted(set(counted) & set(batches(spark, f"{root}/{table}")))
    return spark.read.schema(schema).parquet(*[f"{root}/{table}/batch={n}" for n in own]) if own else None


def _stored(commits: DataFrame, root: str) -> Ancestry | None:
    counted = [n for n, done in batches(commits.sparkSession, f"{root}/placed").items() if done]
    if not counted:
        return None
    forks: list[DataFrame] = []
    while (level := _parts(commits, root, f"forks-{len(forks)}", counted, FORKS)) is not None:
        forks.append(level)
    return Ancestry(commits, _parts(commits, root, "placed", counted, PLACED), forks)


def _store(placed: DataFrame, forks: list[DataFrame], root: str) -> None:
    spark = placed.sparkSession
    batch = 1 + max([*batches(spark, f"{root}/placed"), *batches(spark, f"{root}/forks-0")], default=0)
    for k, level in enumerate(forks):
        level.write.mode("overwrite").parquet(f"{root}/forks-{k}/batch={batch}")
    placed.write.mode("overwrite").parquet(f"{root}/placed/batch={batch}")


def indexed_ancestry(h: History, folder: str) -> Ancestry:
    """The ancestry of ``h`` from the index in ``folder``, after adding the commits that it lacks.

    An index that holds other commits than ``h``, or a child whose parent comes only now, does not fit:
    the next version then starts from nothing.
    """
    version = max(batches(h.commits.sparkSession, folder, "v="), default=1)
    known = _stored(h.commits, f"{folder}/v={version}")
    if known is not None:
        row = ["commit_sha", "parent_sha", "generation"]
        sides = h.commits.select(*row, F.lit(1).alias("side")).unionByName(known.placed.select(*row, F.lit(2).alias("side")))
        unequal = stored(sides.groupBy(*row).agg(F.bit_or("side").alias("side")).where("side < 3"))
        if unequal.isEmpty():
            return known
        new = unequal.where("side = 1").drop("side")
        late = known.placed.where("steps = 0").join(new.select(F.col("commit_sha").alias("parent_sha")), "parent_sha", "left_semi")
        if unequal.where("side = 2").isEmpty() and late.isEmpty():
            _store(*known.growth(new), f"{folder}/v={version}")
            return _stored(h.commits, f"{folder}/v={version}")
        version += 1
    fresh = Ancestry.of(h)
    _store(fresh.placed, fresh.forks, f"{folder}/v={version}")
    return _stored(h.commits, f"{folder}/v={version}")

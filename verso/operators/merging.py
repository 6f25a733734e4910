"""Merging pull requests: three-way comparison of trees, path by path.

Only paths that the head changed since it left the base branch can matter, so no whole tree is built:
their state is looked up at three commits. A path's state is its mode and blob, or absence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parent_dirs
from ..session import stored
from ..sources.tables import SCHEMAS, History
from .history import HEADS, Ancestry, changes_for, live_files, tree_at
from .repo_analytics import pair_stats
from .writes import Commits, apply_commits, build_commits, materialize

NOT_FOUND, CONFLICT, UP_TO_DATE, RETRY, MERGED = "NOT_FOUND", "CONFLICT", "UP_TO_DATE", "RETRY", "MERGED"
PR = ["repo", "number"]


def _with_fork(h: History, anc: Ancestry) -> DataFrame:
    """Open pull requests with the base branch's commit now, and where the head left its history."""
    refs = h.refs.select("repo", F.col("ref").alias("base_ref"), F.col("head_sha").alias("base_now"))
    prs = h.pull_requests.where(F.col("state") == "open").withColumn("base_ref", F.concat(F.lit(HEADS), "base_branch"))
    prs = prs.join(refs, ["repo", "base_ref"], "left").drop("base_ref")
    forks = pair_stats(anc, prs.select(F.col("head_sha").alias("a_sha"), F.col("base_now").alias("b_sha"))).select(
        F.col("a_sha").alias("head_sha"), F.col("b_sha").alias("base_now"), F.col("base_sha").alias("fork_sha"),
        F.col("base_generation").alias("fork_generation"),
    )
    return prs.join(forks, ["head_sha", "base_now"], "left")


def _touched(h: History, anc: Ancestry, prs: DataFrame) -> DataFrame:
    """Paths that commits between fork and head set or deleted."""
    forked = prs.where(F.col("fork_sha").isNotNull()).select(*PR, "head_sha", "fork_sha", "base_now", "fork_generation")
    new = forked.join(anc.segments(forked), "head_sha").where(F.col("upto") > F.col("fork_generation"))
    changes = h.file_changes.select("commit_sha", "path").join(anc.placed.select("commit_sha", "line", "generation"), "commit_sha")
    return (
        new.join(changes, "line")
        .where((F.col("generation") > F.col("fork_generation")) & (F.col("generation") <= F.col("upto")))
        .select(*PR, "head_sha", "fork_sha", "base_now", "path").distinct()
    )


def changed_paths(h: History, anc: Ancestry, prs: DataFrame) -> DataFrame:
    """What each pull request changes: paths whose state at its head differs from both fork and base.

    Returns repo, number, path, mode, blob_sha (null where it deletes) and ``disputed``: whether the
    base branch changed the path too.
    """
    touched = stored(_touched(h, anc, prs))
    sides = {"head": "head_sha", "fork": "fork_sha", "base": "base_now"}
    wanted = None
    for sha in sides.values():
        some = touched.select(F.col(sha).alias("head_sha"), "path")
        wanted = some if wanted is None else wanted.unionByName(some)
    states = stored(live_files(changes_for(h, anc, wanted, F.array("path"))).select(
        F.col("head_sha").alias("at"), "path", F.struct("mode", "blob_sha").alias("state")
    ))
    out = touched
    for side, sha in sides.items():
        out = out.join(states.select(F.col("at").alias(sha), "path", F.col("state").alias(side)), [sha, "path"], "left")
    return out.where(~F.col("head").eqNullSafe(F.col("fork")) & ~F.col("head").eqNullSafe(F.col("base"))).select(
        *PR, "path", F.coalesce("head.mode", "fork.mode", "base.mode").alias("mode"), "head.blob_sha",
        (~F.col("base").eqNullSafe(F.col("fork"))).alias("disputed"),
    )


def _files_beneath_files(h: History, anc: Ancestry, prs: DataFrame, changed: DataFrame) -> DataFrame:
    """(repo, number, path): files of the merged tree that lie beneath another file of it.

    Such a pair can only come from paths that were both files at some time. Trees are built from those
    alone, which are few.
    """
    files = h.file_changes.where(F.col("blob_sha").isNotNull()).select("repo", "path").unionByName(changed.select("repo", "path")).distinct()
    inside = files.select("repo", "path", F.explode(parent_dirs("path")).alias("above"))
    pairs = stored(inside.join(files.withColumnRenamed("path", "above"), ["repo", "above"], "left_semi"))
    involved = pairs.select("repo", "path").unionByName(pairs.select("repo", F.col("above").alias("path"))).distinct()
    few = h.replace(file_changes=h.file_changes.join(involved, ["repo", "path"], "left_semi"))
    bases = prs.where(F.col("fork_sha").isNotNull()).select(*PR, F.col("base_now").alias("head_sha"))
    kept = bases.join(tree_at(few, anc, bases, with_size=False), "head_sha").select(*PR, "path").join(changed, [*PR, "path"], "left_anti")
    set_here = changed.where(F.col("blob_sha").isNotNull()).join(involved, ["repo", "path"], "left_semi")
    merged = stored(kept.unionByName(set_here.select(*PR, "path")))
    return (
        merged.select(*PR, "path", F.explode(parent_dirs("path")).alias("above"))
        .join(merged.withColumnRenamed("path", "above"), [*PR, "above"], "left_semi")
        .select(*PR, "path").distinct()
    )


def _behind_another(changed: DataFrame) -> DataFrame:
    """Pull requests of which a path equals, or lies above or beneath, one that a lower number changes in the same branch."""
    branch = ["repo", "base_branch", "key"]
    entry = lambda path, own: F.struct(path.alias("key"), F.lit(own).alias("own"))
    keys = changed.select(*PR, "base_branch", F.inline(F.concat(
        F.array(entry(F.col("path"), True)), F.transform(parent_dirs("path"), lambda p: entry(p, False))
    )))
    lowest: list[Column] = [F.min(F.when(F.col("own"), F.col("number"))).alias("itself"), F.min("number").alias("itself_or_beneath")]
    return (
        keys.join(keys.groupBy(*branch).agg(*lowest), branch)
        .where(F.when(F.col("own"), F.col("itself_or_beneath")).otherwise(F.col("itself")) < F.col("number"))
        .select(*PR).distinct()
    )


def merge_pull_requests(h: History, anc: Ancestry) -> tuple[History, DataFrame, DataFrame]:
    """Merge every open pull request that merges cleanly into its base branch.

    Returns the new history, one row (repo, number, status, changed, commit_sha) per open pull request, and
    the paths (repo, number, path) at which those with status CONFLICT fail. All are judged by the history
    at the start. Of two that touch the same place in a branch, the lower number is merged; the other gets
    RETRY. Each merged one becomes a single commit by the author of its head, in number order.
    """
    prs = stored(_with_fork(h, anc))
    changed = stored(changed_paths(h, anc, prs))
    conflicts = stored(changed.where("disputed").select(*PR, "path").unionByName(_files_beneath_files(h, anc, prs, changed)).distinct())
    counts = changed.groupBy(*PR).agg(F.count(F.lit(1)).alias("changed"))
    failed = conflicts.select(*PR).distinct().withColumn("conflict", F.lit(True))
    judged = prs.join(counts, PR, "left").join(failed, PR, "left").withColumn(
        "status",
        F.when(F.col("fork_sha").isNull(), NOT_FOUND).when(F.col("conflict"), CONFLICT).when(F.col("changed").isNull(), UP_TO_DATE),
    )
    clean = judged.where(F.col("status").isNull()).select(*PR, "base_branch")
    later = _behind_another(changed.join(clean, PR)).withColumn("later", F.lit(True))
    judged = stored(judged.join(later, PR, "left").withColumn(
        "status", F.coalesce("status", F.when(F.col("later"), RETRY).otherwise(MERGED))
    ))
    merged = judged.where(F.col("status") == MERGED)
    commits = _commits(h, merged, changed)
    done = SCHEMAS["pull_requests"].names
    new_h = apply_commits(h, commits, h.blobs.limit(0)).add(pull_requests=merged.withColumn("state", F.lit("merged")).select(*done))
    result = judged.withColumn("order_id", _order_id()).join(commits.assigned.select("order_id", "commit_sha"), "order_id", "left")
    count = F.when(F.col("status") != NOT_FOUND, F.coalesce("changed", F.lit(0)).cast("long"))
    return new_h, result.select(*PR, "status", count.alias("changed"), "commit_sha"), conflicts


def _order_id() -> Column:
    return F.concat_ws("#", "repo", F.col("number").cast("string"))


def _commits(h: History, merged: DataFrame, changed: DataFrame) -> Commits:
    authors = h.commits.select("commit_sha", "author", F.col("committer.date").alias("committed")).join(
        merged.select(F.col("head_sha").alias("commit_sha")), "commit_sha", "left_semi"
    )
    accepted = merged.join(authors.withColumnRenamed("commit_sha", "head_sha"), "head_sha").select(
        _order_id().alias("order_id"), "repo", F.col("base_branch").alias("branch"), F.col("base_now").alias("head_sha"),
        F.col("number").alias("ordered_at"), F.greatest("created_at", "committed").alias("at"),
        F.concat(F.lit("Merge #"), F.col("number").cast("string"), F.lit(": "), F.col("title")).alias("message"),
        F.col("author.name").alias("author_name"), F.col("author.email").alias("author_email"),
    )
    changes = changed.join(merged.select(*PR), PR, "left_semi").select(_order_id().alias("order_id"), "path", "mode", "blob_sha")
    return materialize(build_commits(h, accepted, changes))

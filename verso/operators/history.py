"""History reads: snapshots, ref resolution, directory listings, file reads, last changes.

Every read starts from the heads it is asked about and takes their history as segments of commit
lines (see ``ancestry``). Where only some paths matter, changes of all others are dropped first.

Questions about single paths and directories are sorted in among the changes of their line, each
after those it can see. So a busy repository that is asked at many commits costs its changes plus
its questions, not one by the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parent_dirs, strip_prefix, utf8_text
from ..session import stored
from ..sources.tables import History
from .ancestry import Ancestry

HEADS = "refs/heads/"
TAGS = "refs/tags/"
OK = "OK"
NOT_FOUND = "NOT_FOUND"


def visible_changes(h: History, anc: Ancestry, heads: DataFrame) -> DataFrame:
    """Every file change in the history of each head, with its commit's generation."""
    placed = anc.placed.select("commit_sha", "line", "generation")
    changes = h.file_changes.select("commit_sha", "path", "mode", "blob_sha").join(placed, "commit_sha")
    return (
        anc.segments(heads)
        .join(changes, "line")
        .where(F.col("generation") <= F.col("upto"))
        .select("head_sha", "commit_sha", "path", "mode", "blob_sha", "generation")
    )


def changes_for(h: History, anc: Ancestry, wanted: DataFrame, keys: Column) -> DataFrame:
    """Changes that count for wanted (head_sha, path) rows, in the history of that head.

    A change counts for every path in the array ``keys``, computed from its own ``path``: the path
    itself, the directories above it, or both. Changes that no row asks for are dropped before the
    history is looked at. Returns (head_sha, path, file, commit_sha, generation, mode, blob_sha),
    where file is the path that changed.
    """
    asked = wanted.where(F.col("head_sha").isNotNull() & F.col("path").isNotNull()).select("head_sha", "path").distinct()
    changes = (
        h.file_changes.select("commit_sha", F.col("path").alias("file"), "mode", "blob_sha", F.explode(keys).alias("path"))
        .join(asked.select("path").distinct(), "path", "left_semi")
        .join(anc.placed.select("commit_sha", "line", "generation"), "commit_sha")
    )
    return (
        asked.join(anc.segments(asked), "head_sha")
        .join(changes, ["line", "path"])
        .where(F.col("generation") <= F.col("upto"))
        .select("head_sha", "path", "file", "commit_sha", "generation", "mode", "blob_sha")
    )


def live_files(changes: DataFrame) -> DataFrame:
    """The files of ``changes_for`` that are live at their head, each with its deciding change."""
    deciding = F.max_by(F.struct("commit_sha", "generation", "mode", "blob_sha"), "generation")
    return changes.groupBy("head_sha", "path", "file").agg(deciding.alias("d")).select(
        "head_sha", "path", "file", "d.*"
    ).where(F.col("blob_sha").isNotNull())


def on_lines(anc: Ancestry, wanted: DataFrame) -> DataFrame:
    """Distinct wanted (head_sha, path) rows without nulls, once for each segment (line, upto) of that head's history."""
    asked = wanted.where(F.col("head_sha").isNotNull() & F.col("path").isNotNull()).select("head_sha", "path").distinct()
    return asked.join(anc.segments(asked).select("head_sha", "line", "upto"), "head_sha")


def _up_to(events: DataFrame, asked: DataFrame, key: list[str], fold: Callable[[Column], Column]) -> DataFrame:
    """``fold`` over the ``value`` of all events (line, *key, generation) that each row of ``asked`` can see on its line."""
    rows = events.select("line", *key, "generation", "value", F.lit(None).cast("string").alias("head_sha")).unionByName(
        asked.select("line", *key, F.col("upto").alias("generation"), "head_sha"), allowMissingColumns=True
    )
    seen = Window.partitionBy("line", *key).orderBy("generation", F.col("head_sha").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("value", fold(F.col("value")).over(seen)).where("head_sha IS NOT NULL AND value IS NOT NULL")


def _latest(events: DataFrame, asked: DataFrame, key: list[str]) -> DataFrame:
    """The last event of each asked (head_sha, *key): the fields of its ``value``, which has a generation."""
    last = _up_to(events, asked, key, lambda v: F.last(v, ignorenulls=True))
    return last.groupBy("head_sha", *key).agg(F.max_by("value", "value.generation").alias("d")).select("head_sha", *key, "d.*")


def _files_below(events: DataFrame, asked: DataFrame, key: list[str]) -> DataFrame:
    """(head_sha, *key, files) where files are live, from the events of ``changes_below``."""
    return _up_to(events, asked, key, F.sum).groupBy("head_sha", *key).agg(F.sum("value").alias("files")).where("files > 0")


def file_states(h: History, anc: Ancestry, wanted: DataFrame) -> DataFrame:
    """The last change of each wanted (head_sha, path) at that head; a null ``blob_sha`` deletes the path.

    Returns (head_sha, path, generation, commit_sha, mode, blob_sha), without paths that never changed.
    """
    asked = on_lines(anc, wanted)
    changes = (
        h.file_changes.select("commit_sha", "path", "mode", "blob_sha")
        .join(wanted.select("path").distinct(), "path", "left_semi")
        .join(anc.placed.select("commit_sha", "line", "generation"), "commit_sha")
        .select("line", "path", "generation", F.struct("generation", "commit_sha", "mode", "blob_sha").alias("value"))
    )
    return _latest(changes, asked, ["path"])


def live_states(h: History, anc: Ancestry, wanted: DataFrame) -> DataFrame:
    """The ``file_states`` of wanted paths that are live files."""
    return file_states(h, anc, wanted).where(F.col("blob_sha").isNotNull())


def changes_below(h: History, anc: Ancestry, asked: DataFrame, dirs: Column) -> DataFrame:
    """Changes of files below the directories of ``asked``, the rows of ``on_lines``.

    ``dirs`` is the array of directories above a changed ``path``. Returns (line, path, file, generation, blob_sha,
    value), where path is the directory and value is 1 for a file that comes, -1 for one that goes, else 0. So the
    values of a head's history add up to the number of files that are live below the directory.
    """
    placed = anc.placed.select("commit_sha", "line", "generation")
    earlier = Window.partitionBy("line", "path", "file").orderBy("generation")
    changes = stored(
        h.file_changes.join(placed, "commit_sha")
        .select("line", "generation", "blob_sha", F.col("path").alias("file"), F.explode(dirs).alias("path"))
        .join(asked.select("line", "path").distinct(), ["line", "path"], "left_semi")
        .withColumn("before", F.lag(F.col("blob_sha").isNotNull()).over(earlier))
    )
    # What a line changes first was live before if it was at the commit from which the line forks.
    forks = anc.placed.where("steps = 0 AND parent_sha IS NOT NULL").select("line", F.col("parent_sha").alias("fork"))
    firsts = changes.where("before IS NULL").select("line", "file").distinct().join(forks, "line")
    kept = live_states(h, anc, firsts.select(F.col("fork").alias("head_sha"), F.col("file").alias("path")))
    kept = firsts.join(kept.select(F.col("head_sha").alias("fork"), F.col("path").alias("file")), ["fork", "file"], "left_semi")
    before = F.coalesce("before", "kept", F.lit(False))
    return changes.join(kept.select("line", "file", F.lit(True).alias("kept")), ["line", "file"], "left").select(
        "line", "path", "file", "generation", "blob_sha", (F.col("blob_sha").isNotNull().cast("long") - before.cast("long")).alias("value")
    )


def live_dirs(h: History, anc: Ancestry, wanted: DataFrame) -> DataFrame:
    """(head_sha, path, files) of wanted (head_sha, path) that are directories, with the number of live files below."""
    asked = stored(on_lines(anc, wanted))
    return _files_below(changes_below(h, anc, asked, parent_dirs("path")), asked, ["path"])


def deciding_changes(h: History, anc: Ancestry, heads: DataFrame) -> DataFrame:
    """The last change of every path in the history of each distinct head; a null ``blob_sha`` deletes the path.

    Each change holds on its line until the next one of its path, so a segment meets at most one
    change per path; the youngest segment with one decides.
    """
    placed = anc.placed.select("commit_sha", "line", "generation")
    later = Window.partitionBy("line", "path").orderBy("generation")
    changes = (
        h.file_changes.select("commit_sha", "path", "mode", "blob_sha")
        .join(placed, "commit_sha")
        .withColumn("until", F.lead("generation").over(later))
    )
    return (
        anc.segments(heads)
        .join(changes, "line")
        .where((F.col("generation") <= F.col("upto")) & (F.col("until").isNull() | (F.col("until") > F.col("upto"))))
        .groupBy("head_sha", "path")
        .agg(F.max_by(F.struct("mode", "blob_sha", "commit_sha", "generation"), "generation").alias("d"))
        .select("head_sha", "path", "d.*")
    )


def tree_at(h: History, anc: Ancestry, heads: DataFrame, with_size: bool = True) -> DataFrame:
    """Live files at each distinct head: (head_sha, path, mode, blob_sha, commit_sha[, size])."""
    tree = deciding_changes(h, anc, heads).where(F.col("blob_sha").isNotNull()).drop("generation")
    if with_size:
        tree = tree.join(h.blobs.select("blob_sha", "size"), "blob_sha", "left")
    return tree


def contents_of(h: History, wanted: DataFrame) -> DataFrame:
    """(blob_sha, content) of the blobs that ``wanted`` names."""
    return h.blobs.select("blob_sha", "content").join(wanted.select("blob_sha").distinct(), "blob_sha", "left_semi")


def snapshot(h: History, anc: Ancestry | None = None, refs: DataFrame | None = None) -> DataFrame:
    """The live tree at the head of every ref: (repo, ref, path, mode, blob_sha, size, commit_sha)."""
    anc = anc or Ancestry.of(h)
    refs = h.refs if refs is None else refs
    tree = tree_at(h, anc, refs.select("head_sha"))
    return refs.select("repo", "ref", "head_sha").join(tree, "head_sha").select(
        "repo", "ref", "path", "mode", "blob_sha", "size", "commit_sha"
    )


def branch_heads(h: History) -> DataFrame:
    """(repo, branch, head_sha) for every ref under refs/heads/."""
    return h.refs.where(F.col("ref").startswith(HEADS)).select(
        "repo", strip_prefix("ref", HEADS).alias("branch"), "head_sha"
    )


def default_heads(h: History) -> DataFrame:
    """(repo, head_sha) of each repository's default branch, when that branch exists."""
    return h.repos.join(
        h.refs.select("repo", "ref", "head_sha"),
        (h.repos.repo == h.refs.repo) & (h.refs.ref == F.concat(F.lit(HEADS), h.repos.default_branch)),
    ).select(h.repos.repo, "head_sha")


def resolve_refs(h: History, lookups: DataFrame) -> DataFrame:
    """Resolve each lookup's (repo, ref) to a full ref and commit, or NOT_FOUND."""
    lk = lookups.select("lookup_id", "repo", "ref").join(h.repos.select("repo", "default_branch"), "repo", "left")
    ref = F.col("ref")
    cands = F.array(
        F.struct(
            F.lit(1).alias("prio"),
            F.when(ref.isNull(), F.concat(F.lit(HEADS), F.col("default_branch")))
            .otherwise(F.concat(F.lit(HEADS), ref))
            .alias("cand"),
        ),
        F.struct(F.lit(2).alias("prio"), F.when(ref.startswith("refs/"), ref).alias("cand")),
        F.struct(F.lit(3).alias("prio"), F.concat(F.lit(TAGS), ref).alias("cand")),
    )
    known = lk.where(F.col("default_branch").isNotNull())
    by_ref = (
        known.select("lookup_id", "repo", F.explode(cands).alias("c"))
        .select("lookup_id", "repo", "c.prio", F.col("c.cand").alias("ref"))
        .where(F.col("ref").isNotNull())
        .join(h.refs.select("repo", "ref", "head_sha"), ["repo", "ref"])
        .select("lookup_id", "prio", F.col("ref").alias("resolved_ref"), F.col("head_sha").alias("commit_sha"))
    )
    by_commit = (
        known.where(ref.isNotNull())
        .join(
            h.commits.select("repo", F.col("commit_sha").alias("ref")),
            ["repo", "ref"],
        )
        .select(
            "lookup_id", F.lit(4).alias("prio"), F.lit(None).cast("string").alias("resolved_ref"),
            F.col("ref").alias("commit_sha"),
        )
    )
    best = (
        by_ref.unionByName(by_commit)
        .groupBy("lookup_id")
        .agg(F.min_by(F.struct("resolved_ref", "commit_sha"), "prio").alias("m"))
    )
    return lk.join(best, "lookup_id", "left").select(
        "lookup_id",
        "repo",
        "ref",
        F.when(F.col("m").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.col("m.resolved_ref").alias("resolved_ref"),
        F.col("m.commit_sha").alias("commit_sha"),
    )


def list_branches(h: History, lookups: DataFrame) -> DataFrame:
    """All branches of each looked-up repository; NOT_FOUND for an unknown repository."""
    lk = lookups.select("lookup_id", "repo")
    known = lk.join(h.repos.select("repo"), "repo", "left_semi")
    found = known.join(branch_heads(h), "repo").select(
        "lookup_id", "repo", F.lit(OK).alias("status"), F.col("branch").alias("name"), "head_sha"
    )
    missing = lk.join(h.repos.select("repo"), "repo", "left_anti").select(
        "lookup_id", "repo", F.lit(NOT_FOUND).alias("status"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("head_sha"),
    )
    return found.unionByName(missing)


def with_head(h: History, lookups: DataFrame) -> DataFrame:
    """Lookups with ``head_sha``, the resolved commit (null when the ref does not resolve), unless they have it."""
    if "head_sha" in lookups.columns:
        return lookups
    res = resolve_refs(h, lookups).select("lookup_id", F.col("commit_sha").alias("head_sha"))
    return stored(lookups.join(res, "lookup_id"))


def _dir_keys(path_col: str) -> F.Column:
    """Every directory containing a path: '' and each proper '/'-prefix."""
    return F.concat(F.array(F.lit("")), parent_dirs(path_col))


def list_dir(h: History, lookups: DataFrame, anc: Ancestry | None = None) -> DataFrame:
    """Direct children of each looked-up directory at its ref; NOT_FOUND when there are none."""
    anc = anc or Ancestry.of(h)
    lk = with_head(h, lookups)
    asked = stored(on_lines(anc, lk))
    rest = F.when(F.col("path") == "", F.col("file")).otherwise(F.substring("file", F.length("path") + 2, 1 << 30))
    changes = stored(
        changes_below(h, anc, asked, F.array_distinct(_dir_keys("path")))
        .withColumn("name", F.substring_index(rest, "/", 1)).withColumn("is_file", F.instr(rest, "/") == 0)
    )
    # Each directory is asked for all names that its changes ever gave it.
    named = changes.select("line", "path", "name", "is_file").distinct().join(asked, ["line", "path"])
    key = ["path", "name"]
    events = changes.where("is_file").withColumn("value", F.struct("generation", "file", "blob_sha"))
    files = _latest(events, named.where("is_file"), key).where(F.col("blob_sha").isNotNull())
    dirs = _files_below(changes.where("NOT is_file"), named.where("NOT is_file"), key).join(files, ["head_sha", *key], "left_anti")
    # A path that is itself a live file answers for the lookup, even if files lie beneath it.
    itself = live_states(h, anc, lk).select("head_sha", "path", "blob_sha")
    shown = stored(
        files.select("head_sha", *key, F.col("file").alias("child"), F.lit("file").alias("type"), "blob_sha")
        .unionByName(dirs.select(
            "head_sha", *key, F.when(F.col("path") == "", F.col("name")).otherwise(F.concat("path", F.lit("/"), "name")).alias("child"),
            F.lit("dir").alias("type"), F.lit(None).cast("string").alias("blob_sha"),
        ))
        .join(itself, ["head_sha", "path"], "left_anti")
        .unionByName(itself.select(
            "head_sha", "path", F.substring_index("path", "/", -1).alias("name"), F.col("path").alias("child"), F.lit("file").alias("type"), "blob_sha"
        ))
    )
    sizes = h.blobs.select("blob_sha", "size").join(shown.select("blob_sha").distinct(), "blob_sha", "left_semi")
    found = lk.select("lookup_id", "head_sha", "path").join(shown, ["head_sha", "path"]).join(sizes, "blob_sha", "left").select(
        "lookup_id", F.lit(OK).alias("status"), "name", F.col("child").alias("path"), "type",
        F.when(F.col("type") == "dir", F.lit(0).cast("long")).otherwise(F.col("size")).alias("size"), F.col("blob_sha").alias("sha"),
    )
    missing = lk.join(shown.select("head_sha", "path").distinct(), ["head_sha", "path"], "left_anti").select(
        "lookup_id",
        F.lit(NOT_FOUND).alias("status"),
        *(F.lit(None).cast(t).alias(c) for c, t in [("name", "string"), ("path", "string"), ("type", "string"),
                                                    ("size", "long"), ("sha", "string")]),
    )
    return found.unionByName(missing)


def read_files(h: History, lookups: DataFrame, anc: Ancestry | None = None) -> DataFrame:
    """Whether each requested file exists at its ref, with its UTF-8 content and blob hash."""
    anc = anc or Ancestry.of(h)
    lk = with_head(h, lookups)
    # The root is a directory whatever it holds.
    named = lk.where(F.col("path") != "")
    files = live_states(h, anc, named).select("head_sha", "path", "blob_sha")
    dirs = live_dirs(h, anc, named).select("head_sha", "path", F.lit(True).alias("is_dir"))
    found = stored(files.join(dirs, ["head_sha", "path"], "full"))
    out = lk.select("lookup_id", "head_sha", "path").join(found, ["head_sha", "path"], "left")
    out = out.join(contents_of(h, found), "blob_sha", "left")
    is_file = F.col("blob_sha").isNotNull()
    is_dir = (
        ~is_file
        & F.col("head_sha").isNotNull()
        & (F.coalesce(F.col("is_dir"), F.lit(False)) | F.coalesce(F.col("path") == "", F.lit(False)))
    )
    return out.select(
        "lookup_id",
        F.when(is_dir, F.lit("IS_DIRECTORY")).otherwise(F.lit(OK)).alias("status"),
        F.when(is_dir, F.lit(None).cast("boolean")).otherwise(is_file).alias("exists"),
        F.when(is_file, utf8_text("content")).alias("content"),
        F.col("blob_sha").alias("sha"),
    )


def last_commit(h: History, lookups: DataFrame, anc: Ancestry | None = None) -> DataFrame:
    """The latest commit in each ref's history that changed the path or anything beneath it."""
    anc = anc or Ancestry.of(h)
    lk = with_head(h, lookups)
    asked = stored(on_lines(anc, lk))
    touched = (
        h.file_changes.select("commit_sha", F.explode(F.array_distinct(F.concat(F.array("path"), _dir_keys("path")))).alias("path"))
        .join(asked.select("path").distinct(), "path", "left_semi")
        .distinct()
        .join(anc.placed.select("commit_sha", "line", "generation"), "commit_sha")
        .select("line", "path", "generation", F.struct("generation", "commit_sha").alias("value"))
    )
    latest = _latest(touched, asked, ["path"]).drop("generation")
    hit = lk.select("lookup_id", "head_sha", "path").join(latest, ["head_sha", "path"]).select("lookup_id", "commit_sha")
    c = h.commits.select(
        "commit_sha",
        "message",
        F.col("author.name").alias("author_name"),
        F.col("author.email").alias("author_email"),
        F.col("author.date").alias("author_date"),
        F.col("committer.name").alias("committer_name"),
        F.col("committer.date").alias("committer_date"),
    )
    out = lk.select("lookup_id").join(hit, "lookup_id", "left").join(c, "commit_sha", "left")
    return out.select(
        "lookup_id",
        F.when(F.col("commit_sha").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "commit_sha", "message", "author_name", "author_email", "author_date", "committer_name", "committer_date",
    )


def ref_reachability(h: History, anc: Ancestry | None = None) -> DataFrame:
    """(repo, ref, commit_sha, distance) for every commit on the chain of every ref head."""
    anc = anc or Ancestry.of(h)
    reach = anc.reach(h.refs.select("head_sha"))
    return h.refs.select("repo", "ref", "head_sha").join(reach, "head_sha").select(
        "repo", "ref", "commit_sha", "distance"
    )


def file_history(h: History, anc: Ancestry | None = None) -> DataFrame:
    """Every change along each default branch, classified against the path's state just before."""
    anc = anc or Ancestry.of(h)
    heads = default_heads(h)
    vis = visible_changes(h, anc, heads.select("head_sha"))
    w = Window.partitionBy("head_sha", "path").orderBy("generation")
    prev_live = F.coalesce(F.lag(F.col("blob_sha").isNotNull()).over(w), F.lit(False))
    classified = vis.withColumn(
        "change",
        F.when(~prev_live, F.when(F.col("blob_sha").isNull(), F.lit("delete_missing")).otherwise(F.lit("add")))
        .when(F.col("blob_sha").isNull(), F.lit("delete"))
        .otherwise(F.lit("modify")),
    )
    dates = h.commits.select("commit_sha", F.col("committer.date").alias("committer_date"))
    return heads.join(classified, "head_sha").join(dates, "commit_sha").select(
        "repo", "path", "commit_sha", "generation", "committer_date", "blob_sha", "change"
    )

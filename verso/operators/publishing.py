"""Publishing decisions: which versions are new on their branch, pointers, published indexes.

These operators join catalog versions to the trees of target branches. Trees are computed only
for the distinct target branch heads, and only for the paths the versions name where that is
all a question needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import replace_first, seconds_between, utf8_text
from ..session import stored
from ..sources.tables import History
from .history import HEADS, Ancestry, changes_for, contents_of, live_files, live_states

PLACEHOLDER = "$filename"


def target_heads(h: History, targets: DataFrame) -> DataFrame:
    """Targets with ``head_sha`` of refs/heads/<branch> in their repo, null when missing."""
    refs = h.refs.select("repo", F.col("ref").alias("_ref"), "head_sha")
    return targets.withColumn("_ref", F.concat(F.lit(HEADS), "branch")).join(refs, ["repo", "_ref"], "left").drop("_ref")


def live_paths(h: History, anc: Ancestry, wanted: DataFrame) -> DataFrame:
    """(head_sha, path) of wanted (head_sha, path) pairs that are live files at that head."""
    return live_states(h, anc, wanted).select("head_sha", "path")


def detect_new_files(h: History, anc: Ancestry, versions: DataFrame) -> DataFrame:
    """Versioned paths that are not live on their target branch (a missing branch counts as absent)."""
    with_head = target_heads(h, versions)
    live = live_paths(h, anc, with_head)
    return with_head.join(live, ["head_sha", "path"], "left_anti").select(*versions.columns)


def pending_versions(new_files: DataFrame) -> DataFrame:
    """One row per (target, new path): the earliest response that names it."""
    first = F.min_by(F.struct("download_url", "published_date", "fetched_at", "repo", "branch"), "fetched_at")
    return new_files.groupBy("target_id", "path").agg(first.alias("f")).select(
        "target_id", "f.repo", "f.branch", "path", "f.download_url", "f.published_date",
        F.col("f.fetched_at").alias("first_fetched_at"),
    )


def latest_pointers(new_ok: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target's latest.json content naming its newest new data file."""
    newest = new_ok.groupBy("target_id").agg(F.max_by("file_name", F.struct("fetched_at", "file_name")).alias("file_name"))
    t = targets.select("target_id", "repo", "branch", "data_dir", "pointer_template")
    return newest.join(t, "target_id").select(
        "target_id",
        "repo",
        "branch",
        F.concat(F.col("data_dir"), F.lit("/latest.json")).alias("path"),
        "file_name",
        replace_first("pointer_template", PLACEHOLDER, F.col("file_name")).alias("content"),
    )


def is_data_file(path: F.Column, data_dir: F.Column, prefix: F.Column) -> F.Column:
    """A path directly in data_dir named prefix + anything + '.csv'."""
    start = F.concat(data_dir, F.lit("/"))
    name = F.substring(path, F.length(start) + 1, 1 << 30)
    return (
        path.startswith(start)
        & (F.instr(name, "/") == 0)
        & name.startswith(prefix)
        & name.endswith(".csv")
        & (F.length(name) >= F.length(prefix) + 4)
    )


def parent_folder() -> F.Column:
    """The one directory that directly holds a changed path, as keys of ``changes_for``."""
    return F.array(F.regexp_extract("path", "(?s)^(.*)/", 1))


def name_in(path: F.Column, data_dir: F.Column) -> F.Column:
    return F.substring(path, F.length(data_dir) + 2, 1 << 30)


def pointer_consistency(h: History, anc: Ancestry, targets: DataFrame) -> DataFrame:
    """Compare each target's latest.json with the data files live on its branch."""
    t = target_heads(h, targets).where(F.col("head_sha").isNotNull())
    live = stored(live_files(changes_for(h, anc, t.select("head_sha", F.col("data_dir").alias("path")), parent_folder())).select(
        "head_sha", F.col("path").alias("data_dir"), F.col("file").alias("path"), "blob_sha", "generation"
    ))
    files = (
        t.join(live, ["head_sha", "data_dir"])
        .where(is_data_file(F.col("path"), F.col("data_dir"), F.col("file_prefix")))
        .select("target_id", name_in(F.col("path"), F.col("data_dir")).alias("name"), "generation")
    )
    pointers = live.where(F.col("path") == F.concat(F.col("data_dir"), F.lit("/latest.json"))).drop("path", "generation")
    pointer = (
        t.join(pointers, ["head_sha", "data_dir"])
        .join(contents_of(h, pointers), "blob_sha", "left")
        .select("target_id", F.lit(True).alias("has_pointer"), utf8_text("content").alias("pointer_text"))
    )
    tp = t.select("target_id", "pointer_template").join(pointer, "target_id", "left")
    scored = files.join(tp, "target_id").withColumn(
        "matches", F.coalesce(F.col("pointer_text") == replace_first("pointer_template", PLACEHOLDER, F.col("name")), F.lit(False))
    )
    per = scored.groupBy("target_id").agg(
        F.max_by("name", F.struct("generation", "name")).alias("expected_file"),
        F.max(F.when(F.col("matches"), F.col("name"))).alias("best_match"),
        F.count(F.lit(1)).alias("n_files"),
    )
    expected_matches = scored.where("matches").select("target_id", F.col("name").alias("expected_file"), F.lit(True).alias("em"))
    out = (
        t.select("target_id", "repo", "branch")
        .join(pointer.select("target_id", "has_pointer"), "target_id", "left")
        .join(per, "target_id", "left")
        .join(expected_matches, ["target_id", "expected_file"], "left")
    )
    pointer_file = F.when(F.col("em"), F.col("expected_file")).otherwise(F.col("best_match"))
    state = (
        F.when(F.col("has_pointer").isNull(), F.lit("NO_POINTER"))
        .when(F.col("n_files").isNull(), F.lit("NO_DATA"))
        .when(pointer_file.isNull(), F.lit("DANGLING"))
        .when(pointer_file != F.col("expected_file"), F.lit("STALE"))
        .otherwise(F.lit("OK"))
    )
    return out.select("target_id", "repo", "branch", "expected_file", pointer_file.alias("pointer_file"), state.alias("state"))


def _target_data_changes(h: History, anc: Ancestry, targets: DataFrame) -> DataFrame:
    """Changes in each target branch's history that set a data file of the target."""
    t = target_heads(h, targets).where(F.col("head_sha").isNotNull())
    changes = changes_for(h, anc, t.select("head_sha", F.col("data_dir").alias("path")), parent_folder())
    return (
        t.select("target_id", "head_sha", "data_dir", "file_prefix")
        .join(changes.withColumnRenamed("path", "data_dir").withColumnRenamed("file", "path"), ["head_sha", "data_dir"])
        .where(F.col("blob_sha").isNotNull() & is_data_file(F.col("path"), F.col("data_dir"), F.col("file_prefix")))
    )


def published_versions_index(h: History, anc: Ancestry, targets: DataFrame) -> DataFrame:
    """Every data file version each target published, with its commit and whether it is live."""
    ch = _target_data_changes(h, anc, targets)
    live = live_paths(h, anc, ch.select("head_sha", "path")).withColumn("live", F.lit(True))
    dates = h.commits.select("commit_sha", F.col("committer.date").alias("added_at"))
    return (
        ch.join(dates, "commit_sha")
        .join(h.blobs.select("blob_sha", "size"), "blob_sha", "left")
        .join(live, ["head_sha", "path"], "left")
        .select(
            "target_id", "path", "commit_sha", "generation", "added_at", "blob_sha", "size",
            F.coalesce("live", F.lit(False)).alias("live"),
        )
    )


def first_publications(h: History, anc: Ancestry, versions: DataFrame) -> DataFrame:
    """(target_id, path, published_at) of the least-generation commit setting each versioned path."""
    t = target_heads(h, versions.select("target_id", "repo", "branch", "path").distinct()).where(F.col("head_sha").isNotNull())
    vis = changes_for(h, anc, t, F.array("path")).where(F.col("blob_sha").isNotNull())
    dates = h.commits.select("commit_sha", F.col("committer.date").alias("published_at"))
    return (
        t.join(vis, ["head_sha", "path"])
        .groupBy("target_id", "path")
        .agg(F.min_by("commit_sha", "generation").alias("commit_sha"))
        .join(dates, "commit_sha")
        .select("target_id", "path", "published_at")
    )


def publish_lag(h: History, anc: Ancestry, versions: DataFrame) -> DataFrame:
    """Seconds from first seeing each versioned path to its first commit on the target branch."""
    seen = versions.groupBy("target_id", "path").agg(F.min("fetched_at").alias("first_seen"))
    pub = first_publications(h, anc, versions)
    lag = seconds_between("first_seen", "published_at")
    return seen.join(pub, ["target_id", "path"], "left").select(
        "target_id", "path", "first_seen", "published_at",
        lag.cast("long").alias("lag_seconds"),
    )


def missed_versions(h: History, anc: Ancestry, versions: DataFrame, loaded: DataFrame) -> DataFrame:
    """Versioned paths never set on the target branch, with whether their download works."""
    first = versions.groupBy("target_id", "path").agg(
        F.min_by("download_url", "fetched_at").alias("download_url"), F.min("fetched_at").alias("first_seen")
    )
    pub = first_publications(h, anc, versions)
    ok = loaded.select(F.col("url").alias("download_url"), (F.col("status") == "OK").alias("fetch_ok"))
    return (
        first.join(pub, ["target_id", "path"], "left_anti")
        .join(ok, "download_url", "left")
        .select("target_id", "path", "download_url", "first_seen", F.coalesce("fetch_ok", F.lit(False)).alias("fetch_ok"))
    )


def validate_targets(h: History, targets: DataFrame) -> DataFrame:
    """The first problem of each ingest target, or null when it can publish."""
    repos = h.repos.select("repo", F.lit(True).alias("repo_ok"))
    refs = h.refs.select("repo", F.col("ref").alias("_ref"), F.lit(True).alias("branch_ok"))
    dup = Window.partitionBy("source_url", "repo", "branch", "data_dir")
    t = (
        targets.withColumn("n_same", F.count(F.lit(1)).over(dup))
        .withColumn("_ref", F.concat(F.lit(HEADS), "branch"))
        .join(repos, "repo", "left")
        .join(refs, ["repo", "_ref"], "left")
    )
    problem = (
        F.when(F.col("repo_ok").isNull(), F.lit("UNKNOWN_REPO"))
        .when(F.col("branch_ok").isNull(), F.lit("UNKNOWN_BRANCH"))
        .when(F.instr("pointer_template", PLACEHOLDER) == 0, F.lit("NO_PLACEHOLDER"))
        .when(F.col("n_same") > 1, F.lit("DUPLICATE"))
    )
    return t.select("target_id", problem.alias("problem"), problem.isNull().alias("valid"))


def latest_dataset_contents(h: History, anc: Ancestry, targets: DataFrame, consistency: DataFrame) -> DataFrame:
    """The bytes of the file each OK or STALE pointer names, read from the branch tree."""
    c = consistency.where(F.col("state").isin("OK", "STALE")).select("target_id", F.col("pointer_file").alias("file_name"))
    t = target_heads(h, targets).select("target_id", "head_sha", "data_dir").join(c, "target_id")
    t = t.withColumn("path", F.concat(F.col("data_dir"), F.lit("/"), F.col("file_name")))
    live = live_files(changes_for(h, anc, t, F.array("path"))).select("head_sha", "path", "blob_sha")
    blobs = h.blobs.join(live.select("blob_sha").distinct(), "blob_sha", "left_semi")
    return (
        t.join(live, ["head_sha", "path"], "left")
        .join(blobs.select("blob_sha", "content", "size"), "blob_sha", "left")
        .select("target_id", "file_name", "path", "blob_sha", "content", "size")
    )

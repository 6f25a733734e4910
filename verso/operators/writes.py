"""Writes to the history: blobs, single-file writes, multi-file commits, branches, pull requests.

A batch of requests is checked against the history as it was at the start of the call, with
joins against what the branch heads involved hold at the paths it names. Requests that pass their own checks
compete for the keys they touch, and the lowest request_id wins each key; the others get
CONFLICT. Accepted requests of one branch become consecutive commits in request order: a
partitioned ``row_number`` gives positions and ``lag`` gives parents, so the whole batch is
one plan with no loop over requests. Commit ids hash the branch, its starting head and the
position, so rerunning a batch rebuilds the same history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import blob_sha, parent_dirs
from ..session import stored
from ..sources.tables import PERSON, History
from .history import HEADS, Ancestry, live_dirs, live_states, tree_at

OK = "OK"
NOT_FOUND = "NOT_FOUND"
INVALID = "INVALID_REQUEST"
EXISTS = "ALREADY_EXISTS"
MISMATCH = "SHA_MISMATCH"
CONFLICT = "CONFLICT"
DEFAULT_MODE = "100644"

FILE_ACTIONS = ("create_file", "update_file", "delete_file", "commit_files")
BRANCH_ACTIONS = ("create_branch", "delete_branch")
ACTIONS = FILE_ACTIONS + BRANCH_ACTIONS + ("open_pull_request",)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The status of the first check whose condition holds, else null."""
    out = None
    for cond, status in checks:
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(status)) if out is None else out.when(
            F.coalesce(cond, F.lit(False)), F.lit(status)
        )
    return out


def blank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == "")


def with_branch_heads(h: History, requests: DataFrame, branch_col: str = "branch", prefix: str = "") -> DataFrame:
    """Requests with ``repo_ok``, and ``<prefix>head_sha`` of refs/heads/<branch_col> (null when absent)."""
    repos = h.repos.select("repo", F.lit(True).alias(f"{prefix}repo_ok"), F.col("default_branch").alias(f"{prefix}default_branch"))
    refs = h.refs.select("repo", F.col("ref").alias("_ref"), F.col("head_sha").alias(f"{prefix}head_sha"))
    return (
        requests.withColumn("_ref", F.concat(F.lit(HEADS), F.col(branch_col)))
        .join(repos, "repo", "left")
        .join(refs, ["repo", "_ref"], "left")
        .drop("_ref")
    )


def resolve_conflicts(passed: DataFrame, keys: DataFrame) -> DataFrame:
    """request_ids of ``passed`` that lose a touched key to a lower passing request.

    ``keys`` holds (request_id, repo, branch, path) touched keys; null paths mark branch keys.
    """
    k = keys.join(passed.select("request_id"), "request_id", "left_semi").withColumn("path", F.coalesce("path", F.lit("\u0000")))
    winners = k.groupBy("repo", "branch", "path").agg(F.min("request_id").alias("winner"))
    return (
        k.join(winners, ["repo", "branch", "path"])
        .where(F.col("request_id") > F.col("winner"))
        .select("request_id")
        .distinct()
        .withColumn("lost", F.lit(True))
    )


def file_entries(requests: DataFrame) -> DataFrame:
    """One row per changed path: (request_id, path, op, content), op 'delete' or 'upsert'.

    Single-file actions give one entry; commit_files gives one per files element, where only the
    exact operation 'delete' deletes.
    """
    single = requests.where(F.col("action").isin("create_file", "update_file", "delete_file")).select(
        "request_id",
        "path",
        F.when(F.col("action") == "delete_file", F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        F.when(F.col("action") != "delete_file", F.col("content")).alias("content"),
    )
    multi = (
        requests.where(F.col("action") == "commit_files")
        .select("request_id", F.explode("files").alias("f"))
        .select(
            "request_id",
            F.col("f.path").alias("path"),
            F.when(F.col("f.operation").eqNullSafe("delete"), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
            F.col("f.content").alias("content"),
        )
    )
    return single.unionByName(multi)


def stage_blobs(h: History, contents: DataFrame) -> DataFrame:
    """(blob_sha, size, content) for each distinct non-null content not already stored."""
    staged = (
        contents.where(F.col("content").isNotNull())
        .select(blob_sha("content").alias("blob_sha"), F.octet_length("content").cast("long").alias("size"), "content")
        .dropDuplicates(["blob_sha"])
    )
    return staged.join(h.blobs.select("blob_sha"), "blob_sha", "left_anti")


def _tree_flags(h: History, anc: Ancestry, entries: DataFrame) -> DataFrame:
    """Entries (request_id, head_sha, path, ...) with the path's blob at the head and prefix clashes.

    Adds ``live_sha`` (blob of path at the head), ``is_dir`` (some live file lies under path/)
    and ``under_file`` (some proper prefix of path is a live file).
    """
    prefixes = entries.select("request_id", "head_sha", "path", F.explode(parent_dirs("path")).alias("prefix"))
    named = entries.select("head_sha", "path").unionByName(prefixes.select("head_sha", F.col("prefix").alias("path")))
    live = stored(live_states(h, anc, named).select("head_sha", "path", F.col("blob_sha").alias("live_sha")))
    dirs = live_dirs(h, anc, entries).select("head_sha", "path", F.lit(True).alias("is_dir"))
    under = (
        prefixes.join(live.select("head_sha", F.col("path").alias("prefix")), ["head_sha", "prefix"], "left_semi")
        .select("request_id", "path")
        .distinct()
        .withColumn("under_file", F.lit(True))
    )
    return (
        entries.join(live, ["head_sha", "path"], "left")
        .join(dirs, ["head_sha", "path"], "left")
        .join(under, ["request_id", "path"], "left")
        .withColumn("is_dir", F.coalesce("is_dir", F.lit(False)))
        .withColumn("under_file", F.coalesce("under_file", F.lit(False)))
    )


def _files_once_dirs(h: History, anc: Ancestry, heads: DataFrame) -> DataFrame:
    """(head_sha, path) of live files at each head whose path was ever a directory too, anywhere."""
    dirs = h.file_changes.select(F.explode(parent_dirs("path")).alias("path")).distinct()
    both = h.file_changes.select("commit_sha", "path").join(dirs, "path", "left_semi")
    both = both.join(anc.placed.select("commit_sha", "line"), "commit_sha").select("line", "path").distinct()
    return live_states(h, anc, stored(anc.segments(heads).join(both, "line").select("head_sha", "path").distinct())).select("head_sha", "path")


@dataclass
class Checked:
    """Per-request outcome of the checks before conflicts: status null means it passed.

    ``requests`` is a stored table: all later steps of a write start from it, several of them twice.
    """

    requests: DataFrame  # request_id, repo, branch, head_sha, status (pre-conflict), ...
    entries: DataFrame  # request_id, path, op, blob_sha, content, live_sha


def check_single_files(h: History, anc: Ancestry, requests: DataFrame) -> Checked:
    """Checks of create_file, update_file and delete_file requests against their branch heads."""
    r = with_branch_heads(h, requests.where(F.col("action").isin("create_file", "update_file", "delete_file")))
    flagged = _tree_flags(h, anc, r)
    missing = F.col("repo_ok").isNull() | F.col("head_sha").isNull()
    live = F.col("live_sha").isNotNull()
    act = F.col("action")
    stale = F.col("expected_sha").isNull() | ~F.col("expected_sha").eqNullSafe(F.col("live_sha"))
    status = (
        F.when(act == "create_file", first_failure(
            (missing, NOT_FOUND),
            (blank("path") | F.col("content").isNull() | F.col("is_dir") | F.col("under_file"), INVALID),
            (live, EXISTS),
        ))
        .when(act == "update_file", first_failure(
            (missing | ~live, NOT_FOUND), (F.col("content").isNull(), INVALID), (stale, MISMATCH),
        ))
        .otherwise(first_failure((missing | ~live, NOT_FOUND), (stale, MISMATCH)))
    )
    checked = stored(flagged.withColumn("status", status))
    entries = file_entries(checked.where(F.col("status").isNull())).join(
        checked.select("request_id", "live_sha"), "request_id"
    )
    return Checked(checked, entries)


def check_commit_files(h: History, anc: Ancestry, requests: DataFrame) -> Checked:
    """Checks of commit_files requests: branch, change-set shape and file/directory clashes."""
    r = with_branch_heads(h, requests.where(F.col("action") == "commit_files"))
    entries = stored(file_entries(r).join(r.select("request_id", "head_sha"), "request_id"))
    shape = entries.groupBy("request_id").agg(
        (F.count(F.lit(1)) != F.countDistinct("path")).alias("dup"),
        F.max((F.col("op") == "upsert") & F.col("content").isNull()).alias("null_content"),
        F.max(F.col("path").isNull()).alias("null_path"),
    )
    ups = entries.where(F.col("op") == "upsert").select("request_id", "head_sha", "path")
    dels = entries.where(F.col("op") == "delete").select("request_id", "head_sha", "path").distinct()
    deleted = dels.select("request_id", "path")
    # (a) an upserted path below a file that stays live (another upsert or an undeleted base file).
    pre = ups.select("request_id", "head_sha", F.explode(parent_dirs("path")).alias("path"))
    live = stored(
        live_states(h, anc, entries.select("head_sha", "path").unionByName(pre.select("head_sha", "path"))).select("head_sha", "path")
    )
    a1 = pre.join(ups.select("request_id", "path"), ["request_id", "path"], "left_semi")
    a2 = pre.join(live, ["head_sha", "path"], "left_semi").join(deleted, ["request_id", "path"], "left_anti")
    # (b) an undeleted base file below an upserted path, or below a base file that the request does not delete.
    old = _files_once_dirs(h, anc, entries.select("head_sha"))
    old = entries.select("request_id", "head_sha").distinct().join(old, "head_sha").join(deleted, ["request_id", "path"], "left_anti")
    files = stored(ups.unionByName(old.select(*ups.columns)).distinct())
    gone = dels.join(live, ["head_sha", "path"], "left_semi").select("request_id", F.explode(parent_dirs("path")).alias("path"))
    gone = gone.groupBy("request_id", "path").agg(F.count(F.lit(1)).alias("gone"))
    b = (
        files.join(live_dirs(h, anc, files), ["head_sha", "path"])
        .join(gone, ["request_id", "path"], "left")
        .where(F.col("files") > F.coalesce("gone", F.lit(0)))
    )
    clashes = (
        a1.select("request_id").unionByName(a2.select("request_id")).unionByName(b.select("request_id"))
        .distinct().withColumn("clash", F.lit(True))
    )
    checked = r.join(shape, "request_id", "left").join(clashes, "request_id", "left")
    invalid = (
        F.col("files").isNull() | (F.size("files") == 0) | F.coalesce("dup", F.lit(False))
        | F.coalesce("null_content", F.lit(False)) | F.coalesce("null_path", F.lit(False)) | F.coalesce("clash", F.lit(False))
    )
    missing = F.col("repo_ok").isNull() | F.col("head_sha").isNull()
    checked = stored(checked.withColumn("status", first_failure((missing, NOT_FOUND), (invalid, INVALID))))
    live = live.withColumn("live_sha", F.lit("live"))
    ent = (
        entries.join(checked.where(F.col("status").isNull()).select("request_id"), "request_id", "left_semi")
        .join(live, ["head_sha", "path"], "left")
        .drop("head_sha")
    )
    return Checked(checked, ent)


def check_branches(h: History, requests: DataFrame) -> DataFrame:
    """Checks of create_branch and delete_branch requests; status null means passed."""
    r = with_branch_heads(h, requests.where(F.col("action").isin(*BRANCH_ACTIONS)))
    r = with_branch_heads(h, r, "base_branch", prefix="base_")
    create = first_failure(
        (blank("branch") | blank("base_branch"), INVALID),
        (F.col("repo_ok").isNull() | F.col("base_head_sha").isNull(), NOT_FOUND),
        (F.col("head_sha").isNotNull(), EXISTS),
    )
    delete = first_failure(
        (F.col("repo_ok").isNull() | F.col("head_sha").isNull(), NOT_FOUND),
        (F.col("branch") == F.col("default_branch"), INVALID),
    )
    return r.withColumn("status", F.when(F.col("action") == "create_branch", create).otherwise(delete))


def check_pull_requests(h: History, requests: DataFrame) -> DataFrame:
    """Checks of open_pull_request requests; base defaults to 'main'."""
    r = requests.where(F.col("action") == "open_pull_request").withColumn("base_branch", F.coalesce("base_branch", F.lit("main")))
    r = with_branch_heads(h, r)
    r = with_branch_heads(h, r, "base_branch", prefix="base_")
    open_prs = h.pull_requests.where(F.col("state") == "open").select(
        "repo", F.col("head_branch").alias("branch"), "base_branch", F.lit(True).alias("open_exists")
    ).distinct()
    r = r.join(open_prs, ["repo", "branch", "base_branch"], "left")
    status = first_failure(
        (F.col("repo_ok").isNull() | F.col("head_sha").isNull() | F.col("base_head_sha").isNull(), NOT_FOUND),
        (F.col("open_exists").isNotNull(), EXISTS),
    )
    return r.withColumn("status", status)


def touched_keys(requests: DataFrame) -> DataFrame:
    """(request_id, repo, branch, path) keys each request touches; null path for branch keys."""
    files = file_entries(requests.where(F.col("action").isin(*FILE_ACTIONS))).join(
        requests.select("request_id", "repo", "branch"), "request_id"
    ).select("request_id", "repo", "branch", "path").where(F.col("path").isNotNull())
    branches = requests.where(F.col("action").isin(*BRANCH_ACTIONS)).select(
        "request_id", "repo", "branch", F.lit(None).cast("string").alias("path")
    )
    return files.unionByName(branches).where(F.col("repo").isNotNull() & F.col("branch").isNotNull())


def _pr_keys(requests: DataFrame) -> DataFrame:
    """Pull requests compete on (repo, head, base): encoded as a branch key with the base as path."""
    return requests.select("request_id", "repo", "branch", F.concat(F.lit("\u0001"), "base_branch").alias("path"))


def finalize(checked: DataFrame, keys: DataFrame) -> DataFrame:
    """Add CONFLICT to requests that passed their checks but lost a touched key."""
    passed = checked.where(F.col("status").isNull())
    lost = resolve_conflicts(passed, keys)
    return checked.join(lost, "request_id", "left").withColumn(
        "status", F.coalesce(F.col("status"), F.when(F.col("lost"), F.lit(CONFLICT)), F.lit(OK))
    ).drop("lost")


def commit_sha_of(*parts: Column) -> Column:
    return F.sha1(F.concat_ws("\u001f", F.lit("commit"), *[p.cast("string") for p in parts]))


@dataclass
class Commits:
    commits: DataFrame  # commits table rows
    changes: DataFrame  # file_changes rows
    assigned: DataFrame  # (order_id, commit_sha, changed)
    heads: DataFrame  # (repo, ref, head_sha, updated_at) of moved branches


def build_commits(h: History, accepted: DataFrame, changes: DataFrame) -> Commits:
    """Turn accepted requests into consecutive commits per branch.

    ``accepted``: order_id, repo, branch, head_sha (start head), ordered_at (sort key), at
    (commit time), message, author_name, author_email. ``changes``: order_id, path, mode, blob_sha.
    """
    gen = h.commits.select(F.col("commit_sha").alias("head_sha"), F.col("generation").alias("base_gen"))
    w = Window.partitionBy("repo", "branch").orderBy("ordered_at", "order_id")
    seq = accepted.join(gen, "head_sha", "left").withColumn("seq", F.row_number().over(w))
    # An id depends on all that is committed up to it: a branch recreated under an old name and
    # written by an equal request never meets the commits of its predecessor.
    entry = F.concat_ws("\u001f", "path", "mode", F.coalesce("blob_sha", F.lit("-")))
    content = changes.groupBy("order_id").agg(F.sha1(F.concat_ws("\u001e", F.array_sort(F.collect_list(entry)))).alias("content"))
    seq = seq.join(content, "order_id", "left")
    own = F.xxhash64("seq", "content", "at", "message", "author_name", "author_email")
    seq = seq.withColumn("past", F.bit_xor(own).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = ("repo", "branch", "head_sha", "seq", "order_id", "at", "content", "past")
    seq = seq.withColumn("commit_sha", commit_sha_of(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in parts]))
    seq = seq.withColumn("parent_sha", F.coalesce(F.lag("commit_sha").over(w), F.col("head_sha")))
    person = F.struct(
        F.col("author_name").alias("name"), F.col("author_email").alias("email"), F.col("at").alias("date")
    ).cast(PERSON)
    commits = seq.select(
        "commit_sha", "repo", "parent_sha", (F.coalesce("base_gen", F.lit(0)) + F.col("seq")).cast("long").alias("generation"),
        "message", person.alias("author"), person.alias("committer"),
    )
    ch = changes.join(seq.select("order_id", "repo", "commit_sha"), "order_id")
    file_changes = ch.select("repo", "commit_sha", "path", "mode", "blob_sha")
    counts = ch.groupBy("order_id").agg(F.count(F.lit(1)).alias("changed"))
    assigned = seq.select("order_id", "commit_sha").join(counts, "order_id", "left").withColumn(
        "changed", F.coalesce("changed", F.lit(0)).cast("long")
    )
    heads = seq.groupBy("repo", "branch").agg(
        F.max_by("commit_sha", "seq").alias("head_sha"), F.max("at").alias("updated_at")
    ).select("repo", F.concat(F.lit(HEADS), "branch").alias("ref"), "head_sha", "updated_at")
    return Commits(commits, file_changes, assigned, heads)


def materialize(c: Commits) -> Commits:
    """Cut the lineage of every part of a commit batch, so later writes reuse it."""
    return Commits(stored(c.commits), stored(c.changes), stored(c.assigned), stored(c.heads))


def apply_commits(h: History, c: Commits, new_blobs: DataFrame) -> History:
    """The history with new commits, changes and blobs, and the branches moved to them."""
    return h.add(commits=c.commits, file_changes=c.changes, blobs=new_blobs, refs=c.heads)


def _changes_of(entries: DataFrame) -> DataFrame:
    """file_changes rows for checked entries: upserts, and deletes of live paths only."""
    return entries.where((F.col("op") == "upsert") | F.col("live_sha").isNotNull()).select(
        F.col("request_id").alias("order_id"),
        "path",
        F.lit(DEFAULT_MODE).alias("mode"),
        F.when(F.col("op") == "upsert", blob_sha("content")).alias("blob_sha"),
    )


def _accepted(final: DataFrame) -> DataFrame:
    return final.where(F.col("status") == OK).select(
        F.col("request_id").alias("order_id"), "repo", "branch", "head_sha",
        F.col("request_id").alias("ordered_at"), F.col("requested_at").alias("at"), "message", "author_name", "author_email",
    )


def write_files(h: History, anc: Ancestry, requests: DataFrame, action: str) -> tuple[History, DataFrame]:
    """Apply one kind of file request (create_file, update_file, delete_file or commit_files)."""
    reqs = requests.where(F.col("action") == action)
    checked = check_commit_files(h, anc, reqs) if action == "commit_files" else check_single_files(h, anc, reqs)
    final = stored(finalize(checked.requests, touched_keys(reqs)))
    ok_ids = final.where(F.col("status") == OK).select("request_id")
    entries = stored(checked.entries.join(ok_ids, "request_id", "left_semi"))
    commits = materialize(build_commits(h, _accepted(final), _changes_of(entries)))
    new_blobs = stored(stage_blobs(h, entries.where(F.col("op") == "upsert").select("content")))
    new_h = apply_commits(h, commits, new_blobs)
    result = final.select("request_id", "status").join(
        commits.assigned.withColumnRenamed("order_id", "request_id"), "request_id", "left"
    )
    if action in ("create_file", "update_file"):
        sha = entries.select("request_id", blob_sha("content").alias("blob_sha"))
        result = result.join(sha, "request_id", "left")
    return new_h, result


def apply_changes(h: History, anc: Ancestry, requests: DataFrame) -> DataFrame:
    """The tree each valid commit_files request would leave: (request_id, path, blob_sha, source)."""
    r = with_branch_heads(h, requests.where(F.col("action") == "commit_files"))
    entries = file_entries(r)
    shape = entries.groupBy("request_id").agg(
        (F.count(F.lit(1)) == F.countDistinct("path")).alias("unique"),
        F.max((F.col("op") == "upsert") & F.col("content").isNull()).alias("null_content"),
    )
    ok = (
        r.join(shape, "request_id")
        .where(F.col("repo_ok").isNotNull() & F.col("head_sha").isNotNull() & (F.size("files") > 0) & F.col("unique") & ~F.col("null_content"))
        .select("request_id", "head_sha")
    )
    tree = tree_at(h, anc, ok, with_size=False).select("head_sha", "path", "blob_sha")
    named = entries.join(ok, "request_id", "left_semi")
    kept = ok.join(tree, "head_sha").join(named.select("request_id", "path"), ["request_id", "path"], "left_anti").select(
        "request_id", "path", "blob_sha", F.lit("kept").alias("source")
    )
    changed = named.where(F.col("op") == "upsert").select(
        "request_id", "path", blob_sha("content").alias("blob_sha"), F.lit("changed").alias("source")
    )
    return kept.unionByName(changed)


def create_branches(h: History, requests: DataFrame) -> tuple[History, DataFrame]:
    reqs = requests.where(F.col("action") == "create_branch")
    final = stored(finalize(check_branches(h, reqs), touched_keys(reqs)))
    ok = final.where(F.col("status") == OK)
    new_refs = ok.select("repo", F.concat(F.lit(HEADS), "branch").alias("ref"), F.col("base_head_sha").alias("head_sha"), F.col("requested_at").alias("updated_at"))
    result = final.select(
        "request_id", "status",
        F.when(F.col("status") == OK, F.concat(F.lit(HEADS), "branch")).alias("ref"),
        F.when(F.col("status") == OK, F.col("base_head_sha")).alias("head_sha"),
    )
    return h.add(refs=new_refs), result


def _deleted(requests: DataFrame) -> DataFrame:
    """Rows that delete the branches of requests: refs without a commit."""
    return requests.select(
        "repo", F.concat(F.lit(HEADS), "branch").alias("ref"), F.lit(None).cast("string").alias("head_sha"),
        F.col("requested_at").alias("updated_at"),
    )


def delete_branches(h: History, requests: DataFrame) -> tuple[History, DataFrame]:
    reqs = requests.where(F.col("action") == "delete_branch")
    final = stored(finalize(check_branches(h, reqs), touched_keys(reqs)))
    return h.add(refs=_deleted(final.where(F.col("status") == OK))), final.select("request_id", "status")


def number_pull_requests(h: History, ok: DataFrame) -> DataFrame:
    """Add ``number``: each repository counts on from its greatest, in the order of ``request_id``."""
    top = h.pull_requests.groupBy("repo").agg(F.max("number").alias("top"))
    w = Window.partitionBy("repo").orderBy("request_id")
    return ok.join(top, "repo", "left").withColumn(
        "number", (F.coalesce("top", F.lit(0)) + F.row_number().over(w)).cast("long")
    )


def pull_request_rows(numbered: DataFrame) -> DataFrame:
    """Rows of open pull requests from ``branch`` into ``base_branch`` of the same repository."""
    return numbered.select(
        "repo", "number", F.col("repo").alias("head_repo"), F.col("branch").alias("head_branch"), "head_sha",
        "base_branch", F.col("base_head_sha").alias("base_sha"), "title", F.lit("open").alias("state"),
        F.col("requested_at").alias("created_at"), F.concat(F.col("repo"), F.lit("/pull/"), F.col("number").cast("string")).alias("url"),
    )


def open_pull_requests(h: History, requests: DataFrame) -> tuple[History, DataFrame]:
    reqs = requests.where(F.col("action") == "open_pull_request").withColumn("base_branch", F.coalesce("base_branch", F.lit("main")))
    final = stored(finalize(check_pull_requests(h, reqs), _pr_keys(reqs)))
    numbered = stored(number_pull_requests(h, final.where(F.col("status") == OK)))
    result = final.select("request_id", "status", "repo").join(numbered.select("request_id", "number"), "request_id", "left")
    return h.add(pull_requests=pull_request_rows(numbered)), result


def apply_write_requests(h: History, anc: Ancestry, requests: DataFrame) -> tuple[History, DataFrame]:
    """Apply a mixed batch: each action's checks, conflicts across all actions, refs moved last."""
    known = requests.where(F.col("action").isin(*ACTIONS))
    single = check_single_files(h, anc, known)
    multi = check_commit_files(h, anc, known)
    branches = stored(check_branches(h, known))
    prs = stored(check_pull_requests(h, known.withColumn("base_branch", F.coalesce("base_branch", F.lit("main")))))
    cols = ["request_id", "status"]
    pre = (
        single.requests.select(*cols).unionByName(multi.requests.select(*cols))
        .unionByName(branches.select(*cols)).unionByName(prs.select(*cols))
    )
    keys = touched_keys(known).unionByName(_pr_keys(prs))
    final = stored(finalize(pre, keys))
    status = requests.select("request_id", "action", "requested_at", "repo", "branch", "message", "author_name", "author_email").join(
        final, "request_id", "left"
    ).withColumn("status", F.coalesce("status", F.lit(INVALID)))
    ok_ids = status.where(F.col("status") == OK).select("request_id")
    heads = single.requests.select("request_id", "head_sha").unionByName(multi.requests.select("request_id", "head_sha"))
    file_ok = status.where(F.col("action").isin(*FILE_ACTIONS)).join(heads, "request_id")
    entries = stored(single.entries.unionByName(multi.entries).join(ok_ids, "request_id", "left_semi"))
    commits = materialize(build_commits(h, _accepted(file_ok), _changes_of(entries)))
    new_blobs = stored(stage_blobs(h, entries.where(F.col("op") == "upsert").select("content")))
    h2 = apply_commits(h, commits, new_blobs)
    created = branches.join(ok_ids, "request_id", "left_semi").where(F.col("action") == "create_branch").select(
        "repo", F.concat(F.lit(HEADS), "branch").alias("ref"), F.col("base_head_sha").alias("head_sha"),
        F.col("requested_at").alias("updated_at"),
    )
    deleted = _deleted(branches.join(ok_ids, "request_id", "left_semi").where(F.col("action") == "delete_branch"))
    numbered = stored(number_pull_requests(h, prs.join(ok_ids, "request_id", "left_semi")))
    h3 = h2.add(refs=created.unionByName(deleted), pull_requests=pull_request_rows(numbered))
    return h3, status.select("request_id", "action", "status")


def request_conflicts(requests: DataFrame) -> DataFrame:
    """Pairs of requests of one batch that touch the same (repo, branch, path) or (repo, branch)."""
    keys = touched_keys(requests).select("repo", "branch", "path", "request_id").distinct()
    a, b = keys.alias("a"), keys.alias("b")
    return (
        a.join(b, (F.col("a.repo") == F.col("b.repo")) & (F.col("a.branch") == F.col("b.branch")) & F.col("a.path").eqNullSafe(F.col("b.path")))
        .where(F.col("a.request_id") < F.col("b.request_id"))
        .select("a.repo", "a.branch", "a.path", "a.request_id", F.col("b.request_id").alias("other_id"))
    )


def validate_write_requests(requests: DataFrame) -> DataFrame:
    """Shape problems of each write request, without consulting the history."""
    act = F.col("action")
    paths = F.transform(F.coalesce("files", F.array().cast("array<struct<path:string,operation:string,content:binary>>")), lambda f: f.path)
    dup = F.size(paths) != F.size(F.array_distinct(paths))
    null_content = F.exists(
        F.coalesce("files", F.array().cast("array<struct<path:string,operation:string,content:binary>>")),
        lambda f: ~f.operation.eqNullSafe("delete") & f.content.isNull(),
    )
    missing = (
        blank("branch")
        | ((act == "create_branch") & blank("base_branch"))
        | (act.isin("create_file", "update_file", "delete_file") & blank("path"))
        | (act.isin("create_file", "update_file") & F.col("content").isNull())
        | ((act == "open_pull_request") & blank("title"))
    )
    problem = first_failure(
        (act.isNull() | ~act.isin(*ACTIONS), "UNKNOWN_ACTION"),
        (missing, "MISSING_FIELD"),
        ((act == "commit_files") & (F.col("files").isNull() | (F.size("files") == 0)), "EMPTY_CHANGESET"),
        ((act == "commit_files") & dup, "DUPLICATE_PATH"),
        ((act == "commit_files") & null_content, "NULL_CONTENT"),
    )
    return requests.select("request_id", "action", problem.alias("problem"), problem.isNull().alias("valid"))

"""Analytics over the file history: tree sizes, divergence, integrity, activity, rankings.

Every query is expressed as joins and aggregates over the history tables and the ancestry index
of ``history``; per-repository rankings use partitioned windows with a row limit, which Spark
applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import blob_sha, parent_dirs, seconds_between, strip_prefix
from ..session import stored
from ..sources.tables import History
from .history import HEADS, TAGS, Ancestry, branch_heads, default_heads, tree_at, visible_changes


def _exists(anc: Ancestry, df: DataFrame, col: str) -> DataFrame:
    return df.join(anc.nodes.select(F.col("commit_sha").alias(col)), col, "left_semi")


def pair_stats(anc: Ancestry, pairs: DataFrame) -> DataFrame:
    """For distinct (a_sha, b_sha) pairs whose commits both exist: chain lengths, common count, merge base.

    Returns a_sha, b_sha, a_len, b_len, common, base_sha, base_generation.
    """
    p = _exists(anc, _exists(anc, pairs.select("a_sha", "b_sha").distinct(), "a_sha"), "b_sha")
    heads = p.select(F.col("a_sha").alias("head_sha")).unionByName(p.select(F.col("b_sha").alias("head_sha")))
    segments = stored(anc.segments(heads))
    size = F.col("upto") - F.col("since") + 1
    lengths = segments.groupBy("head_sha").agg(F.sum(size).alias("n"))
    sa = segments.select(F.col("head_sha").alias("a_sha"), "line", "since", "upto")
    sb = segments.select(F.col("head_sha").alias("b_sha"), "line", F.col("upto").alias("b_upto"))
    # Two histories share a line up to the lower of their ends on it.
    shared = (
        p.join(sa, "a_sha")
        .join(sb, ["b_sha", "line"])
        .withColumn("upto", F.least("upto", "b_upto"))
        .groupBy("a_sha", "b_sha")
        .agg(F.sum(size).alias("common"), F.max("upto").alias("generation"), F.max_by("line", "upto").alias("line"))
    )
    common = shared.join(anc.placed.select("line", "generation", "commit_sha"), ["line", "generation"]).select(
        "a_sha", "b_sha", "common", F.col("commit_sha").alias("base_sha"), F.col("generation").alias("base_generation")
    )
    la = lengths.select(F.col("head_sha").alias("a_sha"), F.col("n").alias("a_len"))
    lb = lengths.select(F.col("head_sha").alias("b_sha"), F.col("n").alias("b_len"))
    return (
        p.join(la, "a_sha")
        .join(lb, "b_sha")
        .join(common, ["a_sha", "b_sha"], "left")
        .withColumn("common", F.coalesce("common", F.lit(0)).cast("long"))
    )


def branch_size_summary(h: History, anc: Ancestry) -> DataFrame:
    """Live files, directories, bytes and missing blobs of every ref whose head commit exists."""
    refs = _exists(anc, h.refs.select("repo", "ref", "head_sha"), "head_sha")
    tree = tree_at(h, anc, refs)
    files = tree.groupBy("head_sha").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("missing_blobs"),
    )
    dirs = (
        tree.select("head_sha", F.explode(parent_dirs("path")).alias("dir"))
        .groupBy("head_sha")
        .agg(F.countDistinct("dir").alias("dirs"))
    )
    zero = F.lit(0).cast("long")
    return refs.join(files, "head_sha", "left").join(dirs, "head_sha", "left").select(
        "repo",
        "ref",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("dirs", zero).alias("dirs"),
        F.coalesce("bytes", zero).cast("long").alias("bytes"),
        F.coalesce("missing_blobs", zero).alias("missing_blobs"),
    )


def directory_sizes(h: History, anc: Ancestry) -> DataFrame:
    """Files and bytes under every directory of each default branch tree, root included."""
    heads = default_heads(h)
    tree = tree_at(h, anc, heads)
    dirs = tree.select(
        "head_sha",
        F.coalesce("size", F.lit(0)).alias("size"),
        F.explode(F.concat(F.array(F.lit("")), parent_dirs("path"))).alias("dir"),
    )
    agg = dirs.groupBy("head_sha", "dir").agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes"))
    return heads.join(agg, "head_sha").select(
        "repo",
        "dir",
        "files",
        "bytes",
        F.when(F.col("dir") == "", F.lit(0)).otherwise(F.size(F.split("dir", "/", -1))).cast("int").alias("depth"),
    )


def largest_files_topk(h: History, anc: Ancestry, k: int = 10) -> DataFrame:
    """Each repository's k largest files on its default branch, ranked by size then path."""
    heads = default_heads(h)
    tree = tree_at(h, anc, heads).where(F.col("size").isNotNull())
    ranked = heads.join(tree, "head_sha").withColumn(
        "rank", F.row_number().over(Window.partitionBy("repo").orderBy(F.desc("size"), F.asc("path")))
    )
    return ranked.where(F.col("rank") <= k).select("repo", F.col("rank").cast("int"), "path", "size", "blob_sha")


def diff_refs(h: History, anc: Ancestry) -> DataFrame:
    """Path-by-path differences between each pull request's base and head trees."""
    pr = h.pull_requests.select("repo", "number", "head_sha", "base_sha")
    pr = _exists(anc, _exists(anc, pr, "head_sha"), "base_sha")
    heads = pr.select("head_sha").unionByName(pr.select(F.col("base_sha").alias("head_sha")))
    tree = tree_at(h, anc, heads, with_size=False).select("head_sha", "path", "blob_sha", "mode")
    head_side = pr.join(tree, "head_sha").select(
        "repo", "number", "path", F.col("blob_sha").alias("head_blob_sha"), F.col("mode").alias("head_mode")
    )
    base_side = pr.join(tree.withColumnRenamed("head_sha", "base_sha"), "base_sha").select(
        "repo", "number", "path", F.col("blob_sha").alias("base_blob_sha"), F.col("mode").alias("base_mode")
    )
    both = base_side.join(head_side, ["repo", "number", "path"], "full_outer")
    change = (
        F.when(F.col("base_blob_sha").isNull(), F.lit("added"))
        .when(F.col("head_blob_sha").isNull(), F.lit("removed"))
        .when(
            (F.col("base_blob_sha") != F.col("head_blob_sha")) | (F.col("base_mode") != F.col("head_mode")),
            F.lit("modified"),
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "repo", "number", "path", "change", "base_blob_sha", "head_blob_sha"
    )


def pull_request_status(h: History, anc: Ancestry) -> DataFrame:
    """Whether each pull request's branches exist or moved, and how far head and base diverge."""
    pr = h.pull_requests.select("repo", "number", "state", "head_repo", "head_branch", "head_sha", "base_branch", "base_sha")
    refs = h.refs.select("repo", "ref", "head_sha")
    head_ref = refs.select(
        F.col("repo").alias("head_repo"), F.col("ref").alias("h_ref"), F.col("head_sha").alias("h_now")
    )
    base_ref = refs.select(F.col("repo"), F.col("ref").alias("b_ref"), F.col("head_sha").alias("b_now"))
    stats = pair_stats(anc, pr.select(F.col("head_sha").alias("a_sha"), F.col("base_sha").alias("b_sha")))
    out = (
        pr.withColumn("h_ref", F.concat(F.lit(HEADS), "head_branch"))
        .withColumn("b_ref", F.concat(F.lit(HEADS), "base_branch"))
        .join(head_ref, ["head_repo", "h_ref"], "left")
        .join(base_ref, ["repo", "b_ref"], "left")
        .join(
            stats.select(F.col("a_sha").alias("head_sha"), F.col("b_sha").alias("base_sha"), "a_len", "b_len", "common"),
            ["head_sha", "base_sha"],
            "left",
        )
    )
    return out.select(
        "repo",
        "number",
        "state",
        F.col("h_now").isNotNull().alias("head_exists"),
        F.coalesce(F.col("h_now") != F.col("head_sha"), F.lit(False)).alias("head_moved"),
        F.col("b_now").isNotNull().alias("base_exists"),
        F.coalesce(F.col("b_now") != F.col("base_sha"), F.lit(False)).alias("base_moved"),
        (F.col("a_len") - F.col("common")).alias("ahead"),
        (F.col("b_len") - F.col("common")).alias("behind"),
    )


def merge_base(h: History, anc: Ancestry) -> DataFrame:
    """Nearest common ancestor of each pull request's head and base, with generation distances."""
    pr = h.pull_requests.select("repo", "number", "head_sha", "base_sha")
    stats = pair_stats(anc, pr.select(F.col("head_sha").alias("a_sha"), F.col("base_sha").alias("b_sha")))
    gen = anc.nodes.select("commit_sha", "generation")
    s = (
        stats.join(gen.select(F.col("commit_sha").alias("a_sha"), F.col("generation").alias("a_gen")), "a_sha")
        .join(gen.select(F.col("commit_sha").alias("b_sha"), F.col("generation").alias("b_gen")), "b_sha")
        .select(
            F.col("a_sha").alias("head_sha"),
            F.col("b_sha").alias("base_sha"),
            F.col("base_sha").alias("merge_base_sha"),
            F.when(F.col("base_sha").isNotNull(), F.col("a_gen") - F.col("base_generation")).alias("head_distance"),
            F.when(F.col("base_sha").isNotNull(), F.col("b_gen") - F.col("base_generation")).alias("base_distance"),
        )
    )
    return pr.join(s, ["head_sha", "base_sha"], "left").select(
        "repo", "number", "merge_base_sha", "head_distance", "base_distance"
    )


def branch_divergence(h: History, anc: Ancestry) -> DataFrame:
    """Commits each non-default branch is ahead of and behind the default branch, and the fork commit."""
    repos = h.repos.select("repo", "default_branch")
    br = branch_heads(h).join(repos, "repo").where(F.col("branch") != F.col("default_branch"))
    dh = default_heads(h).select("repo", F.col("head_sha").alias("default_sha"))
    br = br.join(dh, "repo", "left")
    stats = pair_stats(anc, br.select(F.col("head_sha").alias("a_sha"), F.col("default_sha").alias("b_sha")))
    out = br.join(
        stats.select(F.col("a_sha").alias("head_sha"), F.col("b_sha").alias("default_sha"), "a_len", "b_len", "common", "base_sha"),
        ["head_sha", "default_sha"],
        "left",
    )
    return out.select(
        "repo",
        "branch",
        (F.col("a_len") - F.col("common")).alias("ahead"),
        (F.col("b_len") - F.col("common")).alias("behind"),
        F.col("base_sha").alias("fork_sha"),
    )


def tags_report(h: History, anc: Ancestry) -> DataFrame:
    """Each tag's commit and date, whether the default branch contains it and how far behind it is."""
    tags = h.refs.where(F.col("ref").startswith(TAGS)).select(
        "repo", strip_prefix("ref", TAGS).alias("tag"), F.col("head_sha").alias("commit_sha")
    )
    dh = default_heads(h).select("repo", F.col("head_sha").alias("default_sha"))
    reach = anc.reach(dh.select(F.col("default_sha").alias("head_sha")))
    on = reach.select(F.col("head_sha").alias("default_sha"), "commit_sha", F.lit(True).alias("on_default"))
    gen = anc.nodes.select("commit_sha", "generation")
    c = h.commits.select("commit_sha", F.col("committer.date").alias("committer_date"), "generation")
    out = (
        tags.join(dh, "repo", "left")
        .join(on, ["default_sha", "commit_sha"], "left")
        .join(c, "commit_sha", "left")
        .join(gen.select(F.col("commit_sha").alias("default_sha"), F.col("generation").alias("default_gen")), "default_sha", "left")
    )
    on_default = F.coalesce(F.col("on_default"), F.lit(False))
    return out.select(
        "repo",
        "tag",
        "commit_sha",
        "committer_date",
        on_default.alias("on_default"),
        F.when(on_default, F.col("default_gen") - F.col("generation")).alias("behind"),
    )


def stale_branches(h: History, as_of=None, days: int = 90) -> DataFrame:
    """Non-default branches idle for ``days`` before ``as_of`` with no open pull request."""
    if as_of is None:
        as_of = h.commits.agg(F.max("committer.date")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    repos = h.repos.select("repo", "default_branch")
    heads = branch_heads(h).join(repos, "repo").where(F.col("branch") != F.col("default_branch"))
    last = h.commits.select(F.col("commit_sha").alias("head_sha"), F.col("committer.date").alias("last_commit_at"))
    open_prs = h.pull_requests.where(
        (F.col("state") == "open") & (F.col("head_repo") == F.col("repo"))
    ).select("repo", F.col("head_branch").alias("branch"))
    cutoff = as_of_col - F.make_dt_interval(F.lit(days))
    return (
        heads.join(last, "head_sha")
        .where(F.col("last_commit_at") < cutoff)
        .join(open_prs, ["repo", "branch"], "left_anti")
        .select(
            "repo",
            "branch",
            "head_sha",
            "last_commit_at",
            F.floor(seconds_between("last_commit_at", as_of_col) / 86_400).cast("long").alias("idle_days"),
        )
    )


def repo_activity_daily(h: History) -> DataFrame:
    """Commits, distinct author emails, file changes and deletes per repository and day."""
    per_commit = h.file_changes.groupBy("commit_sha").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("blob_sha").isNull()).alias("deletes")
    )
    c = h.commits.select(
        "commit_sha", "repo", F.to_date("committer.date").alias("day"), F.lower("author.email").alias("email")
    )
    return (
        c.join(per_commit, "commit_sha", "left")
        .groupBy("repo", "day")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.countDistinct("email").alias("authors"),
            F.coalesce(F.sum("changes"), F.lit(0)).cast("long").alias("changes"),
            F.coalesce(F.sum("deletes"), F.lit(0)).cast("long").alias("deletes"),
        )
    )


def top_authors(h: History, k: int = 5) -> DataFrame:
    """Each repository's k most active authors by commits, ties by author text."""
    author = F.coalesce(F.lower("author.email"), F.col("author.name"))
    per = (
        h.commits.select("repo", author.alias("author"), F.col("author.date").alias("d"))
        .groupBy("repo", "author")
        .agg(F.count(F.lit(1)).alias("commits"), F.min("d").alias("first_at"), F.max("d").alias("last_at"))
    )
    w = Window.partitionBy("repo").orderBy(F.desc("commits"), F.asc_nulls_first("author"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("repo", F.col("rank").cast("int"), "author", "commits", "first_at", "last_at")
    )


def content_dedup_savings(h: History) -> DataFrame:
    """Logical versus stored bytes per repository under content addressing."""
    fc = h.file_changes.where(F.col("blob_sha").isNotNull()).select("repo", "blob_sha")
    per_blob = (
        fc.groupBy("repo", "blob_sha")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(h.blobs.select("blob_sha", "size"), "blob_sha", "left")
    )
    size = F.coalesce("size", F.lit(0))
    return per_blob.groupBy("repo").agg(
        F.sum("n").cast("long").alias("changes"),
        F.count(F.lit(1)).alias("distinct_blobs"),
        F.sum(F.col("n") * size).cast("long").alias("logical_bytes"),
        F.sum(size).cast("long").alias("stored_bytes"),
        F.sum(F.when(F.col("size").isNull(), F.col("n")).otherwise(0)).cast("long").alias("missing"),
    )


def path_conflicts(h: History, anc: Ancestry) -> DataFrame:
    """Live files of a branch that are also a directory of other live files there."""
    br = branch_heads(h)
    tree = tree_at(h, anc, br, with_size=False).select("head_sha", "path")
    under = tree.select("head_sha", F.explode(parent_dirs("path")).alias("path"))
    hits = tree.join(under, ["head_sha", "path"]).groupBy("head_sha", "path").agg(F.count(F.lit(1)).alias("descendants"))
    return br.join(hits, "head_sha").select("repo", "branch", "path", "descendants")


def generation_check(h: History, anc: Ancestry) -> DataFrame:
    """Chain length and root of each commit recomputed from parent links, against the stored generation."""
    r = anc.roots()
    root_parent = anc.nodes.select(F.col("commit_sha").alias("root_sha"), F.col("parent_sha").alias("root_parent"))
    out = anc.nodes.select("commit_sha", "repo", F.col("generation").alias("stored")).join(r, "commit_sha").join(
        root_parent, "root_sha"
    )
    complete = F.col("root_parent").isNull()
    return out.select(
        "commit_sha", "repo", "stored", "computed", "root_sha", complete.alias("complete"),
        (complete & (F.col("computed") == F.col("stored"))).alias("matches"),
    )


def history_integrity(h: History) -> DataFrame:
    """One row per broken reference or invariant in the history tables."""
    s = F.lit(None).cast("string")
    refs, commits, fc, blobs = h.refs, h.commits, h.file_changes, h.blobs
    out = [
        refs.join(h.repos.select("repo"), "repo", "left_anti").select(F.lit("REF_NO_REPO").alias("kind"), "repo", F.col("ref").alias("item"), s.alias("related")),
        refs.join(commits.select(F.col("commit_sha").alias("head_sha")), "head_sha", "left_anti").select(
            F.lit("REF_NO_COMMIT").alias("kind"), "repo", F.col("ref").alias("item"), F.col("head_sha").alias("related")
        ),
    ]
    parents = commits.select(
        F.col("commit_sha").alias("parent_sha"), F.col("generation").alias("p_gen"), F.col("repo").alias("p_repo"), F.lit(True).alias("p_found")
    )
    c = commits.select("commit_sha", "repo", "parent_sha", "generation").join(parents, "parent_sha", "left")
    out.append(
        c.where(F.col("parent_sha").isNotNull() & F.col("p_found").isNull()).select(
            F.lit("PARENT_MISSING").alias("kind"), "repo", F.col("commit_sha").alias("item"), F.col("parent_sha").alias("related")
        )
    )
    bad_gen = (F.col("parent_sha").isNull() & (F.col("generation") != 1)) | (
        F.col("p_found").isNotNull() & (F.col("generation") != F.col("p_gen") + 1)
    )
    out.append(c.where(bad_gen).select(F.lit("BAD_GENERATION").alias("kind"), "repo", F.col("commit_sha").alias("item"), s.alias("related")))
    out.append(
        c.where(F.col("p_found").isNotNull() & (F.col("p_repo") != F.col("repo"))).select(
            F.lit("PARENT_OTHER_REPO").alias("kind"), "repo", F.col("commit_sha").alias("item"), F.col("parent_sha").alias("related")
        )
    )
    f = fc.join(commits.select("commit_sha", F.col("repo").alias("c_repo")), "commit_sha", "left")
    out.append(f.where(F.col("c_repo").isNull()).select(F.lit("CHANGE_NO_COMMIT").alias("kind"), "repo", F.col("commit_sha").alias("item"), F.col("path").alias("related")))
    out.append(
        f.where(F.col("c_repo").isNotNull() & (F.col("c_repo") != F.col("repo"))).select(
            F.lit("CHANGE_OTHER_REPO").alias("kind"), "repo", F.col("commit_sha").alias("item"), F.col("path").alias("related")
        )
    )
    out.append(
        fc.where(F.col("blob_sha").isNotNull())
        .join(blobs.select("blob_sha"), "blob_sha", "left_anti")
        .select(F.lit("BLOB_MISSING").alias("kind"), "repo", F.col("commit_sha").alias("item"), F.col("path").alias("related"))
    )
    out.append(
        blobs.where((F.col("blob_sha") != blob_sha("content")) | (F.col("size") != F.octet_length("content"))).select(
            F.lit("BAD_BLOB").alias("kind"), s.alias("repo"), F.col("blob_sha").alias("item"), s.alias("related")
        )
    )
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


# Table whose rows a violation blames: its kinds, and the columns in which the violation holds the key.
BLAMED = {
    "refs": (["REF_NO_REPO", "REF_NO_COMMIT"], {"repo": "repo", "ref": "item"}),
    "commits": (["PARENT_MISSING", "BAD_GENERATION", "PARENT_OTHER_REPO"], {"commit_sha": "item"}),
    "file_changes": (["CHANGE_NO_COMMIT", "CHANGE_OTHER_REPO", "BLOB_MISSING"], {"commit_sha": "item", "path": "related"}),
    "blobs": (["BAD_BLOB"], {"blob_sha": "item"}),
}


def split_by_violations(h: History, violations: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` that no violation blames, and those that one does."""
    kinds, key = BLAMED[table]
    blamed = violations.where(F.col("kind").isin(*kinds)).select(*(F.col(c).alias(k) for k, c in key.items())).distinct()
    rows = getattr(h, table)
    clean, broken = (rows.join(blamed, list(key), kind).select(*rows.columns) for kind in ("left_anti", "left_semi"))
    return clean, broken


def orphan_blobs(h: History, anc: Ancestry) -> DataFrame:
    """Stored blobs that no ref or pull request head or base can reach."""
    roots = (
        h.refs.select("head_sha")
        .unionByName(h.pull_requests.select("head_sha"))
        .unionByName(h.pull_requests.select(F.col("base_sha").alias("head_sha")))
    )
    reachable_commits = anc.reach(roots).select("commit_sha").distinct()
    reachable = (
        h.file_changes.where(F.col("blob_sha").isNotNull())
        .join(reachable_commits, "commit_sha", "left_semi")
        .select("blob_sha")
        .distinct()
    )
    named = h.file_changes.where(F.col("blob_sha").isNotNull()).select("blob_sha").distinct().withColumn("named", F.lit(True))
    return (
        h.blobs.select("blob_sha", "size")
        .join(reachable, "blob_sha", "left_anti")
        .join(named, "blob_sha", "left")
        .select("blob_sha", "size", F.col("named").isNull().alias("unreferenced"))
    )


def repo_inventory(h: History) -> DataFrame:
    """Branches, tags, commits, authors, open pull requests and last activity of every repository."""
    refs = h.refs.groupBy("repo").agg(
        F.count_if(F.col("ref").startswith(HEADS)).alias("branches"),
        F.count_if(F.col("ref").startswith(TAGS)).alias("tags"),
    )
    commits = h.commits.groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"),
        F.countDistinct(F.lower("author.email")).alias("authors"),
        F.max("committer.date").alias("last_commit_at"),
    )
    prs = h.pull_requests.where(F.col("state") == "open").groupBy("repo").agg(F.count(F.lit(1)).alias("open_prs"))
    default_ref = h.refs.select("repo", F.col("ref").alias("dref"), F.lit(True).alias("default_exists"))
    zero = F.lit(0).cast("long")
    return (
        h.repos.select("repo", F.concat(F.lit(HEADS), "default_branch").alias("dref"))
        .join(refs, "repo", "left")
        .join(commits, "repo", "left")
        .join(prs, "repo", "left")
        .join(default_ref, ["repo", "dref"], "left")
        .select(
            "repo",
            F.coalesce("branches", zero).alias("branches"),
            F.coalesce("tags", zero).alias("tags"),
            F.coalesce("commits", zero).alias("commits"),
            F.coalesce("authors", zero).alias("authors"),
            F.coalesce("open_prs", zero).alias("open_prs"),
            "last_commit_at",
            F.coalesce("default_exists", F.lit(False)).alias("default_exists"),
        )
    )


def dedupe_counts(raw: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """rows_in and rows_out (distinct keys) for each named raw table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_distinct(*[F.col(k) for k in keys[name]]).alias("rows_out"))
        .select(F.lit(name).alias("table_name"), "rows_in", "rows_out")
        for name, df in raw.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def approx_distinct_paths(file_changes: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct paths per repository (relative error about 1%)."""
    return file_changes.groupBy("repo").agg(F.approx_count_distinct("path", rsd=0.01).cast("double").alias("paths"))


def approx_blob_size_quantiles(h: History) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct blob sizes per repository."""
    sizes = (
        h.file_changes.where(F.col("blob_sha").isNotNull())
        .select("repo", "blob_sha")
        .distinct()
        .join(h.blobs.select("blob_sha", "size"), "blob_sha")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 100_000)
    return sizes.groupBy("repo").agg(F.count(F.lit(1)).alias("blobs"), q.alias("q")).select(
        "repo", "blobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_paths(file_changes: DataFrame, share: float = 0.001) -> DataFrame:
    """(repo, path) pairs changed more than ``share`` of all changes, with their counts.

    Counted exactly with a map-side combined aggregate, so estimates carry no error.
    """
    total = file_changes.count()
    counts = file_changes.groupBy("repo", "path").agg(F.count(F.lit(1)).alias("est_changes"))
    return counts.where(F.col("est_changes") > F.lit(share * total)).select("repo", "path", "est_changes")


def tree_growth_monthly(h: History, anc: Ancestry) -> DataFrame:
    """Commits, live files and bytes of each default branch at the end of every month.

    A month ends at the newest commit (by generation) dated before the next one begins. Each change
    is reduced to what it adds to the tree, and these differences are summed month by month, so no
    tree is built.
    """
    heads = default_heads(h)
    dated = h.commits.select("commit_sha", "generation", F.trunc("committer.date", "month").alias("month"))
    active = (
        anc.reach(heads)
        .join(dated, "commit_sha")
        .groupBy("head_sha", "month")
        .agg(F.count(F.lit(1)).alias("commits"), F.max("generation").alias("newest"))
    )
    every = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    by_month = Window.partitionBy("head_sha").orderBy("month")
    months = (
        active.groupBy("head_sha")
        .agg(every.alias("months"))
        .select("head_sha", F.explode("months").alias("month"))
        .join(active, ["head_sha", "month"], "left")
        .withColumn("newest", F.max("newest").over(by_month))
        .withColumn("before", F.lag("newest", 1, 0).over(by_month))
    )
    live = F.col("blob_sha").isNotNull()
    by_path = Window.partitionBy("head_sha", "path").orderBy("generation")
    added = lambda value: value - F.lag(value, 1, 0).over(by_path)
    steps = (
        visible_changes(h, anc, heads)
        .join(h.blobs.select("blob_sha", "size"), "blob_sha", "left")
        .select(
            "head_sha", "generation", added(live.cast("long")).alias("files"),
            added(F.coalesce("size", F.lit(0)).cast("long")).alias("bytes"),
        )
        .groupBy("head_sha", "generation")
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    )
    grown = (
        steps.join(months.select("head_sha", "month", "before", "newest"), "head_sha")
        .where((F.col("generation") > F.col("before")) & (F.col("generation") <= F.col("newest")))
        .groupBy("head_sha", "month")
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    )
    total = lambda c: F.coalesce(F.sum(c).over(by_month), F.lit(0)).cast("long").alias(c)
    out = months.join(grown, ["head_sha", "month"], "left").select(
        "head_sha", "month", F.coalesce("commits", F.lit(0)).cast("long").alias("commits"), total("files"), total("bytes")
    )
    return heads.join(out, "head_sha").select("repo", "month", "commits", "files", "bytes")

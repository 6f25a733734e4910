"""Jobs: each reads the tables in one folder, runs its operators and returns the result.

Every job takes ``(spark, tables_dir)``. Jobs that publish tables (quarantines, snapshots,
deduplicated copies, detail tables) write them to a new folder under the output folder and
return the rows as written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, catalog_analytics, datasets, history, merging, payloads, publishing, repo_analytics, writes
from ..operators.line_index import indexed_ancestry
from ..session import fresh_dir, output_dir, stored
from ..sources import history_log
from ..sources.tables import KEYS, History, read_raw, read_table


def _persist(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    if partition_by:
        # Rows of one value meet in one task, or a few if they are many; else every task writes a file for every value.
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _responses(spark: SparkSession, d: str) -> DataFrame:
    # Repeated responses are removed after resolution, on the narrow result rows.
    return read_raw(spark, d, "catalog_responses")


def _resolved(spark: SparkSession, d: str) -> DataFrame:
    return catalog.resolve_sources(_responses(spark, d))


def _versions(spark: SparkSession, d: str) -> DataFrame:
    return catalog.versioned_paths(_resolved(spark, d), read_table(spark, d, "ingest_targets"))


def _ok_urls(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("status") == catalog.OK).select(F.col("download_url").alias("url"))


def _kept(spark: SparkSession, d: str, name: str) -> str:
    """The folder in which all runs over the tables in ``d`` keep a derived table."""
    return f"{output_dir(spark)}/{name}/{hashlib.sha256(d.rstrip('/').encode()).hexdigest()[:16]}"


def _history(spark: SparkSession, d: str) -> tuple[History, history.Ancestry]:
    h = History.load(spark, d)
    return h, indexed_ancestry(h, _kept(spark, d, "commit_lines"))


def _history_for_paths(spark: SparkSession, d: str) -> tuple[History, history.Ancestry]:
    """The history with its changes stored once without repeated rows, for jobs that look up paths many times."""
    h, anc = _history(spark, d)
    return h.replace(file_changes=stored(h.file_changes)), anc


def _lookups(spark: SparkSession, d: str, kind: str | None = None) -> DataFrame:
    lk = read_table(spark, d, "file_lookups")
    return lk if kind is None else lk.where(F.col("kind") == kind)


# Catalog side.

def catalog_rejections(spark: SparkSession, d: str) -> DataFrame:
    return catalog.rejections(_responses(spark, d))


def scan_catalog(spark: SparkSession, d: str) -> DataFrame:
    return catalog.scan_catalog(_responses(spark, d))


def select_resources(spark: SparkSession, d: str) -> DataFrame:
    return catalog.select_resources(_responses(spark, d))


def validate_dates(spark: SparkSession, d: str) -> DataFrame:
    checked = catalog.validate_dates(_responses(spark, d))
    _persist(checked.where(~F.col("is_valid")), "date_quality_failures")
    return checked


def resolve_sources(spark: SparkSession, d: str) -> DataFrame:
    resolved = catalog.resolve_sources(_responses(spark, d))
    _persist(resolved.where(F.col("status") != catalog.OK), "unresolved_responses")
    return resolved


def versioned_paths(spark: SparkSession, d: str) -> DataFrame:
    return _versions(spark, d)


def detect_new_files(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return publishing.detect_new_files(h, anc, _versions(spark, d))


def load_payloads(spark: SparkSession, d: str) -> DataFrame:
    return payloads.load_payloads(_ok_urls(_resolved(spark, d)), read_raw(spark, d, "data_payloads"))


def latest_pointers(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    resolved = _resolved(spark, d)
    new = publishing.detect_new_files(h, anc, catalog.versioned_paths(resolved, read_table(spark, d, "ingest_targets")))
    loaded = payloads.load_payloads(new.select(F.col("download_url").alias("url")), read_raw(spark, d, "data_payloads"))
    ok = loaded.where(F.col("status") == payloads.OK).select(F.col("url").alias("download_url"))
    return publishing.latest_pointers(new.join(ok, "download_url", "left_semi"), read_table(spark, d, "ingest_targets"))


def split_errors(spark: SparkSession, d: str) -> DataFrame:
    resolved = _resolved(spark, d)
    loaded = payloads.load_payloads(_ok_urls(resolved), read_raw(spark, d, "data_payloads"))
    rows = resolved.select(
        F.lit("resolve_sources").alias("operation"), F.col("source_url").alias("item"), "fetched_at", "status"
    ).unionByName(
        loaded.select(
            F.lit("load_payloads").alias("operation"), F.col("url").alias("item"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "status",
        )
    )
    _persist(rows.where(F.col("status") == "OK"), "accepted")
    return _persist(rows.where(F.col("status") != "OK"), "quarantine")


def pending_versions(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return publishing.pending_versions(publishing.detect_new_files(h, anc, _versions(spark, d)))


def resource_format_profile(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.resource_format_profile(_responses(spark, d))


def payload_checks(spark: SparkSession, d: str) -> DataFrame:
    checked = payloads.payload_checks(read_raw(spark, d, "data_payloads"))
    _persist(checked.where((F.col("bytes") == 0) | ~F.col("utf8_valid")), "payload_quarantine")
    return checked


def payload_retry_resolution(spark: SparkSession, d: str) -> DataFrame:
    return payloads.payload_retry_resolution(read_table(spark, d, "data_payloads"))


def _version_payloads(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    versions = catalog_analytics.version_first_seen(_resolved(spark, d))
    loaded = payloads.load_payloads(versions.select(F.col("download_url").alias("url")), read_raw(spark, d, "data_payloads"))
    return versions, loaded


def unchanged_republished(spark: SparkSession, d: str) -> DataFrame:
    return payloads.unchanged_republished(*_version_payloads(spark, d))


def approx_payload_similarity(spark: SparkSession, d: str) -> DataFrame:
    return payloads.payload_similarity(*_version_payloads(spark, d))


def pointer_consistency(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return publishing.pointer_consistency(h, anc, read_table(spark, d, "ingest_targets"))


def published_versions_index(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return publishing.published_versions_index(h, anc, read_table(spark, d, "ingest_targets"))


def validate_targets(spark: SparkSession, d: str) -> DataFrame:
    h = History.load(spark, d)
    targets = read_table(spark, d, "ingest_targets")
    checked = publishing.validate_targets(h, targets)
    _persist(targets.join(checked.where("valid"), "target_id", "left_semi"), "valid_targets")
    _persist(targets.join(checked.where(~F.col("valid")), "target_id"), "target_quarantine")
    return checked


def dedupe_responses(spark: SparkSession, d: str) -> DataFrame:
    return _persist(read_table(spark, d, "catalog_responses"), "catalog_responses")


def latest_response_per_source(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.latest_response_per_source(catalog.resolved_with_status(_responses(spark, d)))


def catalog_status_history(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.catalog_status_history(_resolved(spark, d))


def source_failure_streaks(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.source_failure_streaks(_resolved(spark, d))


def version_first_seen(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.version_first_seen(_resolved(spark, d))


def publish_lag(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return publishing.publish_lag(h, anc, _versions(spark, d))


def missed_versions(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    versions = _versions(spark, d)
    loaded = payloads.load_payloads(versions.select(F.col("download_url").alias("url")), read_raw(spark, d, "data_payloads"))
    return publishing.missed_versions(h, anc, versions, loaded)


def catalog_resource_changes(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.catalog_resource_changes(_responses(spark, d))


def unchanged_polls(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.unchanged_polls(_responses(spark, d))


def target_publish_summary(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    targets = read_table(spark, d, "ingest_targets")
    resolved = _resolved(spark, d)
    versions = catalog.versioned_paths(resolved, targets)
    polls = (
        targets.select("target_id", "source_url")
        .join(resolved, "source_url")
        .groupBy("target_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(F.col("status") == catalog.OK).alias("ok_polls"),
            F.max_by("status", "fetched_at").alias("last_status"),
        )
    )
    with_head = publishing.target_heads(h, versions.select("target_id", "repo", "branch", "path").distinct())
    live = publishing.live_paths(h, anc, with_head).withColumn("live", F.lit(True))
    per_path = with_head.join(live, ["head_sha", "path"], "left")
    vcount = per_path.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("live").isNotNull()).alias("published")
    )
    pending = (
        per_path.where(F.col("live").isNull()).groupBy("target_id").agg(F.count(F.lit(1)).alias("pending"))
    )
    state = publishing.pointer_consistency(h, anc, targets).select("target_id", F.col("state").alias("pointer_state"))
    zero = F.lit(0).cast("long")
    return (
        targets.select("target_id")
        .join(polls, "target_id", "left")
        .join(vcount, "target_id", "left")
        .join(pending, "target_id", "left")
        .join(state, "target_id", "left")
        .select(
            "target_id",
            F.coalesce("polls", zero).alias("polls"),
            F.coalesce("ok_polls", zero).alias("ok_polls"),
            F.coalesce("versions", zero).alias("versions"),
            F.coalesce("published", zero).alias("published"),
            F.coalesce("pending", zero).alias("pending"),
            "last_status",
            "pointer_state",
        )
    )


def latest_dataset_contents(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    targets = read_table(spark, d, "ingest_targets")
    state = publishing.pointer_consistency(h, anc, targets)
    out = publishing.latest_dataset_contents(h, anc, targets, state)
    return _persist(out, "latest_dataset_contents", partition_by="target_id")


# History side.

def resolve_refs(spark: SparkSession, d: str) -> DataFrame:
    h = History.load(spark, d)
    return history.resolve_refs(h, _lookups(spark, d)).select("lookup_id", "repo", "ref", "status", "resolved_ref", "commit_sha")


def snapshot(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return _persist(history.snapshot(h, anc), "snapshot", partition_by="repo")


def list_branches(spark: SparkSession, d: str) -> DataFrame:
    return history.list_branches(History.load(spark, d), _lookups(spark, d, "list_branches"))


def list_dir(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return history.list_dir(h, _lookups(spark, d, "list_dir"), anc)


def read_files(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return history.read_files(h, _lookups(spark, d, "read_file"), anc)


def last_commit(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return history.last_commit(h, _lookups(spark, d, "last_commit"), anc)


def answer_file_lookups(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history_for_paths(spark, d)
    lk = history.with_head(h, _lookups(spark, d))
    kinds = {
        "read_file": lambda x: history.read_files(h, x, anc),
        "list_dir": lambda x: history.list_dir(h, x, anc),
        "last_commit": lambda x: history.last_commit(h, x, anc),
        "resolve_ref": lambda x: history.resolve_refs(h, x),
        "list_branches": lambda x: history.list_branches(h, x),
    }
    summaries = []
    for kind, fn in kinds.items():
        detail = _persist(fn(lk.where(F.col("kind") == kind)), f"lookups_{kind}")
        if kind in ("list_dir", "list_branches"):
            # From the lookups, since a repository without branches gives no detail row.
            asked = lk.where(F.col("kind") == kind).select("lookup_id")
            s = asked.join(detail.select("lookup_id", F.col("status").alias("found")), "lookup_id", "left")
            s = s.groupBy("lookup_id").agg(
                F.when(F.count_if(F.col("found") != "OK") > 0, F.lit("NOT_FOUND")).otherwise(F.lit("OK")).alias("status"),
                F.count_if(F.col("found") == "OK").alias("result_count"),
            )
        elif kind == "read_file":
            s = detail.select("lookup_id", "status", F.when(F.col("exists"), 1).otherwise(0).cast("long").alias("result_count"))
        else:
            s = detail.select("lookup_id", "status", F.when(F.col("status") == "OK", 1).otherwise(0).cast("long").alias("result_count"))
        summaries.append(s.withColumn("kind", F.lit(kind)))
    invalid = lk.where(~F.col("kind").isin(*kinds)).select(
        "lookup_id", F.lit("INVALID_REQUEST").alias("status"), F.lit(0).cast("long").alias("result_count"), "kind"
    )
    out = invalid
    for s in summaries:
        out = out.unionByName(s)
    return _persist(out.select("lookup_id", "kind", "status", "result_count"), "lookup_summary")


def branch_size_summary(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.branch_size_summary(*_history(spark, d))


def file_history(spark: SparkSession, d: str) -> DataFrame:
    return history.file_history(*_history(spark, d))


def tags_report(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.tags_report(*_history(spark, d))


def tree_growth_monthly(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.tree_growth_monthly(*_history(spark, d))


def directory_sizes(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.directory_sizes(*_history(spark, d))


def largest_files_topk(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.largest_files_topk(*_history(spark, d))


def diff_refs(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.diff_refs(*_history(spark, d))


def pull_request_status(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.pull_request_status(*_history(spark, d))


def stale_branches(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.stale_branches(History.load(spark, d))


def repo_activity_daily(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.repo_activity_daily(History.load(spark, d))


def top_authors(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.top_authors(History.load(spark, d))


def content_dedup_savings(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.content_dedup_savings(History.load(spark, d))


def path_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.path_conflicts(*_history(spark, d))


def ref_reachability(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return _persist(history.ref_reachability(h, anc), "ref_reachability", partition_by="repo")


def branch_divergence(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.branch_divergence(*_history(spark, d))


def merge_base(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.merge_base(*_history(spark, d))


def generation_check(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.generation_check(*_history(spark, d))


def history_integrity(spark: SparkSession, d: str) -> DataFrame:
    h = History.load(spark, d)
    violations = _persist(repo_analytics.history_integrity(h), "history_violations")
    for table in repo_analytics.BLAMED:
        clean, broken = repo_analytics.split_by_violations(h, violations, table)
        _persist(broken, f"{table}_quarantine")
        _persist(clean, f"{table}_clean")
    return violations


def dedupe_history(spark: SparkSession, d: str) -> DataFrame:
    names = ("commits", "file_changes", "blobs")
    for n in names:
        _persist(read_table(spark, d, n), n)
    return repo_analytics.dedupe_counts({n: read_raw(spark, d, n) for n in names}, KEYS)


def orphan_blobs(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.orphan_blobs(*_history(spark, d))


def repo_inventory(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.repo_inventory(History.load(spark, d))


def approx_distinct_paths(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.approx_distinct_paths(read_raw(spark, d, "file_changes"))


def approx_blob_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.approx_blob_size_quantiles(History.load(spark, d))


def heavy_paths_approx(spark: SparkSession, d: str) -> DataFrame:
    return repo_analytics.heavy_paths(read_table(spark, d, "file_changes"))


# Writes: each returns one outcome per request and stores what it adds to the history, refs last.

def _write_requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "write_requests")


def _publish(new_h: History, result: DataFrame, name: str) -> DataFrame:
    """Write the results, then what the history gained as a batch of rows; return the results."""
    base = fresh_dir(result.sparkSession, name)
    result.write.mode("overwrite").parquet(f"{base}/results")
    history_log.append(new_h, f"{base}/history")
    return result.sparkSession.read.parquet(f"{base}/results").select(*result.columns)


def stage_blobs(spark: SparkSession, d: str) -> DataFrame:
    h = History.load(spark, d)
    entries = writes.file_entries(_write_requests(spark, d).where(F.col("action").isin(*writes.FILE_ACTIONS)))
    new = stored(writes.stage_blobs(h, entries.where(F.col("op") == "upsert").select("content")))
    return _publish(h.add(blobs=new), new.select("blob_sha", "size"), "stage_blobs")


def apply_changes(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history(spark, d)
    return writes.apply_changes(h, anc, _write_requests(spark, d))


def _file_job(spark: SparkSession, d: str, action: str, columns: list[str]) -> DataFrame:
    h, anc = _history_for_paths(spark, d)
    new_h, result = writes.write_files(h, anc, _write_requests(spark, d), action)
    return _publish(new_h, result.select(*columns), action)


def commit_changes(spark: SparkSession, d: str) -> DataFrame:
    return _file_job(spark, d, "commit_files", ["request_id", "status", "changed", "commit_sha"])


def create_files(spark: SparkSession, d: str) -> DataFrame:
    return _file_job(spark, d, "create_file", ["request_id", "status", "blob_sha", "commit_sha"])


def update_files(spark: SparkSession, d: str) -> DataFrame:
    return _file_job(spark, d, "update_file", ["request_id", "status", "blob_sha", "commit_sha"])


def delete_files(spark: SparkSession, d: str) -> DataFrame:
    return _file_job(spark, d, "delete_file", ["request_id", "status", "commit_sha"])


def create_branches(spark: SparkSession, d: str) -> DataFrame:
    new_h, result = writes.create_branches(History.load(spark, d), _write_requests(spark, d))
    return _publish(new_h, result, "create_branch")


def delete_branches(spark: SparkSession, d: str) -> DataFrame:
    new_h, result = writes.delete_branches(History.load(spark, d), _write_requests(spark, d))
    return _publish(new_h, result, "delete_branch")


def open_pull_requests(spark: SparkSession, d: str) -> DataFrame:
    new_h, result = writes.open_pull_requests(History.load(spark, d), _write_requests(spark, d))
    return _publish(new_h, result, "open_pull_request")


def apply_write_requests(spark: SparkSession, d: str) -> DataFrame:
    h, anc = _history_for_paths(spark, d)
    requests = _write_requests(spark, d)
    new_h, result = writes.apply_write_requests(h, anc, requests)
    out = _publish(new_h, result, "write_batch")
    _persist(requests.join(out.where(F.col("status") != "OK").select("request_id", "status"), "request_id"), "rejected_requests")
    return out


def merge_pull_requests(spark: SparkSession, d: str) -> DataFrame:
    """Merge open pull requests; the paths that keep others from merging are listed in ``merge_conflicts``."""
    new_h, result, conflicts = merging.merge_pull_requests(*_history(spark, d))
    _persist(conflicts, "merge_conflicts")
    return _publish(new_h, result, "merge_pull_requests")


def request_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return writes.request_conflicts(_write_requests(spark, d))


def validate_write_requests(spark: SparkSession, d: str) -> DataFrame:
    requests = _write_requests(spark, d)
    checked = writes.validate_write_requests(requests)
    _persist(requests.join(checked.where("valid"), "request_id", "left_semi"), "valid_requests")
    _persist(requests.join(checked.where(~F.col("valid")).select("request_id", "problem"), "request_id"), "request_quarantine")
    return checked


# Published datasets as data.

def _parsed_files(spark: SparkSession, d: str) -> DataFrame:
    """All data files read once and stored: records, files, and the quarantine of unreadable ones, in parts by kind."""
    h, anc = _history(spark, d)
    files = datasets.live_data_files(h, anc, read_table(spark, d, "ingest_targets"))
    return _persist(datasets.parse_data_files(h, files), "dataset_records", partition_by="kind")


def dataset_records(spark: SparkSession, d: str) -> DataFrame:
    """The records of every published data file."""
    return _parsed_files(spark, d).where(F.col("kind") == datasets.RECORD).select(
        "target_id", "path", "version", "row_no", "columns", "fields"
    )


def dataset_change_feed(spark: SparkSession, d: str) -> DataFrame:
    """The records that each published version of a dataset added and removed."""
    return datasets.change_feed(_parsed_files(spark, d))


def dataset_profile(spark: SparkSession, d: str) -> DataFrame:
    """Type, range, missing and distinct values of every column of every published data file."""
    return datasets.profile_columns(_parsed_files(spark, d))


def dataset_schema_changes(spark: SparkSession, d: str) -> DataFrame:
    """How the columns of each published version differ from those of the version before."""
    return datasets.schema_changes(_parsed_files(spark, d))


# Publishing.

def _ingest_inputs(spark: SparkSession, d: str):
    h, anc = _history(spark, d)
    return h, anc, _responses(spark, d), read_raw(spark, d, "data_payloads"), read_table(spark, d, "ingest_targets")


def ingest(spark: SparkSession, d: str) -> DataFrame:
    from .ingest import ingest as run

    h, anc, responses, payload_rows, targets = _ingest_inputs(spark, d)
    new_h, result = run(h, anc, responses, payload_rows, targets)
    _persist(result.where(~F.col("status").isin("PUBLISHED", "UP_TO_DATE")), "ingest_quarantine")
    return _publish(new_h, result, "ingest")


def publish_datasets(spark: SparkSession, d: str) -> DataFrame:
    from .ingest import publish_datasets as run

    new_h, result = run(*_ingest_inputs(spark, d))
    return _publish(new_h, result, "publish_datasets")


def propose_datasets(spark: SparkSession, d: str) -> DataFrame:
    from .ingest import propose_datasets as run

    new_h, result = run(*_ingest_inputs(spark, d))
    return _publish(new_h, result, "propose_datasets")


def refresh_published_files(spark: SparkSession, d: str) -> DataFrame:
    from .ingest import refresh_published_files as run

    new_h, result = run(*_ingest_inputs(spark, d))
    return _publish(new_h, result, "refresh_published_files")


def materialize_current_files(spark: SparkSession, d: str) -> DataFrame:
    """Merge the live files of every branch into the table that earlier runs over ``d`` stored."""
    from ..streaming.jobs import materialize_current_files as merge

    h, anc = _history(spark, d)
    return merge(h, anc, _kept(spark, d, "current_files"))


def poll_schedule_forecast(spark: SparkSession, d: str) -> DataFrame:
    return catalog_analytics.poll_schedule_forecast(_resolved(spark, d))

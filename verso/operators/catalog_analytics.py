"""Catalog monitoring: latest status per catalog, failure streaks, versions seen, poll changes.

Per-catalog sequences (previous poll, runs of failures) use windows partitioned by source_url on
narrow rows: bodies are reduced to a SHA-256 digest and resolutions to a few short columns before
any window, so even a catalog holding a large share of all polls moves little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_success, seconds_between
from .catalog import OK, RESPONSE_KEY, SOURCE_ERROR, parse_documents, resource_rows

# Unicode White_Space characters trimmed from a declared format.
_TRIM = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def latest_response_per_source(resolved: DataFrame) -> DataFrame:
    """Each catalog URL's most recent response with its resolution, poll and failure counts."""
    last = F.max_by(F.struct("fetched_at", "http_status", "status", "download_url", "published_date"), "fetched_at")
    return resolved.groupBy("source_url").agg(
        last.alias("l"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == SOURCE_ERROR).alias("failed"),
    ).select(
        "source_url", "l.fetched_at", "l.http_status", "l.status", "l.download_url", "l.published_date", "responses",
        "failed",
    )


def catalog_status_history(resolved: DataFrame) -> DataFrame:
    """Resolution outcomes per catalog host and calendar month."""
    host = F.lower(F.regexp_extract("source_url", r"://([^/?]*)", 1))
    return (
        resolved.select(
            F.when(F.col("source_url").contains("://"), host).alias("host"),
            F.trunc(F.col("fetched_at").cast("date"), "month").alias("month"),
            "status",
            "source_url",
        )
        .groupBy("host", "month", "status")
        .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("source_url").alias("sources"))
    )


def source_failure_streaks(resolved: DataFrame, min_len: int = 2) -> DataFrame:
    """Maximal runs of consecutive non-OK polls per catalog URL of at least ``min_len`` polls."""
    w = Window.partitionBy("source_url").orderBy("fetched_at")
    failed = F.col("status") != OK
    polls = resolved.select("source_url", "fetched_at", "status").withColumn(
        "run", F.sum(F.when(failed, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    last = resolved.groupBy("source_url").agg(F.max("fetched_at").alias("last_poll"))
    streaks = (
        polls.where(failed)
        .groupBy("source_url", "run")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count(F.lit(1)).alias("polls"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("polls") >= min_len)
    )
    return streaks.join(last, "source_url").select(
        "source_url", "started_at", "ended_at", "polls", "statuses", (F.col("ended_at") == F.col("last_poll")).alias("open")
    )


def version_first_seen(resolved: DataFrame) -> DataFrame:
    """First and last sighting and poll count of each distinct OK version of every catalog."""
    return (
        resolved.where(F.col("status") == OK)
        .groupBy("source_url", "download_url", "published_date")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("polls"))
    )


def unchanged_polls(responses: DataFrame) -> DataFrame:
    """Whether each successful poll repeats the previous successful poll's body exactly.

    Bodies are compared by SHA-256 digest and byte length, so no body enters the window.
    """
    ok = responses.where(is_success("http_status") & F.col("body").isNotNull()).select(
        *RESPONSE_KEY, F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("n")
    ).dropDuplicates(RESPONSE_KEY)
    w = Window.partitionBy("source_url").orderBy("fetched_at")
    prev = ok.select(
        *RESPONSE_KEY,
        "digest",
        "n",
        F.lag("digest").over(w).alias("p_digest"),
        F.lag("n").over(w).alias("p_n"),
        F.lag("fetched_at").over(w).alias("previous_fetched_at"),
    )
    same = F.coalesce((F.col("digest") == F.col("p_digest")) & (F.col("n") == F.col("p_n")), F.lit(False))
    return prev.select(*RESPONSE_KEY, same.alias("unchanged"), "previous_fetched_at")


def catalog_resource_changes(responses: DataFrame) -> DataFrame:
    """Resources added, removed or redated between consecutive usable polls of each catalog."""
    res = resource_rows(responses).where(F.col("url").isNotNull())
    first = res.groupBy(*RESPONSE_KEY, "url").agg(F.min_by("data_last_updated", "pos").alias("d"))
    all_usable = parse_documents(responses).where("usable").select(*RESPONSE_KEY).distinct()
    w = Window.partitionBy("source_url").orderBy("fetched_at")
    pairs = all_usable.withColumn("previous_fetched_at", F.lag("fetched_at").over(w)).where(
        F.col("previous_fetched_at").isNotNull()
    )
    cur = pairs.join(first, RESPONSE_KEY).select(*RESPONSE_KEY, "previous_fetched_at", "url", F.col("d").alias("new_date"))
    old = pairs.join(
        first.withColumnRenamed("fetched_at", "previous_fetched_at"), ["source_url", "previous_fetched_at"]
    ).select(*RESPONSE_KEY, "previous_fetched_at", "url", F.col("d").alias("old_date"), F.lit(True).alias("in_old"))
    cur = cur.withColumn("in_new", F.lit(True))
    both = cur.join(old, [*RESPONSE_KEY, "previous_fetched_at", "url"], "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_date").eqNullSafe(F.col("new_date")), F.lit("redated"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *RESPONSE_KEY, "url", "change", "previous_fetched_at", "old_date", "new_date"
    )


def resource_format_profile(responses: DataFrame) -> DataFrame:
    """Resources per (declared format, URL suffix), with responses holding them and exact CSV hits."""
    res = resource_rows(responses)
    bare = F.regexp_extract("url", r"^[^?#]*", 0)
    seg = F.substring_index(bare, "/", -1)
    suffix = F.when(F.col("url").isNotNull() & (F.instr(seg, ".") > 0), F.lower(F.substring_index(seg, ".", -1)))
    fmt = F.lower(F.regexp_replace("format", _TRIM, ""))
    return (
        res.select(
            F.when(fmt != "", fmt).alias("fmt"),
            suffix.alias("suffix"),
            F.concat_ws("\u0000", "source_url", F.col("fetched_at").cast("string")).alias("response"),
            F.coalesce(F.col("url").endswith(".csv"), F.lit(False)).alias("csv"),
        )
        .groupBy("fmt", "suffix")
        .agg(
            F.count(F.lit(1)).alias("resources"),
            F.countDistinct("response").alias("responses"),
            F.count_if("csv").alias("csv_exact"),
        )
    )


def poll_schedule_forecast(resolved: DataFrame) -> DataFrame:
    """Forecast each catalog's next version from the median gap between its past versions.

    A version is first seen at its earliest OK response. With two or more versions the next is
    expected one median gap after the latest; ``next_poll_at`` is that time, or the last poll when
    the forecast has already passed, so overdue catalogs are polled at once. Catalogs with fewer
    than two versions get no forecast.
    """
    versions = version_first_seen(resolved)
    w = Window.partitionBy("source_url").orderBy("first_seen", "published_date", "download_url")
    gaps = versions.withColumn(
        "gap",
        seconds_between(F.lag("first_seen").over(w), "first_seen"),
    )
    per = gaps.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("first_seen").alias("last_version_at"),
        F.percentile_approx("gap", 0.5, 10_000).cast("long").alias("median_gap_seconds"),
    )
    polls = resolved.groupBy("source_url").agg(F.max("fetched_at").alias("last_polled_at"), F.count(F.lit(1)).alias("polls"))
    expected = F.when(
        F.col("median_gap_seconds").isNotNull(),
        F.col("last_version_at") + F.make_dt_interval(secs=F.col("median_gap_seconds").cast("decimal(18,6)")),
    )
    return polls.join(per, "source_url", "left").select(
        "source_url",
        "polls",
        F.coalesce("versions", F.lit(0).cast("long")).alias("versions"),
        "last_version_at",
        "median_gap_seconds",
        expected.alias("expected_next_at"),
        F.when(expected.isNotNull(), F.greatest(expected, F.col("last_polled_at"))).alias("next_poll_at"),
        "last_polled_at",
    )

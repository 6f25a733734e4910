"""Removing boilerplate lines that many sites share.

The measure is spread: on how many distinct sites a line occurs. Every line's sites go into a
HyperLogLog sketch, and sketches merge as Spark aggregates them, so a line of a third of all
documents costs no more than a rare one. Lines whose estimate reaches the threshold or comes near
it are counted exactly.

Copies of one document on many sites must not make its own sentences look like boilerplate. So for
each line, documents with the same longest other line count as one, on the site of the first, and so
do all documents with no other line. Where the line is itself the longest, copies may differ in the
rest: it is then compared by how it begins, and if most of these documents agree, the line is their
own text. Boilerplate itself does not tell documents apart: what one search finds is left out of the
next, until a search finds nothing new.

Before these searches, lines that recur within sites are set aside: a notice stands on many different
pages of each site, and a copied article does not. That needs no guess about how copies differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.session import cut

LOG2_REGISTERS = 10
ERROR = 1.04 / 2 ** (LOG2_REGISTERS / 2)
SALTS = 32
START = 40  # characters by which edited copies of a line are recognised


def _pages(docs: DataFrame) -> DataFrame:
    """Each document's site, and length and hashes of all its lines without blanks at their ends: whole, start and end."""
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.trim(x))
    return docs.where("text IS NOT NULL").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("site"),
        F.transform(lines, lambda x: F.struct(
            F.length(x).alias("n"), F.xxhash64(x).alias("line"), F.xxhash64(F.substring(x, 1, START)).alias("start"),
            F.xxhash64(F.right(x, F.lit(START))).alias("end"),
        )).alias("lines"),
    )


def _match(rows: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Join rows to a table of distinct lines; one may stand in a third of all documents, so it is dealt over SALTS tasks."""
    salted = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return rows.join(salted, ["line", "salt"], how).drop("salt")


def _shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Occurrences of the lines on about ``min_sites`` sites or more, with the longest own line of the document.

    A line that stands ``min_sites`` times or more, such as the header of a single site, is nobody's own.
    """
    pages = _pages(docs)
    lines = pages.select("doc_id", "site", F.posexplode("lines").alias("at", "line")).where("line.n > 0")
    lines = lines.withColumn("line", F.col("line.line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG2_REGISTERS)).alias("sites"), F.count("*").alias("n"))
    wide = F.hll_sketch_estimate("sites") >= min_sites - max(4 * ERROR * min_sites, 1)
    common = spread.select("line", "n", wide.alias("wide")).where(F.col("wide") | (F.col("n") >= min_sites)).drop("n")
    shared = _match(lines.select("doc_id", "at", "line"), common, "inner")
    shared = shared.groupBy("doc_id").agg(F.collect_set("at").alias("common"), F.collect_set(F.when(F.col("wide"), F.col("at"))).alias("shared"))
    own = F.array_max(F.filter("lines", lambda x, i: (x["n"] > 0) & ~F.array_contains("common", i)))
    found = pages.join(shared, "doc_id").select("doc_id", "site", "lines", "shared", own.alias("own"))
    found = found.select("doc_id", "site", "own", "lines", F.explode("shared").alias("at"))
    return found.select("doc_id", "site", "own", "at", F.col("lines")[F.col("at")].alias("x")).select(
        "doc_id", "site", "own", "at", "x.n", "x.line", "x.start", "x.end"
    )


def _without_edited_copies(shared: DataFrame) -> DataFrame:
    """Forget a page's own line where it begins or ends like a shared line: the page is an edited copy, not a different page."""
    columns = shared.columns
    for edge in ("start", "end"):
        known = shared.select(F.col(edge).alias("line")).distinct().withColumn("known", F.lit(True))
        rows = shared.withColumnRenamed("line", "whole").withColumn("line", F.col("own")[edge])
        rows = _match(rows, known, "left").withColumn("own", F.when(F.col("known").isNull(), F.col("own")))
        shared = rows.drop("line", "known").withColumnRenamed("whole", "line")
    return shared.select(*columns)


def _recurring(shared: DataFrame, min_sites: int) -> DataFrame:
    """Lines that ``min_sites`` sites or more repeat on pages with different text of their own."""
    pages = shared.where("own IS NOT NULL").groupBy("line", "own").agg(F.min_by("site", "doc_id").alias("site"))
    sites = pages.groupBy("line", "site").count().where("count > 1")
    return sites.groupBy("line").count().where(F.col("count") >= min_sites).select("line")


def _boilerplate(shared: DataFrame, min_sites: int) -> DataFrame:
    """Lines that stand on ``min_sites`` sites or more, when copies of a document count once."""
    pages = shared.groupBy("doc_id").agg(
        F.first("site").alias("site"), F.first("own").alias("own"), F.collect_set(F.struct("n", "line", "start", "end")).alias("lines")
    )
    # The two longest lines are enough to know the longest other line of each.
    pages = pages.withColumn("all", F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.array_append("lines", F.col("own"))))
    pages = pages.withColumn("longest", F.array_max("all"))
    pages = pages.withColumn("second", F.array_max(F.array_remove("all", F.col("longest"))))
    rows = pages.select("doc_id", "site", "longest", "second", F.explode("lines").alias("x"))
    top = F.col("x") == F.col("longest")
    body = F.when(top, F.coalesce("second.start", F.lit(0))).otherwise(F.col("longest.line"))
    rows = rows.select("doc_id", "site", "x.line", top.alias("top"), body.alias("body"))
    first = rows.groupBy("line", "top", "body").agg(F.min_by("site", "doc_id").alias("site"), F.count("*").alias("n"))
    found = first.groupBy("line").agg(
        F.count_distinct(F.when(~F.col("top"), F.col("site"))).alias("below"), F.count_distinct("site").alias("n_sites"),
        F.sum(F.when(F.col("top"), F.col("n"))).alias("n_top"), F.max(F.when(F.col("top"), F.col("n"))).alias("alike"),
    )
    varied = (F.col("n_sites") >= min_sites) & (2 * F.col("alike") <= F.col("n_top"))
    return found.where((F.col("below") >= min_sites) | varied).select("line")


def drop_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Take boilerplate lines out of every document.

    Takes ``doc_id`` (unique, not null), ``text`` and ``source``, the site. Lines are compared
    without blanks at their ends; blank lines stay. A null source is a site of its own. A null text
    stays null, and a document may be left with an empty text. Returns ``doc_id, n_lines, n_removed,
    text`` for every document.
    """
    shared = cut(_without_edited_copies(cut(_shared_lines(docs, min_sites))))
    found = cut(_recurring(shared, min_sites))
    while not (new := cut(_boilerplate(_match(shared, found, "left_anti"), min_sites))).isEmpty():
        found = found.unionAll(new)
    removed = _match(shared, found, "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("removed"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("removed", i))
    return docs.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )

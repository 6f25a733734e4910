"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verso.session import cut


def _edges(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two edges out of each row; unlike a union, this leaves the number of partitions as it is."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (first, second))))


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of its neighbours and itself."""
    both = links.select(_edges(("a", "b"), ("b", "a")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(least, "a").select(_edges(("a", "low"), ("b", "low"))).where("a > b").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other, and that one on none."""
    ends = links.selectExpr("inline(array(struct(a AS node, 1 AS up), struct(b AS node, 0 AS up)))")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``: bigint) with the least id it can reach.

    Every round hangs neighbours on their least common neighbour, until the graph is a set of
    stars; the number of rounds grows with the logarithm of the longest path. Returns ``id,
    component``, without nodes that have no edge.
    """
    links = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        links = cut(_smaller_to_least(_larger_to_least(links)))
    return links.select(_edges(("a", "b"), ("b", "b"))).distinct().toDF("id", "component")

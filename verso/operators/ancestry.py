"""The shape of the commit history: which commits lie behind a given head.

Every commit has at most one parent. One child of each commit continues its *line*; any other
child starts a line of its own. A line is named by its first commit, and its generations are
consecutive, so the history of a head is a few segments ``(line, since, upto)``: its own line up
to the head, the line that one forked from up to the fork, and so on. Reads join segments to
changes and never hold one row per head and ancestor, except where that list is the answer.

Both the lines and the forks between them are followed by pointer doubling: the number of rounds
grows with the logarithm of the longest line, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import History

HOPS = 3


def _place(nodes: DataFrame) -> DataFrame:
    """The line of each commit, and how many steps it stands from that line's first commit."""
    present = nodes.select(F.col("commit_sha").alias("parent_sha"))
    heirs = (
        nodes.groupBy("parent_sha")
        .agg(F.min("commit_sha").alias("commit_sha"))
        .join(present, "parent_sha", "left_semi")
        .select("commit_sha", F.col("parent_sha").alias("up"))
    )
    at = stored(
        nodes.join(heirs, "commit_sha", "left").select(
            "commit_sha", "parent_sha", "generation", F.coalesce("up", "commit_sha").alias("line"),
            F.col("up").isNotNull().cast("long").alias("steps"),
        )
    )
    reach = 1
    # A commit that has gone fewer steps than a round allows stands at the start of its line.
    while not at.where(F.col("steps") == reach).isEmpty():
        hop = at.select(F.col("commit_sha").alias("line"), F.col("line").alias("next"), F.col("steps").alias("more"))
        for _ in range(HOPS):
            at = at.join(hop, "line").select(
                "commit_sha", "parent_sha", "generation", F.col("next").alias("line"),
                (F.col("steps") + F.col("more")).alias("steps"),
            )
        at = stored(at)
        reach *= HOPS + 1
    return at


def _fork_levels(new: DataFrame, placed: DataFrame, known: list[DataFrame]) -> list[DataFrame]:
    """The forks below the lines that start in ``new``; ``known`` has those of all other lines in ``placed``."""
    entry = placed.select(
        F.col("commit_sha").alias("parent_sha"), F.col("line").alias("into"),
        (F.col("generation") - F.col("steps")).alias("since"), F.col("generation").alias("upto"),
        (F.col("steps") + 1).alias("commits"),
    )
    level = stored(new.where(F.col("steps") == 0).select("line", "parent_sha").join(entry, "parent_sha").drop("parent_sha"))
    levels = []
    while not level.isEmpty():
        every = known[len(levels)].unionByName(level) if len(levels) < len(known) else level
        levels.append(level)
        onward = every.select(
            F.col("line").alias("into"), F.col("into").alias("next"), "since", "upto", F.col("commits").alias("more")
        )
        level = stored(
            level.select("line", "into", "commits").join(onward, "into").select(
                "line", F.col("next").alias("into"), "since", "upto", (F.col("commits") + F.col("more")).alias("commits")
            )
        )
    return levels


class Ancestry:
    """Lines over the parent links of ``commits`` (one row per commit_sha), built on first use."""

    def __init__(self, commits: DataFrame, placed: DataFrame | None = None, forks: list[DataFrame] | None = None):
        self.nodes = commits.select("commit_sha", "repo", "parent_sha", "generation")
        self._placed = placed
        self._forks = forks

    @classmethod
    def of(cls, h: History) -> "Ancestry":
        return cls(h.commits)

    @property
    def placed(self) -> DataFrame:
        """(commit_sha, parent_sha, generation, line, steps): steps counts from the line's first commit."""
        if self._placed is None:
            self._placed = _place(self.nodes)
        return self._placed

    @property
    def forks(self) -> list[DataFrame]:
        """For each k, the line found 2**k forks below each line, and what of it lies in the history.

        Rows are (line, into, since, upto, commits); commits counts those passed on the way.
        """
        if self._forks is None:
            self._forks = _fork_levels(self.placed, self.placed, [])
        return self._forks

    def growth(self, new: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """``placed`` and ``forks`` of ``new`` commits alone, where they continue or leave the lines known here.

        No commit known here may have its parent among the new ones.
        """
        own = _place(new.select("commit_sha", "parent_sha", "generation"))
        taken = self.placed.where(F.col("steps") > 0).select("parent_sha")
        ends = self.placed.select(
            F.col("commit_sha").alias("parent_sha"), F.col("line").alias("onto"), (F.col("steps") + 1).alias("before")
        ).join(taken, "parent_sha", "left_anti")
        # Of the new lines that start at the end of a known one, the first by name continues it.
        joined = own.where(F.col("steps") == 0).groupBy("parent_sha").agg(F.min("line").alias("line")).join(ends, "parent_sha")
        placed = stored(own.join(joined.drop("parent_sha"), "line", "left").select(
            "commit_sha", "parent_sha", "generation", F.coalesce("onto", "line").alias("line"),
            (F.col("steps") + F.coalesce("before", F.lit(0))).alias("steps"),
        ))
        return placed, _fork_levels(placed, self.placed.unionByName(placed), self.forks)

    def segments(self, heads: DataFrame) -> DataFrame:
        """(head_sha, head_generation, line, since, upto) for each distinct ``head_sha`` that is a commit."""
        own = self.placed.select(
            F.col("commit_sha").alias("head_sha"), F.col("generation").alias("head_generation"), "line",
            (F.col("generation") - F.col("steps")).alias("since"), F.col("generation").alias("upto"),
        )
        found = heads.select("head_sha").distinct().join(own, "head_sha")
        for level in reversed(self.forks):
            jump = level.select("line", F.struct(F.col("into").alias("line"), "since", "upto").alias("jump"))
            both = F.array_compact(F.array(F.struct("line", "since", "upto"), F.col("jump")))
            found = found.join(jump, "line", "left").select("head_sha", "head_generation", F.inline(both))
        return found

    def reach(self, heads: DataFrame) -> DataFrame:
        """(head_sha, commit_sha, distance) for every commit in the history of each distinct head."""
        return (
            self.segments(heads)
            .join(self.placed.select("commit_sha", "line", "generation"), "line")
            .where(F.col("generation") <= F.col("upto"))
            .select("head_sha", "commit_sha", (F.col("head_generation") - F.col("generation")).alias("distance"))
        )

    def roots(self) -> DataFrame:
        """(commit_sha, computed, root_sha): chain length and last commit reached from each commit."""
        lines = self.placed.where(F.col("steps") == 0).select("line", F.col("line").alias("at"), F.lit(0).cast("long").alias("below"))
        for level in reversed(self.forks):
            jump = level.select(F.col("line").alias("at"), "into", "commits")
            lines = lines.join(jump, "at", "left").select(
                "line", F.coalesce("into", "at").alias("at"), (F.col("below") + F.coalesce("commits", F.lit(0))).alias("below")
            )
        return self.placed.join(lines, "line").select(
            "commit_sha", (F.col("steps") + 1 + F.col("below")).alias("computed"), F.col("at").alias("root_sha")
        )

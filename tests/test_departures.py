"""Edge cases of single operators, each with rows made up for it."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from verso.operators import catalog, repo_analytics, writes
from verso.plans.jobs import _persist
from verso.sources.tables import SCHEMAS, History

AT = datetime(2031, 5, 6, 7)


def test_empty_results_are_read_back_with_their_types(spark):
    empty = spark.range(0).select(F.col("id").alias("target_id"), F.lit("x").alias("name"))
    assert _persist(empty, "empty").schema["target_id"].dataType == empty.schema["target_id"].dataType
    kept = _persist(spark.range(3).select(F.col("id").alias("target_id"), F.lit("x").alias("name")), "kept", "target_id")
    assert dict(kept.dtypes)["target_id"] == "bigint" and kept.count() == 3


def test_partitioned_tables_have_one_small_file_per_value(spark):
    rows = spark.range(0, 4000, 1, 8).select("id", (F.col("id") % 40).cast("string").alias("repo"))
    kept = _persist(rows, "many_repos", "repo")
    assert len(kept.inputFiles()) == 40 and kept.distinct().count() == 4000


def test_rejections_name_the_resources(spark):
    csv = lambda name, date: {"url": f"{name}.csv", "data_last_updated": date}
    bodies = [
        [csv("a", "2031-1-1")], [csv("a", "2031-1-1"), {"url": "b.json"}, csv("c", "2031-1-2")],
        [{"url": "b.json"}, csv("c", "soon"), csv("d", "later")], [7], [],
    ]
    rows = [(f"s{i}", AT, 200, json.dumps({"result": {"resources": b}})) for i, b in enumerate(bodies)]
    rows += [("s5", AT, 500, None), rows[1]]
    found = catalog.rejections(spark.createDataFrame(rows, SCHEMAS["catalog_responses"]))
    assert sorted(((r.source_url, r.status, r.pos, r.url, r.date_text) for r in found.collect()), key=str) == [
        ("s1", "MULTIPLE_CSV", 0, "a.csv", "2031-1-1"), ("s1", "MULTIPLE_CSV", 2, "c.csv", "2031-1-2"),
        ("s2", "INVALID_DATE", 1, "c.csv", "soon"), ("s3", "SOURCE_ERROR", 0, None, None),
        ("s4", "NO_CSV", None, None, None), ("s5", "SOURCE_ERROR", None, None, None),
    ]


def test_numbers_keep_their_text_and_the_last_of_repeated_keys_counts(spark):
    dates = ["1.50", "1e3", "2024.0", "-7", "true", '"1.50"', "null", '"x", "data_last_updated" : 2.50', '3.0, "data_last_updated": "y"']
    items = ", ".join(f'{{"url": "a.csv", "data_last_updated": {d}}}' for d in dates)
    odd_text = '{"url": "\\"data_last_updated\\": 4.50, "}'
    body = f'{{"help": 1, "help": 2, "result": {{"resources": [{items}, {odd_text}]}}}}'
    found = catalog.scan_catalog(spark.createDataFrame([("s", AT, 200, body)], SCHEMAS["catalog_responses"])).orderBy("pos").collect()
    assert [r.data_last_updated for r in found] == ["1.50", "1e3", "2024.0", "-7", "true", "1.50", None, "2.50", "y", None]
    assert found[-1].url == '"data_last_updated": 4.50, '


def test_violations_split_the_history(spark):
    def table(name, *rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    person = ("n", None, AT)
    h = History(
        table("repos", ("r", "main", AT, None)),
        table("refs", ("r", "refs/heads/main", "c1", AT), ("r", "refs/heads/lost", "gone", AT)),
        table("commits", ("c1", "r", None, 1, "m", person, person), ("c2", "r", "c1", 5, "m", person, person)),
        table("file_changes", ("r", "c1", "a", "100644", "b0"), ("r", "c1", "b", "100644", None)),
        table("blobs", ("b1", 1, bytearray(b"x"))),
        table("pull_requests"),
    )
    violations = repo_analytics.history_integrity(h)
    split = {t: [[r[i] for r in part.collect()] for part in repo_analytics.split_by_violations(h, violations, t)]
             for t, i in (("refs", 1), ("commits", 0), ("file_changes", 2), ("blobs", 0))}
    assert split == {
        "refs": [["refs/heads/main"], ["refs/heads/lost"]], "commits": [["c1"], ["c2"]],
        "file_changes": [["b"], ["a"]], "blobs": [[], ["b1"]],
    }


def test_commit_ids_depend_on_what_is_committed(spark):
    class Old:
        commits = spark.createDataFrame([("base", 1)], "commit_sha string, generation long")

    def commit(blob):
        accepted = spark.createDataFrame(
            [(1, "r", "topic", "base", 1, AT, "m", "n", None)],
            "order_id long, repo string, branch string, head_sha string, ordered_at long, at timestamp_ntz,"
            " message string, author_name string, author_email string")
        changes = spark.createDataFrame([(1, "a.txt", "100644", blob)], "order_id long, path string, mode string, blob_sha string")
        return writes.build_commits(Old, accepted, changes).commits.first().commit_sha

    assert commit("x") == commit("x") != commit("y")

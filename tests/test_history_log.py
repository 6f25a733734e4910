"""The history log and the index of commit lines: only new rows are written, and half a batch never counts."""

from __future__ import annotations

import os
import random

from verso.operators import ancestry
from verso.operators import history as H
from verso.operators import writes as W
from verso.operators.line_index import indexed_ancestry
from verso.plans import jobs
from verso.sources import history_log
from verso.sources.tables import History

from .builders import history, requests, sha
from .conftest import rows


def _files(h: History) -> dict:
    return {(r.ref, r.path): r.blob_sha for r in H.snapshot(h).collect()}


def test_batches_hold_only_new_rows(spark, tmp_path):
    log = str(tmp_path / "log")
    h = history(spark, {"a.txt": b"1"})
    made, _ = W.create_branches(h, requests(spark, [{"action": "create_branch", "branch": "dev", "base_branch": "main"}]))
    assert history_log.append(made, log) == 1
    assert sorted(os.listdir(log)) == ["refs"]
    h1 = history_log.read(h, log)
    assert _files(h1) == {("refs/heads/main", "a.txt"): sha(b"1"), ("refs/heads/dev", "a.txt"): sha(b"1")}

    add = requests(spark, [{"action": "create_file", "branch": "dev", "path": "b.txt", "content": b"2"}])
    written, _ = W.write_files(h1, H.Ancestry.of(h1), add, "create_file")
    history_log.append(written, log)
    assert spark.read.parquet(f"{log}/blobs/batch=2").count() == 1
    assert spark.read.parquet(f"{log}/refs/batch=2").count() == 1
    h2 = history_log.read(h, log)
    assert _files(h2) == {**_files(h1), ("refs/heads/dev", "b.txt"): sha(b"2")}
    assert _files(history_log.read(h, log, upto=1)) == _files(h1)

    gone, _ = W.delete_branches(h2, requests(spark, [{"action": "delete_branch", "branch": "dev"}]))
    history_log.append(gone, log)
    assert rows(history_log.read(h, log).refs) == rows(h.refs)


def test_a_stop_before_refs_leaves_the_history_as_it_was(spark, tmp_path):
    log = str(tmp_path / "log")
    h = history(spark, {"a.txt": b"1"})
    add = requests(spark, [{"action": "create_file", "branch": "main", "path": "b.txt", "content": b"2"}])
    new, _ = W.write_files(h, H.Ancestry.of(h), add, "create_file")
    # What a run leaves that ends before it writes refs.
    for table in ("blobs", "commits", "file_changes"):
        new.added[table].write.parquet(f"{log}/{table}/batch=1")
    stopped = history_log.read(h, log)
    assert _files(stopped) == _files(h) and stopped.commits.count() == 1
    assert history_log.append(new, log) == 2
    again = history_log.read(h, log)
    assert _files(again) == _files(new) and again.commits.count() == 2
    # A batch that is complete is not written twice.
    assert history_log.append(again, log, 2) == 2 and history_log.read(h, log).commits.count() == 2


def test_jobs_store_only_what_they_add(spark, small, tmp_path):
    spark.conf.set("verso.output.dir", str(tmp_path))
    try:
        jobs.create_branches(spark, small)
        jobs.stage_blobs(spark, small)
        (branches,), (staged,) = (list((tmp_path / name).iterdir()) for name in ("create_branch", "stage_blobs"))
    finally:
        spark.conf.unset("verso.output.dir")
    assert os.listdir(branches / "history") == ["refs"]
    h = History.load(spark, small)
    new = history_log.read(h, str(staged / "history"))
    assert new.blobs.count() == new.blobs.select("blob_sha").distinct().count() > h.blobs.count()


def _random_commits(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    out = [("c0000", "r", None, 1)]
    for i in range(1, n):
        parent = out[-1] if r.random() < 0.7 else r.choice(out)
        out.append((f"c{r.randrange(10**6):06}-{i}", "r", parent[0], parent[3] + 1))
    return out


def test_index_grows_with_the_history(spark, tmp_path, monkeypatch):
    schema = "commit_sha string, repo string, parent_sha string, generation long"
    commits = _random_commits(4, 120)
    heads = spark.createDataFrame([(c[0],) for c in commits], "head_sha string")
    base = history(spark, {})
    for upto in (50, 51, 90, 120):
        anc = indexed_ancestry(base.replace(commits=spark.createDataFrame(commits[:upto], schema)), str(tmp_path))
    parent = {c[0]: c[2] for c in commits}
    expected = set()
    for c in parent:
        at, distance = c, 0
        while at:
            expected.add((c, at, distance))
            at, distance = parent[at], distance + 1
    assert {tuple(r) for r in anc.reach(heads).collect()} == expected
    assert os.listdir(tmp_path) == ["v=1"] and len(os.listdir(tmp_path / "v=1" / "placed")) == 4

    def no_search(*_):
        raise AssertionError("an unchanged history needs no search for lines")

    monkeypatch.setattr(ancestry, "_place", no_search)
    monkeypatch.setattr(ancestry, "_fork_levels", no_search)
    again = indexed_ancestry(base.replace(commits=spark.createDataFrame(commits, schema)), str(tmp_path))
    assert {tuple(r) for r in again.reach(heads).collect()} == expected


def test_index_of_another_history_is_not_used(spark, tmp_path):
    schema = "commit_sha string, repo string, parent_sha string, generation long"
    base = history(spark, {})
    late_parent = [("b", "r", "a", 2), ("c", "r", "b", 3)]
    for commits in (late_parent, [("a", "r", None, 1), *late_parent], [("x", "r", None, 1)]):
        anc = indexed_ancestry(base.replace(commits=spark.createDataFrame(commits, schema)), str(tmp_path))
        assert anc.placed.count() == len(commits)
        last = spark.createDataFrame([(commits[-1][0],)], "head_sha string")
        assert anc.reach(last).count() == len(commits)
    assert sorted(os.listdir(tmp_path)) == ["v=1", "v=2", "v=3"]

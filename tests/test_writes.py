"""Write scenarios on hand-made histories: statuses, resulting state and the conflict rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from verso.operators import history as H
from verso.operators import writes as W

from .builders import history, requests, sha


def _tree(h, branch="main"):
    refs = h.refs.where(F.col("ref") == f"refs/heads/{branch}")
    return {r.path: r.blob_sha for r in H.snapshot(h, H.Ancestry.of(h), refs).collect()}


def test_create_update_delete_files(spark):
    h = history(spark, {"docs/answers.json": b'{"a": 1}'})
    reqs = requests(spark, [
        {"action": "create_file", "branch": "main", "path": "docs/new.txt", "content": b"hello"},
        {"action": "create_file", "branch": "main", "path": "docs/answers.json", "content": b"x"},
        {"action": "create_file", "branch": "main", "path": "docs", "content": b"x"},
        {"action": "create_file", "branch": "nope", "path": "a.txt", "content": b"x"},
        {"action": "create_file", "branch": "main", "path": "docs/new.txt", "content": b"again"},
    ])
    h2, res = W.write_files(h, H.Ancestry.of(h), reqs, "create_file")
    status = {r.request_id: r.status for r in res.collect()}
    assert status == {1: "OK", 2: "ALREADY_EXISTS", 3: "INVALID_REQUEST", 4: "NOT_FOUND", 5: "CONFLICT"}
    assert _tree(h2)["docs/new.txt"] == sha(b"hello")

    upd = requests(spark, [
        {"action": "update_file", "branch": "main", "path": "docs/answers.json", "content": b"v2", "expected_sha": sha(b'{"a": 1}')},
        {"action": "update_file", "branch": "main", "path": "docs/answers.json", "content": b"v3", "expected_sha": "0" * 40},
        {"action": "delete_file", "branch": "main", "path": "docs/missing.txt", "expected_sha": "0" * 40},
    ])
    h3, res = W.write_files(h2, H.Ancestry.of(h2), upd.where("action = 'update_file'"), "update_file")
    assert {r.request_id: r.status for r in res.collect()} == {1: "OK", 2: "SHA_MISMATCH"}
    assert _tree(h3)["docs/answers.json"] == sha(b"v2")
    h4, res = W.write_files(h3, H.Ancestry.of(h3), upd.where("action = 'delete_file'"), "delete_file")
    assert [r.status for r in res.collect()] == ["NOT_FOUND"]
    dele = requests(spark, [{"action": "delete_file", "branch": "main", "path": "docs/answers.json", "expected_sha": sha(b"v2")}])
    h5, res = W.write_files(h3, H.Ancestry.of(h3), dele, "delete_file")
    assert [r.status for r in res.collect()] == ["OK"]
    assert "docs/answers.json" not in _tree(h5)


def test_commit_equals_apply_changes(spark):
    h = history(spark, {"a/x.txt": b"1", "a/y.txt": b"2", "b.txt": b"3"})
    files = [("a/x.txt", "upsert", b"new"), ("c/z.txt", None, b"z"), ("b.txt", "delete", None), ("gone.txt", "delete", None)]
    reqs = requests(spark, [
        {"action": "commit_files", "branch": "main", "files": files},
        {"action": "commit_files", "branch": "main", "files": []},
        {"action": "commit_files", "branch": "main", "files": [("a/x.txt", "Delete", b"k")]},
        {"action": "commit_files", "branch": "main", "files": [("a/y.txt/z", "upsert", b"k")]},
    ])
    anc = H.Ancestry.of(h)
    expected = {r.path: r.blob_sha for r in W.apply_changes(h, anc, reqs).where("request_id = 1").collect()}
    h2, res = W.write_files(h, anc, reqs, "commit_files")
    got = {r.request_id: (r.status, r.changed) for r in res.collect()}
    assert got[1] == ("OK", 3)
    assert got[2][0] == "INVALID_REQUEST" and got[4][0] == "INVALID_REQUEST"
    assert got[3][0] == "CONFLICT"
    assert _tree(h2) == expected


def test_branches_and_pull_requests(spark):
    h = history(spark, {"f.txt": b"1"})
    reqs = requests(spark, [
        {"action": "create_branch", "branch": "feature", "base_branch": "main"},
        {"action": "create_branch", "branch": "feature", "base_branch": "main"},
        {"action": "create_branch", "branch": "main", "base_branch": "main"},
        {"action": "create_branch", "branch": "x", "base_branch": "missing"},
    ])
    h2, res = W.create_branches(h, reqs)
    assert {r.request_id: r.status for r in res.collect()} == {1: "OK", 2: "CONFLICT", 3: "ALREADY_EXISTS", 4: "NOT_FOUND"}
    assert _tree(h2, "feature") == _tree(h)
    prs = requests(spark, [
        {"action": "open_pull_request", "branch": "feature", "title": 'Quote " and \\ kept'},
        {"action": "open_pull_request", "branch": "feature", "title": "again"},
    ])
    h3, res = W.open_pull_requests(h2, prs)
    assert {r.request_id: (r.status, r.number) for r in res.collect()} == {1: ("OK", 1), 2: ("CONFLICT", None)}
    assert h3.pull_requests.first().title == 'Quote " and \\ kept'
    dels = requests(spark, [{"action": "delete_branch", "branch": "main"}, {"action": "delete_branch", "branch": "feature"}])
    h4, res = W.delete_branches(h3, dels)
    assert {r.request_id: r.status for r in res.collect()} == {1: "INVALID_REQUEST", 2: "OK"}
    assert h4.refs.count() == 1


def test_mixed_batch_conflicts_across_actions(spark):
    h = history(spark, {"f.txt": b"1"})
    reqs = requests(spark, [
        {"action": "create_file", "branch": "main", "path": "g.txt", "content": b"g"},
        {"action": "commit_files", "branch": "main", "files": [("g.txt", "upsert", b"h")]},
        {"action": "create_branch", "branch": "dev", "base_branch": "main"},
        {"action": "create_file", "branch": "dev", "path": "h.txt", "content": b"h"},
        {"action": "CREATE_FILE", "branch": "main", "path": "i.txt", "content": b"i"},
    ])
    h2, res = W.apply_write_requests(h, H.Ancestry.of(h), reqs)
    assert {r.request_id: r.status for r in res.collect()} == {1: "OK", 2: "CONFLICT", 3: "OK", 4: "NOT_FOUND", 5: "INVALID_REQUEST"}
    assert set(_tree(h2)) == {"f.txt", "g.txt"}
    assert set(_tree(h2, "dev")) == {"f.txt"}


def test_checked_requests_are_read_from_a_table(spark):
    h = history(spark, {"a.txt": b"1"})
    reqs = requests(spark, [
        {"action": "create_file", "branch": "main", "path": "b.txt", "content": b"2"},
        {"action": "commit_files", "branch": "main", "files": [("c.txt", "upsert", b"3")]},
    ])
    anc = H.Ancestry.of(h)
    for check in (W.check_single_files, W.check_commit_files):
        checked = check(h, anc, reqs).requests
        assert "Join" not in checked._jdf.queryExecution().optimizedPlan().toString()
        assert [r.status for r in checked.collect()] == [None]

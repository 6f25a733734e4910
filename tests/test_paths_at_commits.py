"""Files and directories at every commit of a forked history, against a plain walk; all names are made up."""

from __future__ import annotations

import random

import pytest

from tests.builders import T0, history, person, requests, sha
from verso.operators import history as H
from verso.operators import writes as W
from verso.operators.publishing import live_paths
from verso.sources.tables import SCHEMAS

REPO = "acme/data"
PATHS = ["a", "a/x", "a/y/z", "b/x", "b/y/z", "c"]


@pytest.fixture(scope="module")
def forked(spark):
    """A history of 40 commits with many forks, and the files that are live at each commit."""
    draw = random.Random(5)
    trees, commits, changes = {}, [], []
    for i in range(40):
        name = f"{i:040d}"
        parent = draw.choice(list(trees)[-4:]) if trees else None
        files, generation = (dict(trees[parent][0]), trees[parent][1] + 1) if parent else ({}, 1)
        for path in draw.sample(PATHS, 2):
            blob = draw.choice([None, sha(b"1"), sha(b"2")])
            changes.append((REPO, name, path, "100644", blob))
            files.pop(path, None)
            if blob:
                files[path] = blob
        trees[name] = (files, generation)
        commits.append((name, REPO, parent, generation, "change", person("ann"), person("ann")))
    refs = [(REPO, "refs/heads/main", f"{0:040d}", T0)] + [(REPO, f"refs/heads/b{i}", f"{i:040d}", T0) for i in range(40)]
    tables = {"commits": commits, "file_changes": changes, "refs": refs, "blobs": [(sha(b), 1, b) for b in (b"1", b"2")]}
    h = history(spark, {}).replace(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in tables.items()})
    return h, H.Ancestry.of(h), {name: files for name, (files, _) in trees.items()}


def test_files_and_directories_at_every_commit(spark, forked):
    h, anc, trees = forked
    wanted = spark.createDataFrame([(c, p) for c in trees for p in [*PATHS, "b", "a/y", "b/y", "none"]], "head_sha string, path string")
    live = {(r.head_sha, r.path): r.blob_sha for r in H.live_states(h, anc, wanted).collect()}
    assert live == {(c, p): blob for c, files in trees.items() for p, blob in files.items()}
    below = {(r.head_sha, r.path): r.files for r in H.live_dirs(h, anc, wanted).collect()}
    count = {(c, d): sum(p.startswith(d + "/") for p in files) for c, files in trees.items() for d in ("a", "a/y", "b", "b/y")}
    assert below == {k: n for k, n in count.items() if n}


def test_questions_are_not_multiplied_by_changes(spark, forked):
    """No join compares every question with every change of its line."""
    h, anc, trees = forked
    wanted = spark.createDataFrame([(c, "a") for c in trees], "head_sha string, path string")
    for answer in (H.live_states(h, anc, wanted), H.live_dirs(h, anc, wanted)):
        joins = [x for x in answer._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
        assert joins and not any("upto" in x and "generation" in x for x in joins)


def test_directory_listings_at_every_commit(spark, forked):
    h, anc, trees = forked
    asked = [(c, d) for c in trees for d in ("", "a", "b", "b/y")]
    lookups = spark.createDataFrame([(i, REPO, c, d) for i, (c, d) in enumerate(asked)], "lookup_id long, repo string, ref string, path string")
    want = set()
    for i, (c, d) in enumerate(asked):
        files = trees[c]
        inside = {p: p[len(d) + 1:] if d else p for p in files if not d or p.startswith(d + "/")}
        rows = {(i, "OK", rest, p, "file", 1, files[p]) for p, rest in inside.items() if "/" not in rest}
        names = {rest.split("/")[0] for rest in inside.values() if "/" in rest} - {r[2] for r in rows}
        rows |= {(i, "OK", n, f"{d}/{n}" if d else n, "dir", 0, None) for n in names}
        if d in files:
            rows = {(i, "OK", d.split("/")[-1], d, "file", 1, files[d])}
        want |= rows or {(i, "NOT_FOUND", None, None, None, None, None)}
    got = [tuple(r) for r in H.list_dir(h, lookups, anc).collect()]
    assert len(got) == len(want) and set(got) == want


def test_change_sets_that_leave_a_file_beside_its_directory(spark, forked, monkeypatch):
    """Judged by the paths that a request names, without the whole tree of its branch."""
    monkeypatch.setattr(W, "tree_at", None)
    h, anc, trees = forked
    sets = [[("new", "upsert", b"1")], [("a", "delete", None)], [("b", "upsert", b"1")], [("b", "upsert", b"1"), ("b/x", "delete", None)]]
    rows = [(f"b{i}", files) for i in range(40) for files in sets]
    checked = W.check_commit_files(h, anc, requests(spark, [{"action": "commit_files", "branch": b, "files": f} for b, f in rows])).requests
    want = {}
    for n, (branch, files) in enumerate(rows, 1):
        left = set(trees[f"{int(branch[1:]):040d}"]) - {p for p, op, _ in files if op == "delete"}
        left |= {p for p, op, _ in files if op == "upsert"}
        want[n] = "INVALID_REQUEST" if any(q.startswith(p + "/") for p in left for q in left) else None
    assert {r.request_id: r.status for r in checked.collect()} == want and len(set(want.values())) == 2


def test_published_paths_are_not_multiplied_by_changes(spark, forked):
    h, anc, trees = forked
    wanted = spark.createDataFrame([(c, "c") for c in trees], "head_sha string, path string")
    live = live_paths(h, anc, wanted)
    joins = [x for x in live._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
    assert joins and not any("upto" in x and "generation" in x for x in joins)
    assert {r.head_sha for r in live.collect()} == {c for c, files in trees.items() if "c" in files}

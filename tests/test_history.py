"""History reads against brute-force versions: a DuckDB recursive walk and a Python chain walk."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pyarrow.parquet as pq
import pytest

from verso.operators import history as H
from verso.operators import repo_analytics as A
from verso.operators.oracles import ORACLES
from verso.sources.tables import History



def _duck(folder):
    con = duckdb.connect()
    for t in ("refs", "commits", "file_changes", "blobs"):
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_matches_recursive_walk(spark, which, request):
    folder = request.getfixturevalue(which)
    h = History.load(spark, folder)
    got = sorted(tuple(r) for r in H.snapshot(h).collect())
    want = sorted(tuple(r) for r in _duck(folder).execute(ORACLES["snapshot"]).fetchall())
    assert got == want


def _chains(folder):
    rows = pq.read_table(f"{folder}/commits.parquet").to_pylist()
    parent = {r["commit_sha"]: r["parent_sha"] for r in rows}
    gen = {r["commit_sha"]: r["generation"] for r in rows}

    def chain(c):
        out = []
        while c is not None and c in parent:
            out.append(c)
            c = parent[c]
        return out

    return parent, gen, chain


def test_reachability_and_generations(spark, odd):
    parent, gen, chain = _chains(odd)
    h = History.load(spark, odd)
    anc = H.Ancestry.of(h)
    refs = pq.read_table(f"{odd}/refs.parquet").to_pylist()
    want = {(r["repo"], r["ref"], c, i) for r in refs for i, c in enumerate(chain(r["head_sha"]))}
    got = {tuple(r) for r in H.ref_reachability(h, anc).collect()}
    assert got == want
    checks = {r.commit_sha: (r.computed, r.root_sha, r.complete) for r in A.generation_check(h, anc).collect()}
    for c in parent:
        ch = chain(c)
        assert checks[c] == (len(ch), ch[-1], parent[ch[-1]] is None)


def test_merge_base_is_deepest_common_commit(spark, small):
    parent, gen, chain = _chains(small)
    h = History.load(spark, small)
    prs = pq.read_table(f"{small}/pull_requests.parquet").to_pylist()
    got = {(r.repo, r.number): r.merge_base_sha for r in A.merge_base(h, H.Ancestry.of(h)).collect()}
    for pr in prs:
        a, b = chain(pr["head_sha"]), set(chain(pr["base_sha"]))
        common = [c for c in a if c in b]
        want = max(common, key=lambda c: gen[c]) if common and pr["base_sha"] in parent and pr["head_sha"] in parent else None
        assert got[(pr["repo"], pr["number"])] == want


def test_lines_on_a_random_forest(spark):
    """Made-up commits: nested forks, several roots and a parent that is not in the table."""
    rng = random.Random(3)
    parent, gen = {}, {}
    for i in range(400):
        known = list(parent)
        up = None if i % 130 == 0 else known[-1] if rng.random() < 0.8 else rng.choice(known)
        parent[f"c{i:03d}"], gen[f"c{i:03d}"] = up, gen[up] + 1 if up else 1
    parent["c000"] = "absent"
    rows = [(c, "r", p, gen[c]) for c, p in parent.items()]
    anc = H.Ancestry(spark.createDataFrame(rows, "commit_sha string, repo string, parent_sha string, generation long"))

    def chain(c):
        out = []
        while c in parent:
            out.append(c)
            c = parent[c]
        return out

    heads = [*rng.sample(list(parent), 40), "nowhere", None]
    got = sorted(tuple(r) for r in anc.reach(spark.createDataFrame([(c,) for c in heads], "head_sha string")).collect())
    assert got == sorted((c, a, i) for c in heads for i, a in enumerate(chain(c)))
    assert {tuple(r) for r in anc.roots().collect()} == {(c, len(chain(c)), chain(c)[-1]) for c in parent}

    pairs = [(a, b) for a in heads[:12] for b in heads[12:24]]
    stats = A.pair_stats(anc, spark.createDataFrame(pairs, "a_sha string, b_sha string"))
    for r in stats.collect():
        a, b = chain(r.a_sha), chain(r.b_sha)
        common = [c for c in a if c in b]
        assert (r.a_len, r.b_len, r.common, r.base_sha) == (len(a), len(b), len(common), common[0] if common else None)


def test_monthly_growth_matches_walk(spark, odd):
    _, gen, chain = _chains(odd)
    read = lambda name: pq.read_table(f"{odd}/{name}.parquet").to_pylist()
    date = {r["commit_sha"]: r["committer"]["date"] for r in read("commits")}
    size = {r["blob_sha"]: r["size"] for r in read("blobs")}
    heads = {(r["repo"], r["ref"]): r["head_sha"] for r in read("refs")}
    changes = {}
    for r in read("file_changes"):
        changes.setdefault(r["commit_sha"], {})[r["path"]] = r["blob_sha"]
    want = set()
    for r in read("repos"):
        commits = chain(heads.get((r["repo"], f"refs/heads/{r['default_branch']}")))
        months = [date[c].year * 12 + date[c].month - 1 for c in commits]
        for m in range(min(months, default=0), max(months, default=-1) + 1):
            newest = max(gen[c] for c, at in zip(commits, months) if at <= m)
            tree = {}
            for c in reversed(commits):
                if gen[c] <= newest:
                    tree |= changes.get(c, {})
            live = [b for b in tree.values() if b is not None]
            first = dt.date(m // 12, m % 12 + 1, 1)
            want.add((r["repo"], first, months.count(m), len(live), sum(size.get(b, 0) for b in live)))
    h = History.load(spark, odd)
    assert {tuple(r) for r in A.tree_growth_monthly(h, H.Ancestry.of(h)).collect()} == want

"""Merging pull requests and correcting published files, against plain versions of their rules."""

from __future__ import annotations

import random
from collections import Counter

from verso.operators import merging as M
from verso.operators.history import Ancestry, snapshot
from verso.sources.tables import SCHEMAS, History

from .builders import T0, person, sha


def _walk(h: History):
    """Trees of all commits and their parents, one change after the other."""
    parent = {c.commit_sha: c.parent_sha for c in h.commits.collect()}
    changes: dict = {}
    for c in h.file_changes.collect():
        changes.setdefault(c.commit_sha, []).append((c.path, c.mode, c.blob_sha))

    def line(c):
        out = []
        while c in parent:
            out.append(c)
            c = parent[c]
        return out

    def tree(c) -> dict:
        files: dict = {}
        for at in reversed(line(c)):
            for path, mode, blob in changes.get(at, []):
                files.pop(path, None)
                if blob is not None:
                    files[path] = (mode, blob)
        return files

    return line, tree


def _inside(a: str, b: str) -> bool:
    return a.startswith(b + "/")


def plain_merge(h: History) -> tuple[dict, dict]:
    """Expected (status, changed) of each open pull request, and the tree of each branch that gets merges."""
    line, tree = _walk(h)
    refs = {(r.repo, r.ref): r.head_sha for r in h.refs.collect()}
    out, passed, trees = {}, [], {}
    for p in sorted(h.pull_requests.where("state = 'open'").collect(), key=lambda p: (p.repo, p.number)):
        base = refs.get((p.repo, f"refs/heads/{p.base_branch}"))
        known = set(line(base))
        fork = next((c for c in line(p.head_sha) if c in known), None)
        if fork is None:
            out[p.repo, p.number] = ("NOT_FOUND", None)
            continue
        head, old, now = tree(p.head_sha), tree(fork), tree(base)
        changed = {x: head.get(x) for x in {**head, **old, **now} if head.get(x) != old.get(x) and head.get(x) != now.get(x)}
        result = {x: s for x, s in {**now, **changed}.items() if s}
        if any(now.get(x) != old.get(x) for x in changed) or any(_inside(a, b) for a in result for b in result):
            status = "CONFLICT"
        elif not changed:
            status = "UP_TO_DATE"
        else:
            earlier = {x for repo, branch, paths in passed if (repo, branch) == (p.repo, p.base_branch) for x in paths}
            status = "RETRY" if any(a == b or _inside(a, b) or _inside(b, a) for a in changed for b in earlier) else "MERGED"
            passed.append((p.repo, p.base_branch, set(changed)))
            if status == "MERGED":
                files = trees.setdefault((p.repo, f"refs/heads/{p.base_branch}"), now)
                files.update(changed)
        out[p.repo, p.number] = (status, len(changed))
    return out, {ref: {x: s for x, s in files.items() if s} for ref, files in trees.items()}


def random_history(spark, seed: int) -> History:
    r = random.Random(seed)
    paths = ["a", "b", "a/x", "b/y", "c/d", "c/d/e", *(f"f{i}" for i in range(12))]
    commits, changes, branches = [], [], {"main": None}
    for n in range(60):
        name = r.choice(list(branches)) if n > 3 else "main"
        if n > 3 and r.random() < 0.4:
            name, old = f"b{n}", name
            branches[name] = branches[old]
        c, parent = f"{n:040}", branches[name]
        commits.append((c, "r", parent[0] if parent else None, parent[1] + 1 if parent else 1, None, person("a"), person("b")))
        branches[name] = (c, commits[-1][3])
        for p in r.sample(paths[4:] if n < 30 else paths, r.randint(1, 3)):
            changes.append(("r", c, p, r.choice(["100644", "100755"]), r.choice([None, *map(str, range(4))])))
    names = list(branches)
    prs = [("r", n, "r", "x", r.choice([branches[r.choice(names)][0]] * 9 + ["gone"]), "", r.choice(["main"] * 3 + [*names[:3], "none"]),
            r.choice(["open"] * 9 + ["closed"]), T0) for n in range(1, 60)]
    mk = lambda name, values: spark.createDataFrame(values, SCHEMAS[name])
    return History(
        mk("repos", [("r", "main", T0, None)]), mk("refs", [("r", f"refs/heads/{b}", c[0], T0) for b, c in branches.items()]),
        mk("commits", commits), mk("file_changes", changes), mk("blobs", []),
        mk("pull_requests", [(a, n, b, c, head, base, "0", "t", state, at, "u") for a, n, b, c, head, _, base, state, at in prs]),
    )


def test_merges_of_a_random_history(spark):
    seen: Counter = Counter()
    h = random_history(spark, 3)
    expected, trees = plain_merge(h)
    new, result, conflicts = M.merge_pull_requests(h, Ancestry.of(h))
    found = result.collect()
    assert {(x.repo, x.number): (x.status, x.changed) for x in found} == expected
    seen.update(x.status for x in found)
    assert set(seen) == {"NOT_FOUND", "CONFLICT", "UP_TO_DATE", "RETRY", "MERGED"}
    assert {x.number for x in conflicts.collect()} == {n for (_, n), (s, _) in expected.items() if s == "CONFLICT"}
    merged = {x.number for x in found if x.status == "MERGED"}
    assert all((x.commit_sha is not None) == (x.number in merged) for x in found)
    assert {x.number for x in new.pull_requests.where("state = 'merged'").collect()} == merged
    after: dict = {}
    for x in snapshot(new).collect():
        after.setdefault((x.repo, x.ref), {})[x.path] = (x.mode, x.blob_sha)
    assert {ref: after.get(ref, {}) for ref in trees} == trees


def test_merges_of_the_tables(spark, odd):
    h = History.load(spark, odd)
    _, result, _ = M.merge_pull_requests(h, Ancestry.of(h))
    assert {(x.repo, x.number): (x.status, x.changed) for x in result.collect()} == plain_merge(h)[0]

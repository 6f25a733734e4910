"""Hand-made histories and requests for scenario tests; all names and texts are made up."""

from __future__ import annotations

import datetime as dt
import hashlib

from verso.sources.tables import SCHEMAS, History

T0 = dt.datetime(2024, 1, 1)


def sha(content: bytes) -> str:
    return hashlib.sha1(b"blob %d\0" % len(content) + content).hexdigest()


def person(name):
    return (name, f"{name}@example.test", T0)


def history(spark, files: dict[str, bytes], repo="acme/data", branch="main"):
    """One repository with one root commit holding ``files`` on ``branch``."""
    c = "c" * 40
    commits = [(c, repo, None, 1, "root", person("alice"), person("alice"))]
    changes = [(repo, c, p, "100644", sha(b)) for p, b in files.items()]
    blobs = [(sha(b), len(b), b) for b in files.values()]
    mk = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return History(
        mk("repos", [(repo, branch, T0, None)]),
        mk("refs", [(repo, f"refs/heads/{branch}", c, T0)]),
        mk("commits", commits),
        mk("file_changes", changes),
        mk("blobs", blobs),
        mk("pull_requests", []),
    )


def requests(spark, rows: list[dict]):
    cols = [f.name for f in SCHEMAS["write_requests"].fields]
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in cols}
        base.update(request_id=i + 1, requested_at=T0 + dt.timedelta(minutes=i + 1), repo="acme/data", message=f"change {i + 1}", author_name="bob", author_email="bob@example.test")
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, SCHEMAS["write_requests"])

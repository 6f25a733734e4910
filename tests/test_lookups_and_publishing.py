"""Lookups, catalog versions and publishing on a folder of hand-made tables, with expected values written out."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from verso.operators.history import Ancestry, snapshot
from verso.plans import jobs
from verso.sources import history_log
from verso.sources.tables import SCHEMAS, History, read_table

from .builders import T0, person, sha
from .conftest import rows

ROOT, SECOND = "a" * 40, "b" * 40
FILES = {"README": b"hi", "d/v_2024_01_01.csv": b"old", "d/sub/x": b"\xffx", "e": b"", "e/under": b"u"}


def at(day: int) -> dt.datetime:
    return T0.replace(day=day)


def body(*resources: tuple) -> str:
    return json.dumps({"result": {"resources": [{"url": u, "data_last_updated": d} for u, d in resources]}})


LOOKUPS = [
    ("list_dir", None, ""), ("list_dir", "main", "d"), ("list_dir", "main", "d/"), ("list_dir", "main", "e"), ("list_dir", "no", ""),
    ("read_file", "v1", "README"), ("read_file", "main", "d/sub/x"), ("read_file", SECOND, "d"), ("read_file", "main", "readme"),
    ("last_commit", "main", "d"), ("last_commit", "main", "gone"), ("last_commit", "main", ""), ("last_commit", "v1", "gone"),
    ("resolve_ref", "refs/tags/v1", None), ("resolve_ref", "MAIN", None), ("list_branches", None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One repository with two commits, one catalog with two versions, and a lookup of every kind."""
    d = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "repos": [("r", "main", T0, None), ("bare", "main", T0, None)],
        "refs": [("r", "refs/heads/main", SECOND, T0), ("r", "refs/heads/old", ROOT, T0), ("r", "refs/tags/v1", ROOT, T0)],
        "commits": [(ROOT, "r", None, 1, "first", person("ann"), person("bo"))] * 2 + [(SECOND, "r", ROOT, 2, "second", person("cy"), person("di"))],
        "file_changes": [("r", ROOT, p, "100644", sha(b)) for p, b in FILES.items()] + [("r", SECOND, "gone", "100644", None)],
        "blobs": [(sha(b), len(b), b) for b in FILES.values()],
        "pull_requests": [],
        "catalog_responses": [
            ("u", at(1), 200, body(("http://x.test/1.csv", "2024-01-01"), ("http://x.test/1.CSV", None))),
            ("u", at(2), 200, body(("http://x.test/a.pdf", None), ("http://x.test/2.csv", "2024-1-2"))),
            ("u", at(2), 200, body(("http://x.test/a.pdf", None), ("http://x.test/2.csv", "2024-1-2"))),
            ("u", at(3), 200, body(("http://x.test/3.csv", "2024-01-03"))),
            ("u", at(4), 500, None), ("w", at(1), 200, body(("http://x.test/3.csv", "2024-01-03"), ("http://x.test/4.csv", "2024-01-03"))),
        ],
        "data_payloads": [
            ("http://x.test/1.csv", at(1), 200, b"one"), ("http://x.test/2.csv", at(1), 503, b"busy"), ("http://x.test/2.csv", at(2), 200, b"two"),
            ("http://x.test/3.csv", at(1), 200, b"three"), ("http://x.test/3.csv", at(2), 404, None),
        ],
        "ingest_targets": [(1, "u", "r", "main", "d", "v_", '{"f": "$filename", "g": "$filename"}'), (2, "u", "r", "none", "n", "", "p"),
                           (3, "w", "r", "main", "w", "", "p")],
        "file_lookups": [(i, T0, "r", kind, ref, path) for i, (kind, ref, path) in enumerate(LOOKUPS)]
                        + [(90, T0, "bare", "list_branches", None, None), (91, T0, "lost", "list_branches", None, None), (92, T0, "lost", "read_file", None, "x")],
        "write_requests": [
            (1, T0, "r", "create_file", "main", None, "n.txt", b"new", None, None, "m", "a", None, None),
            (2, T0, "r", "commit_files", "main", None, None, None, None, [("k", "upsert", b"hi"), ("l", None, b"more"), ("m", "delete", b"no")], "m", "a", None, None),
            (3, T0, "r", "delete_file", "main", None, "e", b"not stored", None, None, "m", "a", None, None),
        ],
    }
    for name, values in tables.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


def test_catalog_versions(spark, folder):
    assert rows(jobs.select_resources(spark, folder).where("source_url = 'u'").drop("source_url")) == [
        (at(1), 0, 1, "http://x.test/1.csv", "2024-01-01"), (at(2), 1, 1, "http://x.test/2.csv", "2024-1-2"),
        (at(3), 0, 1, "http://x.test/3.csv", "2024-01-03"),
    ]
    named = jobs.versioned_paths(spark, folder).select("target_id", "fetched_at", "file_name", "path")
    assert rows(named) == [
        (1, at(1), "v_2024_01_01.csv", "d/v_2024_01_01.csv"), (1, at(2), "v_2024_1_2.csv", "d/v_2024_1_2.csv"),
        (1, at(3), "v_2024_01_03.csv", "d/v_2024_01_03.csv"), (2, at(1), "2024_01_01.csv", "n/2024_01_01.csv"),
        (2, at(2), "2024_1_2.csv", "n/2024_1_2.csv"), (2, at(3), "2024_01_03.csv", "n/2024_01_03.csv"),
    ]
    new = {(x.target_id, x.path) for x in jobs.detect_new_files(spark, folder).collect()}
    assert new == {(x.target_id, x.path) for x in named.collect()} - {(1, "d/v_2024_01_01.csv")}


def test_downloads_and_errors(spark, folder):
    assert rows(jobs.load_payloads(spark, folder).select("url", "status", "http_status", "fetched_at", "content", "content_sha")) == [
        ("http://x.test/1.csv", "OK", 200, at(1), bytearray(b"one"), sha(b"one")),
        ("http://x.test/2.csv", "OK", 200, at(2), bytearray(b"two"), sha(b"two")),
        ("http://x.test/3.csv", "FETCH_ERROR", 404, at(2), None, None),
    ]
    assert rows(jobs.split_errors(spark, folder)) == [
        ("load_payloads", "http://x.test/3.csv", None, "FETCH_ERROR"), ("resolve_sources", "u", at(4), "SOURCE_ERROR"),
        ("resolve_sources", "w", at(1), "MULTIPLE_CSV"),
    ]


def test_pointers_and_one_commit_per_target(spark, folder, tmp_path):
    pointer = '{"f": "v_2024_1_2.csv", "g": "$filename"}'
    assert rows(jobs.latest_pointers(spark, folder)) == [
        (1, "r", "main", "d/latest.json", "v_2024_1_2.csv", pointer), (2, "r", "none", "n/latest.json", "2024_1_2.csv", "p"),
    ]
    spark.conf.set("verso.output.dir", str(tmp_path))
    try:
        done = jobs.publish_datasets(spark, folder).collect()
    finally:
        spark.conf.unset("verso.output.dir")
    assert {(x.target_id, x.status, x.files, x.pointer_file, x.commit_sha is None) for x in done} == {
        (1, "PUBLISHED", 1, "v_2024_1_2.csv", False), (2, "NOT_FOUND", 2, None, True),
    }
    (run,) = (tmp_path / "publish_datasets").iterdir()
    new = history_log.read(History.load(spark, folder), str(run / "history"))
    files = {x.path: x.blob_sha for x in snapshot(new).where("ref = 'refs/heads/main'").collect()}
    assert files == {**{p: sha(b) for p, b in FILES.items()}, "d/v_2024_1_2.csv": sha(b"two"), "d/latest.json": sha(pointer.encode())}


def test_lookups(spark, folder):
    listed = {}
    for x in jobs.list_dir(spark, folder).collect():
        listed.setdefault(x.lookup_id, set()).add((x.status, x.name, x.path, x.type, x.size, x.sha))
    missing = {("NOT_FOUND", None, None, None, None, None)}
    e = ("OK", "e", "e", "file", 0, sha(b""))
    assert listed == {
        0: {("OK", "README", "README", "file", 2, sha(b"hi")), ("OK", "d", "d", "dir", 0, None), e},
        1: {("OK", "v_2024_01_01.csv", "d/v_2024_01_01.csv", "file", 3, sha(b"old")), ("OK", "sub", "d/sub", "dir", 0, None)},
        2: missing, 3: {e}, 4: missing,
    }
    assert rows(jobs.read_files(spark, folder)) == [
        (5, "OK", True, "hi", sha(b"hi")), (6, "OK", True, "�x", sha(b"\xffx")), (7, "IS_DIRECTORY", None, None, None),
        (8, "OK", False, None, None), (92, "OK", False, None, None),
    ]
    last = {x.lookup_id: (x.status, x.commit_sha, x.message, x.author_name, x.committer_name) for x in jobs.last_commit(spark, folder).collect()}
    first, second = ("OK", ROOT, "first", "ann", "bo"), ("OK", SECOND, "second", "cy", "di")
    assert last == {9: first, 10: second, 11: second, 12: ("NOT_FOUND", None, None, None, None)}
    refs = {x.lookup_id: (x.status, x.resolved_ref, x.commit_sha) for x in jobs.resolve_refs(spark, folder).collect()}
    assert [refs[i] for i in (0, 5, 7, 13, 14, 92)] == [
        ("OK", "refs/heads/main", SECOND), ("OK", "refs/tags/v1", ROOT), ("OK", None, SECOND), ("OK", "refs/tags/v1", ROOT),
        ("NOT_FOUND", None, None), ("NOT_FOUND", None, None),
    ]
    assert rows(jobs.list_branches(spark, folder)) == [
        (15, "r", "OK", "main", SECOND), (15, "r", "OK", "old", ROOT), (91, "lost", "NOT_FOUND", None, None),
    ]


def test_staged_blobs_are_the_new_contents(spark, folder):
    assert set(rows(jobs.stage_blobs(spark, folder))) == {(sha(b"new"), 3), (sha(b"more"), 4)}

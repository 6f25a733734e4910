"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from verso.operators.oracles import ORACLES
from verso.plans import jobs

TABLES = ("repos", "refs", "commits", "file_changes", "blobs", "pull_requests", "data_payloads", "catalog_responses")


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(ORACLES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == want

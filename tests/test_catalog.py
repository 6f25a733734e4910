"""Catalog resolution against hand-made responses and a plain-Python walk of the real tables."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from verso.operators import catalog
from verso.sources.tables import SCHEMAS, read_table

from .python_models import resolve, date_ok

T0 = dt.datetime(2024, 1, 1)


def _responses(spark, bodies):
    data = [(f"https://catalog.example/{i}", T0, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(data, SCHEMAS["catalog_responses"])


def _res(*items):
    import json

    return json.dumps({"help": "x", "success": True, "result": {"resources": list(items)}})


def test_documented_cases(spark):
    one_csv = _res(
        {"url": "https://files.example/a.json"},
        {"url": "https://files.example/b.csv", "data_last_updated": "2031-5-6"},
        {"url": "https://files.example/c.geojson"},
    )
    no_csv = _res({"url": "https://files.example/a.json"}, {"url": "https://files.example/c.geojson"})
    two_csv = _res(
        {"url": "https://files.example/a.json"},
        {"url": "https://files.example/b.csv", "data_last_updated": "2031-5-6"},
        {"url": "https://files.example/d.csv", "data_last_updated": "2031-5-7", "format": ""},
    )
    bad_date = _res(
        {"url": "https://files.example/a.json"},
        {"url": "https://files.example/b.csv", "data_last_updated": "6 May 2031"},
    )
    df = _responses(spark, [(200, one_csv), (200, no_csv), (200, two_csv), (200, bad_date), (400, "")])
    got = {r.source_url[-1]: tuple(r)[2:] for r in catalog.resolve_sources(df).collect()}
    assert got["0"] == ("OK", "https://files.example/b.csv", "2031-5-6", 1)
    assert got["1"] == ("NO_CSV", None, None, 0)
    assert got["2"] == ("MULTIPLE_CSV", None, None, 2)
    assert got["3"] == ("INVALID_DATE", None, None, 0)
    assert got["4"] == ("SOURCE_ERROR", None, None, None)


def test_first_problem_wins(spark):
    # A null url before a bad date is a source error; a number date is a source error.
    cases = [
        _res({"url": None}, {"url": "x.csv", "data_last_updated": "bad"}),
        _res({"url": "x.csv", "data_last_updated": "bad"}, {"url": None}),
        _res({"url": "x.csv", "data_last_updated": 20240101}),
        _res({"url": "x.csv", "data_last_updated": 0}),
        _res({"url": "x.csv", "data_last_updated": True}),
        _res({"url": "x.csv", "data_last_updated": False}),
        _res(5),
        _res(),
        _res({"url": "x.CSV", "data_last_updated": "bad"}, {"url": "y.csv?download=true"}),
    ]
    got = [r.status for r in catalog.resolve_sources(_responses(spark, [(200, c) for c in cases])).orderBy("source_url").collect()]
    want = ["SOURCE_ERROR", "INVALID_DATE", "SOURCE_ERROR", "INVALID_DATE", "SOURCE_ERROR", "INVALID_DATE", "SOURCE_ERROR", "NO_CSV", "NO_CSV"]
    order = sorted(range(len(cases)), key=lambda i: f"https://catalog.example/{i}")
    assert got == [want[i] for i in order]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1999-12-31", True), ("0000-0-0", True), ("2031-7-09", True), ("8888-99-99", True),
        (" \t2031-7-09\r\n", True), ("\u00a02031-7-9\u3000", True), ("\ufeff2031-7-9", True), ("2031-7-9\u0085", False),
        ("31-07-2009", False), ("2031-07", False), ("2031-007-09", False), ("2031-7-9Z", False), ("2031 -7-9", False),
        ("\u0662\u0660\u0663\u0661-7-9", False), ("July 2031", False), ("", False), (None, False),
    ],
)
def test_date_shapes(spark, value, expected):
    body = _res({"url": "x.csv", "data_last_updated": value})
    row = catalog.validate_dates(_responses(spark, [(200, body)])).collect()[0]
    assert row.is_valid is expected
    assert date_ok(value) is expected


def test_resolution_matches_python_walk(spark, medium):
    table = pq.read_table(f"{medium}/catalog_responses.parquet").to_pylist()
    expected = {(r["source_url"], r["fetched_at"]): resolve(r["http_status"], r["body"]) for r in table}
    got = {
        (r.source_url, r.fetched_at): (r.status, r.download_url, r.published_date, r.csv_count)
        for r in catalog.resolve_sources(read_table(spark, medium, "catalog_responses", dedupe=False)).collect()
    }
    assert got == expected


def test_numeric_dates_are_found_by_plain_text_first():
    field = '"data_last_updated"'
    assert catalog.NUMERIC_DATE.startswith(field)
    assert re.search(catalog.NUMERIC_DATE, f'{{{field}: 1.50}}').group(1) == "1.50"
    assert re.search(catalog.NUMERIC_DATE, f'\\{field}: 7,') is None

"""Records of published data files and the feed of their changes, on made-up CSV texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from verso.functions.csv_records import split_records
from verso.operators import datasets as D
from verso.operators.history import Ancestry
from verso.sources.tables import SCHEMAS

from .builders import T0, history, person, sha
from .conftest import rows


def slow_split(text: str) -> list[list[str]] | None:
    """The same rules, one character at a time."""
    records, record, at = [], [], 0
    while True:
        start, quoted, value = at, text[at : at + 1] == '"', ""
        if quoted:
            at += 1
            while True:
                if at >= len(text):
                    return None
                if text[at] != '"':
                    value, at = value + text[at], at + 1
                elif text[at + 1 : at + 2] == '"':
                    value, at = value + '"', at + 2
                else:
                    at += 1
                    break
        else:
            while at < len(text) and text[at] not in ',\n"' and text[at : at + 2] != "\r\n":
                value, at = value + text[at], at + 1
        record.append(value)
        end = next((e for e in (",", "\n", "\r\n") if text.startswith(e, at)), None)
        if end is None and at < len(text):
            return None
        if end != ",":
            if len(record) > 1 or at > start:
                records.append(record)
            record = []
        if end is None:
            return records
        at += len(end)


def test_records_of_random_texts():
    r = random.Random(1)
    refused = 0
    for _ in range(60_000):
        text = "".join(r.choice(['"', '"', ",", "\n", "\r\n", "\r", "a", '""', ',"', '",', '"\n"']) for _ in range(r.randint(0, 9)))
        assert split_records(text) == slow_split(text), repr(text)
        refused += split_records(text) is None
    assert 10_000 < refused < 55_000


def _published(spark, versions: list[dict[str, bytes | None]], missing: tuple[bytes, ...] = ()):
    """One branch with a commit per version of its files; some contents are not stored."""
    h = history(spark, {"README": b"x"})
    commits, changes, blobs, parent = [], [], {}, "c" * 40
    for n, files in enumerate(versions):
        commits.append((f"{n:040}", "acme/data", parent, n + 2, "m", person("a"), person("a")))
        parent = f"{n:040}"
        changes += [("acme/data", parent, p, "100644", None if b is None else sha(b)) for p, b in files.items()]
        blobs |= {sha(b): (sha(b), len(b), b) for b in files.values() if b is not None and b not in missing}
    mk = lambda name, values: spark.createDataFrame(values, SCHEMAS[name])
    h = h.add(commits=mk("commits", commits), file_changes=mk("file_changes", changes), blobs=mk("blobs", list(blobs.values())),
              refs=mk("refs", [("acme/data", "refs/heads/main", parent, T0)]))
    targets = mk("ingest_targets", [
        (1, "u", "acme/data", "main", "d", "v_", "$filename"), (2, "u", "acme/data", "main", "d", "", "$filename"),
        (3, "u", "acme/data", "gone", "d", "v_", "$filename"),
    ])
    return D.parse_data_files(h, D.live_data_files(h, Ancestry.of(h), targets))


def test_records_of_live_files(spark):
    parsed = _published(spark, [
        {"d/v_2024_1_2.csv": b"\xef\xbb\xbfid,name\r\n1,\"a,\nb\"\n\n1\n", "d/v_old.csv": b"id\n1\n", "d/sub/v_1.csv": b"a\nb\n"},
        {"d/v_bad.csv": b'a"b\n1\n', "d/v_lost.csv": b"a\nlost\n", "d/v_none.csv": b"", "d/v_old.csv": None, "d/v_.txt": b"a\nb\n"},
        {"d/w.csv": b"h\n\xff\n"},
    ], missing=(b"a\nlost\n",)).cache()
    records = parsed.where("kind = 'RECORD'").select("target_id", "path", "version", "row_no", "columns", "fields")
    first = [("d/v_2024_1_2.csv", 1, ["id", "name"], ["1", "a,\nb"]), ("d/v_2024_1_2.csv", 2, ["id", "name"], ["1"])]
    expected = [(t, p, v, n, c, f) for t, v in ((1, "2024-1-2"), (2, "v-2024-1-2")) for p, n, c, f in first]
    assert rows(records) == sorted([*expected, (2, "d/w.csv", "w", 1, ["h"], ["�"])], key=str)
    others = parsed.where("target_id = 1 AND kind <> 'RECORD'").select("path", "kind")
    assert rows(others) == [("d/v_2024_1_2.csv", "FILE"), ("d/v_bad.csv", "MALFORMED"), ("d/v_lost.csv", "MISSING_BLOB"), ("d/v_none.csv", "FILE")]


def test_change_feed_adds_up_to_the_last_file(spark):
    r = random.Random(7)
    # Headers and the order of records differ between versions, and some files hold none.
    files = [[r.choice("abcd") + "," + r.choice("xy") for _ in range(r.choice([0, 3, 9, 9]))] for _ in range(12)]
    names = [f"d/v_{r.randrange(10**6)}.csv" for _ in files]
    texts = ["\n".join([f"h{i},k", *f]).encode() for i, f in enumerate(files)]
    feed = D.change_feed(_published(spark, [{n: t} for n, t in zip(names, texts)])).where("target_id = 1").collect()
    expected, before, previous = set(), Counter(), None
    for name, records in zip(names, files):
        now = Counter(records)
        expected |= {(name, previous, rec, now[rec] - before[rec]) for rec in now | before if now[rec] != before[rec]}
        before, previous = now, name
    assert {(x.path, x.previous_path, ",".join(x.fields), x.copies) for x in feed} == expected
    assert len(feed) == len(expected)


def test_files_set_by_one_commit_follow_each_other_by_path(spark):
    feed = D.change_feed(_published(spark, [{"d/v_b.csv": b"h\n1\n2\n", "d/v_a.csv": b"h\n1\n1\n"}])).where("target_id = 1")
    assert rows(feed.select("path", "previous_path", "fields", "copies")) == [
        ("d/v_a.csv", None, ["1"], 2), ("d/v_b.csv", "d/v_a.csv", ["1"], -1), ("d/v_b.csv", "d/v_a.csv", ["2"], 1),
    ]


def _type(values: list[str]) -> str | None:
    shapes = [("integer", r"-?[0-9]+"), ("number", r"-?[0-9]+(\.[0-9]+)?"), ("date", r"\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*"), ("text", r"(?s:.*)")]
    return next(name for name, shape in shapes if all(re.fullmatch(shape, v) for v in values)) if values else None


def _profile(records: list[list[str]]) -> list[tuple]:
    """The profile of one file, column by column."""
    if not records:
        return []
    (header, *rest), out = records, []
    for at in range(max(map(len, records))):
        values = [r[at] for r in rest if r[at : at + 1] not in ([], [""])]
        kind = _type(values)
        numbers = [float(v) for v in values] if kind in ("integer", "number") else [None]
        name = header[at] if at < len(header) else None
        out.append((at + 1, name, len(rest), len(rest) - len(values), len(set(values)), kind, min(numbers), max(numbers)))
    return out


def _random_files(seed: int) -> dict[str, list[list[str]]]:
    """Made-up files with ragged records, repeated and missing column names and mixed types; one is empty, one only a header."""
    r = random.Random(seed)
    kinds = [["1", "-20", "007", ""], ["1", "2.50", "-0.5"], ["2024-1-2", " 2024-01-02 "], ["a", "1", "1.", "+1", "-", "１", "1\n"], [""]]
    files = {}
    for n in range(14):
        header = [r.choice(["id", "id", "name", "Name", "day", ""]) for _ in range(r.randint(2, 5))]
        columns = [r.choice(kinds) for _ in range(6)]
        files[f"d/v_{n:02}.csv"] = [header, *([r.choice(c) for c in columns[: r.randint(2, 6)]] for _ in range(r.choice([1, 4, 9])))]
    files["d/v_05.csv"], files["d/v_09.csv"] = [], [["id", "day"]]
    return files


def _csv(records: list[list[str]]) -> bytes:
    return "\n".join(",".join(f'"{x}"' for x in r) for r in records).encode()


def test_column_profiles_and_schema_changes(spark):
    files = _random_files(3)
    parsed = _published(spark, [{**{p: _csv(f) for p, f in files.items()}, "d/v_bad.csv": b'a"b'}]).where("target_id = 1").cache()
    profiles = {p: _profile(f) for p, f in files.items()}
    assert rows(D.profile_columns(parsed)) == sorted(((1, p, *c) for p, cs in profiles.items() for c in cs), key=lambda t: tuple((x is None, str(x)) for x in t))

    def named(path):
        seen, out = Counter(), {}
        for position, name, *_, kind, _, _ in profiles[path]:
            if name is not None:
                seen[name] += 1
                out[name, seen[name]] = (position, kind)
        return out

    expected = set()
    for previous, path in zip(files, list(files)[1:]):
        old, new = named(previous), named(path)
        for key in old | new:
            (p0, t0), (p1, t1) = old.get(key, (None, None)), new.get(key, (None, None))
            if p0 != p1 or (t0 and t1 and t0 != t1):
                expected.add((1, path, previous, *key, p0, p1, t0, t1))
    found = [tuple(x) for x in D.schema_changes(parsed).collect()]
    assert set(found) == expected and len(found) == len(expected) > 20

"""Removal and grouping of repeated text, against brute force over a made-up corpus."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import WORD, lower, made_up_texts, table
from verso.llm import byte_dedup, shingle_join
from verso.llm.byte_dedup import drop_repeated_bytes, repeated_windows
from verso.llm.components import components
from verso.llm.exact_dedup import exact_duplicates
from verso.llm.line_dedup import drop_boilerplate
from verso.llm.passage_dedup import drop_repeated_passages
from verso.llm.shingle_join import near_duplicates


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_up_texts()).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in sorted(docs.collect())}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, pick):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = by_id(exact_duplicates(docs, keep))
    assert len(found) == len(texts)
    for i, t in texts.items():
        best = pick(groups[t])
        digest = hashlib.sha256(t.encode()).hexdigest()
        assert tuple(found[i]) == (i, best, len(groups[t]), i == best, digest)


def _earlier(items: dict, size: int) -> dict:
    """Positions of each sequence that a window with an earlier equal covers."""
    seen, gone = set(), {}
    for i, x in items.items():
        gone[i] = set()
        for k in range(len(x) - size + 1):
            window = x[k : k + size]
            if window in seen:
                gone[i].update(range(k, k + size))
            seen.add(window)
    return gone


def test_repeated_passages(docs, texts):
    words = {i: tuple(WORD.findall(t)) for i, t in texts.items()}
    gone, found = _earlier(words, 8), by_id(drop_repeated_passages(docs, window=8))
    assert any(gone.values()) and len(found) == len(texts)
    for i, w in words.items():
        kept = " ".join(x for k, x in enumerate(w) if k not in gone[i])
        assert tuple(found[i]) == (i, len(w), len(gone[i]), kept)


def test_repeated_bytes(docs, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    gone, found = _earlier(raw, 100), by_id(drop_repeated_bytes(docs, length=100))
    assert any(gone.values()) and len(found) == len(texts)
    for i, t in raw.items():
        spans = sum(k - 1 not in gone[i] for k in gone[i])
        kept = bytes(x for k, x in enumerate(t) if k not in gone[i])
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (
            len(t), len(gone[i]), spans, kept)


def test_only_recurring_text_is_sorted(monkeypatch):
    r = random.Random(3)
    noise = lambda n: bytes(r.choices(b"abcdefgh ", k=n))
    passage, sorted_sizes = noise(130), []
    suffix_order = byte_dedup.suffix_order
    monkeypatch.setattr(byte_dedup, "suffix_order", lambda s, depth: sorted_sizes.append(len(s)) or suffix_order(s, depth))
    around = [bytes([128 + i]) for i in range(50)]  # no two copies go on alike
    pieces = [noise(110) + x + passage + x + noise(i) for i, x in enumerate(around)] + [noise(500) for _ in range(50)]
    start, end = repeated_windows(pieces, 100)
    at = np.cumsum([0, *map(len, pieces)])
    assert sorted(zip(start, end)) == [(at[i] + 111, at[i] + 241) for i in range(1, 50)]
    assert sum(sorted_sizes) < 200


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = by_id(near_duplicates(docs))
    assert len(set(label.values())) < len(set(texts.values()))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("size", [10_000, 70])
def test_near_copies_return_fewer_links_than_pairs(spark, size):
    # Made up: 200 copies of one text with a word changed in each, all still apart, and one unlike them.
    words = [f"word{k}" for k in range(100)]
    texts = [" ".join([*words[: i // 2], f"edit{i}", *words[i // 2 + 1 :]]) for i in range(200)]
    texts.append(" ".join(f"other{k}" for k in range(100)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = shingle_join._signatures(docs, 5).withColumnRenamed("doc_id", "id").cache()
    members = signed.selectExpr("explode(keys) AS key", "id", "id AS component", "n_shingles")
    undecided = shingle_join._undecided_in_tiles(members, signed.select("id", "bits"), 75, size)
    links = shingle_join._links_between(undecided, shingle_join._sets(docs, docs.select("doc_id"), 5), 75).cache()
    assert dict(components(links).collect()) == {i: 0 for i in range(200)}
    assert links.distinct().count() < 200 * 199 / 2 / 4
    assert links.count() < members.count() or size < 200


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7)], "a long, b long")
    assert dict(components(edges).collect()) == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}


def test_boilerplate_needs_many_sites_and_bodies(spark):
    # Made up: a notice on 12 sites, and one article copied to 12 sites.
    rows = [(i, f"story {i} has a body of its own\n Accept all cookies \nend {i}", f"s{i}") for i in range(12)]
    rows += [(20 + i, "an article that many sites have copied\nits second line", f"s{i}") for i in range(12)]
    rows += [(90, None, "s1"), (91, "", None), (92, "Accept all cookies", None)]
    found = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10))
    assert tuple(found[3]) == (3, 3, 1, "story 3 has a body of its own\nend 3")
    assert found[25].n_removed == 0 and found[25].text == rows[15][1]
    assert [found[i].text for i in (90, 91, 92)] == [None, "", ""]


def test_boilerplate_longer_than_the_text_around_it(spark):
    # Made up: short stories under a long notice, three pages with nothing else, and two articles on 12 sites.
    notice = "We and our partners store cookies on your device " * 8
    article = f"{'an article that many sites have copied ' * 9}\nits second line\n"
    rows = [(i, f"this is story {i}\n{notice}\nshare this", f"s{i}") for i in range(10)]
    rows += [(20 + i, notice, f"t{i}") for i in range(3)]
    rows += [(40 + i, f"{article}site {i}", f"s{i}") for i in range(12)]
    rows += [(60 + i, "an article of a single line", f"s{i}") for i in range(12)]
    found = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10))
    assert [found[i].text for i in (3, 21)] == ["this is story 3", ""]
    assert all(found[i].n_removed == 0 for i in range(40, 72) if i in found)


@pytest.mark.parametrize("notices", [1, 2])
def test_boilerplate_that_recurs_within_sites(spark, notices):
    # Made up: long notices over short stories that all begin alike, and an article copied once, with edits, to every site.
    long = [f"notice {k}: we and our partners store cookies on your device " * 5 for k in range(notices)]
    story = "this is the story that page number with the long name "
    rows = [(10 * s + p, "\n".join([*long, f"{story}{s} {p} tells"]), f"s{s}") for s in range(20) for p in range(10)]
    article = [f"paragraph {k} of an article that many sites have copied from each other" for k in range(4)]
    for s in range(20):
        text = list(article)
        text[s % 4] += f", edited by site {s}"
        rows.append((1000 + s, "\n".join(text), f"s{s}"))
    found = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(found[i].text == f"{story}{i // 10} {i % 10} tells" for i in range(200))
    assert all(found[i].n_removed == 0 for i in range(1000, 1020))


def test_boilerplate_of_random_pages(spark):
    # Made up: sites put some of their notices on every page, and some pages are copies of pages elsewhere.
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    notices = [" ".join(word() for _ in range(r.choice([1, 8, 30]))) for _ in range(12)]
    uses = {s: [n for k, n in enumerate(notices) if r.random() < (0.95 if k % 2 else 0.2)] for s in range(16)}
    pages = []
    for i in range(400):
        own = r.choice(pages)[1] if i > 50 and r.random() < 0.3 else [" ".join(word() for _ in range(r.randint(2, 20))) for _ in range(3)]
        pages.append((i % 16, own))
    rows = [(i, "\n".join([*uses[s], *own]), f"s{s}") for i, (s, own) in enumerate(pages)]
    own_lines = {i: set(own) for i, (_, own) in enumerate(pages)}
    bodies = defaultdict(lambda: defaultdict(set))
    for i, text, site in rows:
        for line in text.split("\n"):
            if line not in own_lines[i]:
                bodies[line][site].add(tuple(sorted(own_lines[i])))
    gone = {line for line, sites in bodies.items() if sum(len(b) > 1 for b in sites.values()) >= 10}
    assert 3 < len(gone) < 12
    found = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    for i, text, _ in rows:
        assert found[i].text == "\n".join(x for x in text.split("\n") if x not in gone)


@pytest.mark.parametrize("operator", [
    exact_duplicates, drop_repeated_passages, drop_repeated_bytes, near_duplicates, drop_boilerplate])
def test_empty_table(docs, operator):
    assert operator(docs.where("false")).collect() == []

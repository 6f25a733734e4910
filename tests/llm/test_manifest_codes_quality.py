"""The dataset manifest, vector codes and quality scores against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verso.llm import quality
from verso.llm.arrays import Texts
from verso.llm.merkle_manifest import check_against_manifest, completion_log, height, position
from verso.llm.queries import dataset_manifest, document_quality, vector_codes
from verso.llm.vector_codes import Codebook, encode_vectors

DOC = "doc_id long, source string, lang string, n_chars long, text string, tree int, leaf string, size int, found int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top digest, and for each leaf the siblings left and right of it on every level."""
    under, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        over, groups = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for i in under[at + k]:
                    paths[i].append((run[:k], run[k + 1 :]))
            over.append(digest(*run))
            groups.append([i for g in under[at : at + 16] for i in g])
        nodes, under = over, groups
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Expected results for rows of (doc_id, source, lang, n_chars, text, text of the copy)."""
    sources: dict = {}
    for *same, text, copy in rows:
        head = [field(v) for v in same]
        sources.setdefault(same[1], []).append((same[0], digest(*head, field(text)), digest(*head, field(copy))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        sources[s].sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        trees.append(plain_tree([m[1] for m in sources[s]]))
    root, above = plain_tree([top for top, _ in trees])
    out = []
    for s, (top, paths), rest in zip(order, trees, above):
        for (doc_id, leaf, found), path in zip(sources[s], paths):
            for left, right in path + rest:
                found = digest(*left, found, *right)
            out.append((doc_id, leaf, top, root, digest(*[x for a, b in path + rest for x in a + b]), found, found == root))
    return out


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 300, 4096])
def test_nodes_stand_where_their_position_says(leaves):
    names = [digest(str(i)) for i in range(leaves)]
    log, level = completion_log(names, height(leaves)), names
    for depth in range(height(leaves) + 1):
        assert [log[position(depth, i, leaves)] for i in range(len(level))] == level
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    assert len(log) == position(height(leaves), 0, leaves) + 1


def test_manifest_of_a_source_over_several_stretches(spark):
    r = random.Random(5)
    rows = [(i, "big", None if i % 7 == 0 else "aa", i % 50, f"Text {i}", f"text {i}" if i % 5 == 0 else f"Text {i}") for i in range(9000)]
    rows += [(20_000 + i, f"é{i % 40}", "b", None, None if i % 3 == 0 else "x" * i, None if i % 3 == 0 else "x" * i) for i in range(700)]
    rows += [(30_000, None, None, None, None, None), (None, None, "a", 1, "no id", "no id")]
    rows += [(30_001, "twice", "a", 1, "same", "same")] * 3 + [(30_001, "twice", "a", 1, "other", "same")]
    rows += [(30_002, "", "a", 1, "", ""), (30_003, "long", "a", 1, "long text " * 500_000, "long text " * 500_000)]
    r.shuffle(rows)
    docs = spark.createDataFrame([(*x[:5], 1, "x", 2, 3, x[5]) for x in rows], DOC + ", copy string").repartition(5)
    assert ordered(check_against_manifest(docs, F.col("copy")).collect()) == ordered(plain_manifest(rows))


def test_manifest_of_little(spark):
    one = spark.createDataFrame([(4, "s", "a", 1, "t")], "doc_id long, source string, lang string, n_chars long, text string")
    assert ordered(check_against_manifest(one).collect()) == plain_manifest([(4, "s", "a", 1, "t", "t")])
    assert check_against_manifest(one.where("false")).collect() == []


def test_manifest_query(spark, odd):
    found = ordered(dataset_manifest(spark, odd).collect())
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("fifth", F.expr("crc32(cast(string(doc_id) AS binary)) % 5 = 0"))
    small = {i: i + 32 for i in range(65, 91)}
    rows = [(d.doc_id, d.source, d.lang, d.n_chars, d.text, d.text.translate(small) if d.text and d.fifth else d.text) for d in docs.collect()]
    assert found == ordered(plain_manifest(rows))


def plain_codes(vectors: list[tuple[int, list[float], int | None]], entries=256) -> dict[int, tuple]:
    vectors = sorted(vectors, key=lambda v: v[0])
    points = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in vectors]).reshape(len(vectors), 4, -1)
    books = [points[:entries, p].tolist() for p in range(4)]

    def nearest(p: int) -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p])) for x in points[:, p].tolist()]

    for _ in range(4):
        for p in range(4):
            drawn: dict = {}
            for (_, i), x in zip(nearest(p), points[:, p].tolist()):
                drawn.setdefault(i, []).append(x)
            for i, xs in drawn.items():
                books[p][i] = [sum(c) // len(xs) for c in zip(*xs)]
    found = list(zip(*[nearest(p) for p in range(4)]))
    error = [sum(d for d, _ in f) for f in found]
    total: dict = {}
    for (_, _, label), e in zip(vectors, error):
        total[label] = total.get(label, 0) + e
    books_hash = digest(",".join(str(x) for b in books for e in b for x in e))
    return {i: ("".join(f"{k:02x}" for _, k in f), e, total[label], books_hash) for (i, _, label), f, e in zip(vectors, found, error)}


def test_vector_codes(spark):
    r = random.Random(3)
    sound = [(i * 3, [r.choice([-1.0, 0.0, 0.5, 1.0]) + r.choice([0.0, r.gauss(0, 0.01)]) for _ in range(8)], r.choice([None, 1, 1, 1, 2])) for i in range(400)]
    odd = [(5001, None, 1), (5002, [], 1), (5003, [0.0] * 7 + [None], 1), (5004, [float("nan")] * 8, 1),
           (5005, [float("-inf")] * 8, None), (5006, [0.5] * 4, 1), (5007, [1e30] * 8, 1)]
    rows = [(*x, "x", 1) for x in sound + odd]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string, vector int").repartition(4)
    assert {x[0]: tuple(x)[1:] for x in encode_vectors(table).collect()} == plain_codes(sound)
    few = [v for v in sound if v[0] < 60]
    assert {x[0]: tuple(x)[1:] for x in encode_vectors(table.where("vec_id < 60")).collect()} == plain_codes(few)
    assert encode_vectors(table.where("vec_id = 5001")).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(table, parts=3)


def test_search_prefers_the_lower_of_equal_entries():
    entries = np.array([[4, 0], [0, 4], [0, -4], [-4, 0], [0, 4], [9, 9]])
    entry, distance = Codebook(entries).nearest(np.array([[0, 0], [0, 5], [-3, 0], [9, 9]]))
    assert entry.tolist() == [0, 1, 3, 5] and distance.tolist() == [16, 1, 1, 0]


def test_vector_query(spark, odd):
    rows = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding is not None]
    expected = plain_codes([(r.vec_id, r.embedding, r.label) for r in rows])
    assert {x[0]: tuple(x)[1:] for x in vector_codes(spark, odd).collect()} == expected


def prose(r: random.Random) -> str:
    return ". ".join(" ".join(r.choice(["river", "stone", "and", "the", "walks", "over"]) for _ in range(9)).capitalize() for _ in range(r.randint(1, 30)))


def junk(r: random.Random) -> str:
    return " ".join(r.choice(["###", "click|", "$$$", "BUY", "menu |"]) for _ in range(r.randint(5, 200)))


def test_quality_of_held_out_texts(spark):
    r = random.Random(2)
    texts = [(i, junk(r) if i % 4 == 0 else prose(r)) for i in range(1200)]
    odd = [(5000, None), (5001, ""), (5002, "\n \n"), (5003, "word " * 1_000_000), (5004, "é")]
    docs = spark.createDataFrame([(*x, 1, 2) for x in texts + odd], "doc_id long, text string, label int, score int").repartition(4).cache()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in texts if i < 600] + [(1, None), (7777, 1)], "doc_id long, quality int")
    trees = quality.train(docs, labels)
    scores = {x.doc_id: x.score for x in quality.score_quality(docs, trees).collect()}
    assert len(scores) == len(texts) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(600, 1200)]) > 0.98
    assert scores[5000] == scores[5001]
    assert {x.score for x in quality.score_quality(docs, quality.train(docs, labels.where("quality IS NULL"))).collect()} == {0.5}
    bounded = quality.score_quality(docs, quality.train(docs, labels, max_docs=200)).collect()
    assert np.mean([(x.score >= 0.5) == (x.doc_id % 4 > 0) for x in bounded if 600 <= x.doc_id < 1200]) > 0.95
    assert quality.score_quality(docs.where("false"), trees).collect() == []


def test_flat_trees_walk_like_nested_ones():
    r = np.random.default_rng(1)
    rows = r.normal(size=(500, 5))
    label = (rows[:, 1] * rows[:, 3] > 0).astype(float)
    trees = quality.grow(rows, label, np.ones(500))

    def walk(row: np.ndarray) -> float:
        total = trees.start
        for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(trees.score(rows), [walk(row) for row in rows])
    assert np.mean((trees.score(rows) > 0.5) == label) > 0.95


def test_statistics_do_not_depend_on_the_block():
    texts = [b"One two, two.\nOne two, two.\n", b"", b"!!! 12 \xc3\xa9t\xc3\xa9", b"word"]
    block = Texts(np.arange(4), np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])))
    alone = [quality.statistics(Texts(np.zeros(1), np.frombuffer(t, np.uint8), np.array([0, len(t)])))[0] for t in texts]
    assert np.allclose(quality.statistics(block), alone)


def test_quality_query(spark, medium):
    found = document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() > 0.9 * found.count()

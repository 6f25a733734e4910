"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cleaned string, component_id int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i}", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def kept(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, ["some text", None, ""])
    assert P.keep_known_languages(spark, docs, "").collect() == docs.collect()


def test_boilerplate_leaves_the_text_of_pages(spark):
    docs = documents(spark, [f"story number {i} is told here\nAccept cookies" for i in range(12)] + ["Accept cookies", None])
    found = P.remove_boilerplate(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == {i: f"story number {i} is told here" for i in range(12)}


def test_one_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(60)]
    docs = documents(spark, [" ".join(words), " ".join([*words[:-1], "other"]), "a text on its own that resembles nothing", None, ""])
    assert set(kept(P.keep_one_of_near_copies(spark, docs, ""))) == {0, 2, 3, 4}


def test_contaminated_documents_go(spark, tmp_path):
    long = " ".join(f"item{i}" for i in range(15))
    items = [(1, long), (2, "Which river is the longest?"), (3, "Yes, it is."), (4, None), (5, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [
        f"before {long} after", "so, which river is the LONGEST of all", "yes it is " * 20, " ".join(long.split()[:9]), None,
    ])
    assert set(kept(P.drop_contaminated(spark, docs, str(tmp_path)))) == {2, 3, 4}


def test_whole_pipeline(spark, tmp_path):
    spark.createDataFrame([(1, "an item that no document repeats at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"story {i} " + " ".join(f"{a}{i}" for a in "abcdefghijkl") for i in range(12)]
    documents(spark, [*texts, texts[0]]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = P.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(12))

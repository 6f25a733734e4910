"""Preparing a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last one returns packed training sequences. ``run`` writes each stage's result
as Parquet and hands what it reads back to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.decontamination import benchmark_matches
from verso.llm.language_id import UNKNOWN, identify, train
from verso.llm.line_dedup import drop_boilerplate
from verso.llm.packing import pack_documents
from verso.llm.shingle_join import near_duplicates
from verso.llm.tokens import tokenizer_json
from verso.session import checkpoint_dir, cut

END_ID = 2
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # runs of letters and digits in lower-case text
SHORTEST_ITEM = 5
MISFIT = 3.0  # natural log: n-grams on average 20 times less likely than in a typical document of the language


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a learned language is recognised, with at least even odds.

    Text in no learned language still resembles one of them most. So it must also fit that language
    about as well as the documents labelled with it do. Where no document has a label, no language is
    known to tell them apart, and all stay.
    """
    model = train(docs)
    if model.languages == [UNKNOWN]:
        return docs
    found = cut(identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id"))
    typical = found.where("lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("fit", 0.5).alias("typical"))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).join(F.broadcast(typical), "lang_pred")
    return docs.join(found.where(F.col("fit") >= F.col("typical") - MISFIT), "doc_id", "left_semi")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; one made of nothing else goes."""
    cleaned = drop_boilerplate(docs).where("trim(text) <> ''").select("doc_id", "text")
    return docs.drop("text").join(cleaned, "doc_id").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = near_duplicates(docs).where("component_id = doc_id")
    return docs.join(first, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item for ten words, nor a shorter one in full.

    Items of fewer than five words say nothing about where a text comes from and are left out.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    telling = benchmark.where(F.regexp_count(F.lower("text"), F.lit(WORD)) >= SHORTEST_ITEM)
    clean = benchmark_matches(docs, telling).where("n_hit = 0")
    return docs.join(clean, "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", remove_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    out = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, out, tables_dir).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        out = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
    return out

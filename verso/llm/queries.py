"""Jobs over a folder of tables: each applies one operator to every row of ``documents``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.byte_dedup import drop_repeated_bytes
from verso.llm.decontamination import benchmark_matches
from verso.llm.exact_dedup import exact_duplicates as _exact_duplicates
from verso.llm.language_id import fold, identify, train
from verso.llm.language_model import score_documents
from verso.llm.line_dedup import drop_boilerplate
from verso.llm.merkle_manifest import check_against_manifest
from verso.llm.packing import pack_documents
from verso.llm.passage_dedup import drop_repeated_passages
from verso.llm.quality import score_quality
from verso.llm.quality import train as train_quality
from verso.llm.shingle_join import near_duplicates
from verso.llm.token_files import document_index, write_token_files
from verso.llm.tokens import tokenizer_json
from verso.llm.vector_codes import encode_vectors
from verso.session import checkpoint_dir

END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts; the copy with the largest id stays."""
    return _exact_duplicates(documents(spark, tables_dir), keep="largest")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into random-access files and index them from those files."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, tables_dir), path, tokenizer_json("word_bpe_49k.json"), END_ID)
    return document_index(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"), END_ID)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    found = benchmark_matches(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sites share."""
    return drop_boilerplate(documents(spark, tables_dir))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of twenty or more words that occur earlier."""
    found = drop_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without strings of a hundred or more bytes that occur earlier."""
    found = drop_repeated_bytes(documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(documents(spark, tables_dir))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = fold(F.col("doc_id"), 7) == 2
    found = score_documents(docs, docs.where(~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents, checked against a copy in which a fifth of the texts lost their capitals."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return check_against_manifest(documents(spark, tables_dir), F.when(fold(F.col("doc_id"), 5) == 0, lowered).otherwise(F.col("text")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of four bytes for all vectors, with what the coding loses per vector and label."""
    return encode_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

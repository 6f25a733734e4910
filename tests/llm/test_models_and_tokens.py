"""Contamination, languages, language-model scores, token files and packing."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from tests.conftest import tables_dir
from tests.llm.corpus import LETTERS, WORD, lower, made_up_texts, table
from verso.llm import language_model
from verso.llm.arrays import blocks, text_block
from verso.llm.decontamination import benchmark_matches
from verso.llm.direct_codes import DirectCodes, encode
from verso.llm.language_id import identify, train
from verso.llm.language_model import CLASSES, FEATURES, score_documents
from verso.llm.packing import pack_documents, plan_sequences
from verso.llm.token_files import SHARD_SCHEMA, TokenShard, document_index, write_token_files
from verso.llm.tokens import Encoder, tokenizer_json


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_up_texts()).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in sorted(docs.collect())}


@pytest.mark.parametrize("items_at_once", [100, 3])
def test_benchmark_matches(spark, docs, texts, items_at_once):
    long = [t for t in texts.values() if len(t) > 200]
    items = [(1, long[0][20:150]), (2, long[1].upper()), (3, long[0][20:150]), (4, "two WORDS"), (5, None), (6, "!"), (None, "one")]
    found = {r.doc_id: r for r in benchmark_matches(
        docs, spark.createDataFrame(items, "item_id long, text string"), items_at_once=items_at_once).collect()}
    windows = defaultdict(set)
    for i, t in items:
        w = LETTERS.findall(lower(t or ""))
        for k in range(max(len(w) - 9, 1) if w and i else 0):
            windows[tuple(w[k : k + 10])].add(i)
    assert len(found) == len(texts)
    for i, t in texts.items():
        w, hit, ids = LETTERS.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    ids |= own
                    hit.update(range(k, k + size))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(w), len(hit), sorted(ids))
        inside = [x for s in found[i].spans for x in LETTERS.findall(lower(t.encode()[s.start : s.end].decode()))]
        assert inside == [x for k, x in enumerate(w) if k in hit]


def test_languages(spark):
    # Made up: two languages with their own letters; every third document is held out.
    words = {"xx": "kala miro tavo", "yy": "ζeta ñuro þing"}
    rows = [(i, " ".join(words[x].split()[(i + k) % 3] for k in range(1 + i % 7)), x) for i in range(60) for x in ("xx", "yy")]
    rows = [(2 * i + (x == "yy"), t, x) for i, t, x in rows]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "xx"), (902, "kala", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(docs, train(docs.where("doc_id % 3 <> 0"))).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows if i % 3 == 0)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = docs.where("false")
    assert identify(empty, train(empty)).collect() == []


def test_texts_in_no_learned_language_go(spark):
    clean = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    # Texts in other languages, and made-up ones of random letters.
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 9)))
    other = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "人人生而自由,在尊严和权利上一律平等。", *(" ".join(word() for _ in range(40)) for _ in range(50))]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(other)], clean.schema)
    kept = {x.doc_id for x in keep_known_languages(spark, clean.unionAll(added), "").collect()}
    lettered = {x.doc_id for x in clean.collect() if any(c.isalpha() for c in x.text or "")}
    assert kept == lettered


def test_language_model(docs, texts):
    training = docs.where("doc_id % 5 <> 0")
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    counts = Counter(x for i, t in tokens.items() if i % 5 for x in t)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(docs, training).collect()}
    for i, t in tokens.items():
        base = sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in t)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(x in counts for x in t), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    held_out = [r for i, r in found.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert len(score_documents(docs, docs.where("false")).collect()) == len(texts)


def test_every_token_trains_the_weights(monkeypatch):
    used = []
    monkeypatch.setattr(language_model.Model, "exponents", lambda self, rows, weights: used.append(rows) or np.zeros((rows.shape[1], CLASSES)))
    none = np.zeros(0, np.uint64)
    model = language_model.Model(0, 0, none, none, none, none, none, none)
    (block,) = blocks([pa.record_batch([pa.array([1]), pa.array(["one two three " * 100])], names=["doc_id", "text"])])
    state = np.zeros((FEATURES, CLASSES)), np.zeros(FEATURES), np.zeros(FEATURES)
    for turn in range(2):
        language_model._descend(model, *state, block, turn, 2)
    assert sum(rows.shape[1] for rows in used) == 301 and state[1].sum() == 3 * 301


def test_direct_codes_read_any_value():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, *range(300)] * 5, dtype=np.uint32)
    codes = DirectCodes(encode(values))
    at = np.random.default_rng(0).integers(0, len(values), 500)
    assert (codes.at(at) == values[at]).all() and (codes.range(0, len(values)) == values).all()
    assert len(DirectCodes(encode(values[:0]))) == 0


def _ids(name: str, texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_json("word_bpe_49k.json"), end_id=2)
    ids, at = _ids("word_bpe_49k.json", texts), 0
    for row in sorted(document_index(spark, str(tmp_path / "ids")).collect()):
        own = ids.pop(row.doc_id)
        assert tuple(row)[1:] == (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        at += len(own)
    assert not ids
    shard = TokenShard(bytes(spark.read.schema(SHARD_SCHEMA).parquet(str(tmp_path / "ids")).first().payload))
    some = int(shard.ids[0])
    assert shard.tokens(some, 0, 3).tolist() == _ids("word_bpe_49k.json", {some: texts[some]})[some][:3]


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_strings_of_special_tokens(name, spaces):
    # Made up: special tokens spelled out in texts, cut off at their ends, and split over two of them.
    texts = ["one <|endoftext|> two", "x<|endoftext|><|startoftext|>y", "<|endof", "text|> <|EndOfText|>", "plain words", "", "<|endoftext|>"]
    ids, first = Encoder(tokenizer_json(name), 2, spaces).encode(text_block(pa.array(range(len(texts))), pa.array(texts)))
    expected = _ids(name, dict(enumerate(texts)))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == list(expected.values())


def test_packing_keeps_every_token(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=2, capacity=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in _ids("byte_bpe_50k.json", texts).items():
        at = 0
        for k, p in enumerate(sorted(pieces[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == 64)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(docs.where("false"), tokenizer_json("byte_bpe_50k.json"), end_id=2).collect() == []


def test_patterns_fill_sequences():
    histogram = np.zeros(1025, dtype=np.int64)
    histogram[1:1025] = np.random.default_rng(3).integers(0, 400, 1024) * np.linspace(1.5, 0.5, 1024)
    plan = plan_sequences(histogram, 1024)
    used = np.zeros(1025, dtype=np.int64)
    for parts, times in plan:
        assert sum(parts) <= 1024
        np.add.at(used, list(parts), times)
    assert (used == histogram).all()
    # No two lengths over half a sequence fit into one.
    least = max(int((histogram * np.arange(1025)).sum()) / 1024, int(histogram[513:].sum()))
    assert sum(times for _, times in plan) <= 1.005 * least


def test_language_counts_reach_the_driver_once(spark, monkeypatch):
    rows = [(i, text, lang) for i in range(60) for text, lang in [("der hund und die katze", "de"), ("the dog and the cat", "en")]]
    docs, sent = spark.createDataFrame(rows, "doc_id long, text string, lang string"), []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: sent.append(collect(df)) or sent[-1])
    model = train(docs)
    assert model.languages == ["de", "en"] and np.allclose(np.exp(model.log_prior), 0.5)
    assert [len(x) for x in sent if x and "counts" in x[0]] == [2]

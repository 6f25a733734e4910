"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verso.llm.arrays import Texts, blocks

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
UNKNOWN = "und"
TASKS = 16  # that count the training sample; each gives one row per language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _grams(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of a block, one row per size; character offsets; letters per document.

    Runs of other characters count as blanks. Grams that cross documents get the bucket ``BUCKETS``.
    """
    lead = (block.data & 0xC0) != 0x80
    chars = np.append(0, np.cumsum(lead))[block.offsets]
    text = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = _letters()[text]
    n_letters = np.diff(np.append(0, np.cumsum(symbols > 0))[chars])
    out = np.full((len(SIZES), len(symbols)), BUCKETS, dtype=np.int32)
    gram = symbols
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + symbols[size - 1 :]
        if size in SIZES and len(gram):
            row = out[SIZES.index(size)]
            row[: len(gram)] = (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)
            for back in range(1, size):
                edge = chars[1:] - back
                row[edge[edge >= 0]] = BUCKETS
    return out, chars, n_letters


@dataclass
class LanguageModel:
    """Languages and the log-probability of each n-gram bucket in each of them."""

    languages: list[str]
    log_prob: np.ndarray  # (BUCKETS + 1, languages); the last row is zero
    log_prior: np.ndarray

    def score(self, block: Texts) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Best language of each document, its posterior probability and the mean log-probability of an n-gram in it."""
        grams, chars, n_letters = _grams(block)
        total = np.tile(self.log_prior, (len(block), 1))
        full = np.flatnonzero(np.diff(chars))
        blank, lettered = np.zeros(len(block)), np.zeros(len(block))  # n-grams without a letter have bucket 0
        for row in grams:
            if len(full):
                total[full] += np.add.reduceat(self.log_prob[row], chars[full], axis=0)
                blank[full] += np.add.reduceat(row == 0, chars[full], dtype=np.int64)
                lettered[full] += np.add.reduceat((row > 0) & (row < BUCKETS), chars[full], dtype=np.int64)
        fit = (total - self.log_prior - blank[:, None] * self.log_prob[0]) / np.maximum(lettered, 1)[:, None]
        total -= total.max(axis=1, keepdims=True)
        share = np.exp(total)
        share /= share.sum(axis=1, keepdims=True)
        best = np.argmax(share, axis=1)
        known = n_letters > 0
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        at = np.arange(len(best)), best
        return names, np.where(known, share[at], 0.0), np.where(lettered > 0, fit[at], 0.0)


def train(labelled: DataFrame, max_docs: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on a sample of about ``max_docs`` documents that have both ``text`` and ``lang``.

    The sample is chosen by a hash of ``doc_id``, so it is the same in every run. Counting happens
    in Spark; one row of counts per language reaches the driver.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    total = labelled.where("lang IS NOT NULL").count()
    if total > max_docs:
        share = int(max_docs / total * (1 << 30))
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                own = batch.filter(pa.compute.equal(langs, lang))
                docs[lang] = docs.get(lang, 0) + own.num_rows
                for block in blocks([own]):
                    found = np.bincount(_grams(block)[0].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                    sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            yield pa.record_batch(
                [pa.array([lang]), pa.array([docs[lang]]), pa.array([found.astype("<i8").tobytes()])],
                names=["lang", "docs", "counts"],
            )

    def add_up(table: pa.Table) -> pa.Table:
        found = sum(np.frombuffer(x.as_buffer(), "<i8") for x in table.column("counts"))
        return pa.table({"lang": table.column("lang")[:1], "docs": [pa.compute.sum(table.column("docs")).as_py()], "counts": [found.tobytes()]})

    schema = "lang string, docs long, counts binary"
    found = usable.repartition(TASKS).mapInArrow(count, schema).groupBy("lang").applyInArrow(add_up, schema).collect()
    counts = {row["lang"]: np.frombuffer(row["counts"], "<i8") for row in found}
    docs = {row["lang"]: row["docs"] for row in found}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1))
    seen = np.stack([counts[x] for x in languages], axis=1) + smoothing
    log_prob = np.vstack([np.log(seen / seen.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32)
    prior = np.array([docs[x] for x in languages], dtype=float)
    return LanguageModel(languages, log_prob, np.log(prior / prior.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and ``score`` (0 to 1) for every ``doc_id`` from its whole ``text`` alone.

    The score only compares the learned languages with each other. How well the text fits the best of
    them is in ``fit``, the mean natural log-probability of its n-grams with letters (0 where it has none).
    A text that is null or has no letter gets ``und`` and score 0. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=1 << 20):
            names, score, fit = shared.value.score(block)
            yield pa.record_batch([pa.array(block.ids), pa.array(names, pa.string()), pa.array(score), pa.array(fit)],
                                  names=["doc_id", "lang_pred", "score", "fit"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, fit double")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))

"""A quality score for documents from boosted trees over plain statistics of their text.

Trees are grown on histograms: each statistic is cut into bins, and a split is chosen from the sums of
gradients per bin. All trees have the same depth and lie in flat arrays, so a whole block of documents
walks down them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.llm.arrays import BASE, NOT_SPACE, Texts, Words, blocks, find_words, hash_words, mix

BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
SMOOTHING = 1.0  # added to the sum of second derivatives of each leaf


def _bytes(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


NOT_LINE_END = ~_bytes((0x0A, 0x0A))
LOWER_CASE, UPPER_CASE, DIGITS = _bytes((0x61, 0x7A)), _bytes((0x41, 0x5A)), _bytes((0x30, 0x39))
LETTERS = LOWER_CASE | UPPER_CASE | _bytes((0x80, 0xFF))
STOPS = np.isin(np.arange(256), list(b".!?"))
MARKS = np.isin(np.arange(256), list(b",;:'\"()-"))
SYMBOLS = ~(LETTERS | DIGITS | STOPS | MARKS | _bytes((0x00, 0x20), (0x7F, 0x7F)))


def _share_of_repeats(block: Texts, items: Words) -> np.ndarray:
    """Share of each document's words or lines that stand in it earlier too."""
    doc = items.doc_of()
    # The document is part of the hash, so that equal words of two documents differ.
    _, at = np.unique(mix(hash_words(block.data, items) + doc.astype(np.uint64) * BASE), return_index=True)
    return 1 - np.bincount(doc[at], minlength=len(block)) / np.maximum(items.counts, 1)


def statistics(block: Texts) -> np.ndarray:
    """One row of statistics per document, over its whole text; an empty text has zeros."""
    data, offsets = block.data, block.offsets
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[offsets]) / size

    words, lines = find_words(block), find_words(block, NOT_LINE_END)
    n_words, n_lines, doc = np.maximum(words.counts, 1), np.maximum(lines.counts, 1), words.doc_of()
    length = (words.ends - words.starts).astype(float)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, len(block)) / n_words

    heads, tails = data[words.starts], data[words.ends - 1]
    mean_length = mean(length)
    same = np.zeros(len(data), bool)
    same[1:] = data[1:] == data[:-1]
    return np.stack([
        np.log1p(np.diff(offsets)), np.log1p(words.counts), np.log1p(lines.counts), words.counts / n_lines,
        *(share(table[data]) for table in (LOWER_CASE, UPPER_CASE, DIGITS, STOPS, MARKS, SYMBOLS, _bytes((0x80, 0xFF)))),
        share(same & NOT_SPACE[data]), share(~NOT_SPACE[data]),
        mean_length, np.sqrt(np.maximum(mean(length**2) - mean_length**2, 0)), mean(length > 12), mean(length == 1),
        mean(UPPER_CASE[heads]), mean(STOPS[tails]), mean(SYMBOLS[tails]), mean(~LETTERS[heads] & ~LETTERS[tails]),
        _share_of_repeats(block, words), _share_of_repeats(block, lines),
    ], axis=1)


@dataclass
class Trees:
    """Trees of equal depth, node by node: the children of node i are 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # a larger value goes right
    leaf: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


NO_TREES = Trees(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))


def _best_splits(binned: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, curve: np.ndarray):
    """Feature and last left bin of the best split of each node."""
    gain = np.full((nodes, binned.shape[1] * BINS), -np.inf)
    for f in range(binned.shape[1]):
        cell = node * BINS + binned[:, f]
        left = [np.cumsum(np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS), axis=1) for w in (slope, curve)]
        right = [x[:, -1:] - x for x in left]
        gain[:, f * BINS : (f + 1) * BINS] = sum(g**2 / (h + SMOOTHING) for g, h in (left, right))
    best = np.argmax(gain, axis=1)
    return best // BINS, best % BINS


def grow(rows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Trees:
    """Fit trees to labelled rows of statistics by steps along the gradient of the logistic loss."""
    limits = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(limits[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
    limits = np.vstack([limits, np.full(rows.shape[1], np.inf)])
    share = (np.dot(weight, label) + 0.5) / (weight.sum() + 1)
    start, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    total, every = np.full(len(rows), start), np.arange(len(rows))
    out = Trees(start, np.zeros((TREES, inner), np.int64), np.zeros((TREES, inner)), np.zeros((TREES, inner + 1)))
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = weight * (label - chance), weight * chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first = 2**level - 1
            feature, last = _best_splits(binned, node, 2**level, slope, curve)
            out.feature[t, first : 2 * first + 1], out.limit[t, first : 2 * first + 1] = feature, limits[last, feature]
            node = 2 * node + (binned[every, feature[node]] > last[node])
        sums = [np.bincount(node, w, inner + 1) for w in (slope, curve)]
        out.leaf[t] = RATE * sums[0] / (sums[1] + SMOOTHING)
        total += out.leaf[t][node]
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = 40_000) -> Trees:
    """Learn to tell documents labelled 1 from those labelled 0.

    At most ``max_docs`` labelled documents are read, half of them for each label, chosen by a hash of
    ``doc_id``; their statistics reach the driver. Each label then weighs as much as it does among all
    labelled documents. Other labels are ignored, and one document's different labels count as 0. With no
    labelled document every text scores 0.5.
    """
    given = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    counts = {r["label"]: r["count"] for r in given.groupBy("label").count().collect()}
    chosen = None
    for value in counts:
        some = given.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(max_docs // 2)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return NO_TREES

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, key="label"):
            yield pa.record_batch([pa.array(block.ids), pa.array(list(statistics(block)))], names=["label", "row"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = texts.mapInArrow(measure, "label long, row array<double>").toArrow()
    if not found.num_rows:
        return NO_TREES
    rows = np.array(found.column("row").to_pylist(), float)
    given_label = found.column("label").to_numpy().astype(float)
    drawn = {value: max(np.sum(given_label == value), 1) for value in counts}
    weight = np.where(given_label == 1, counts.get(1, 0) / drawn.get(1, 1), counts.get(0, 0) / drawn.get(0, 1))
    return grow(rows, given_label, weight * len(rows) / max(weight.sum(), 1))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``score`` (0 to 1, higher: label 1 is likelier) of every ``doc_id`` from its whole ``text`` alone.

    A null text counts as an empty one, and both are scored like any other. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=1 << 20):
            yield pa.record_batch([pa.array(block.ids), pa.array(shared.value.score(statistics(block)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")

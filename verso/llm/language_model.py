"""A hashed maximum-entropy language model that scores whole documents.

The probability of a token is that of its class given the words before it, times that of the token
within its class. Frequent tokens have a class each; all others are classed by how they end.
Classes are predicted by a softmax over hashed features: the previous token, the one before it
(skipping one), and the classes of both. Within a class, tokens are as likely as they are frequent.

All counts cover the whole training text. Weights are trained by gradient steps in every partition
from common weights, with every token in one of the rounds; Spark then averages the partitions' weights, feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.llm.arrays import LOWER, U64, Texts, binary_column, blocks, find_words, hash_words, mix
from verso.session import cut

FREQUENT = 40  # tokens with a class of their own
ENDINGS = 56  # classes of all other tokens
CLASSES = FREQUENT + ENDINGS
FEATURES = 1 << 13
COMMON = 1 << 17  # tokens whose counts are sent to every task; the others are looked up by a join
CHUNK = 256  # rows of weights that travel together
STEP = 2048  # tokens handled at once
END = np.array([0x5851F42D4C957F2D], dtype=U64)


def tokens(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a block, each document closed by ``END``; their ending classes; document offsets."""
    data = LOWER[block.data]
    words = find_words(block)
    ending = np.zeros(len(words.starts), dtype=U64)
    for back in (1, 2, 3):
        there = words.ends - back >= words.starts
        ending = ending * U64(257) + np.where(there, data[np.maximum(words.ends - back, 0)], 0).astype(U64)
    classes = (mix(ending) % U64(ENDINGS)).astype(np.int64) + FREQUENT
    return (np.insert(hash_words(data, words), words.first[1:], END[0]), np.insert(classes, words.first[1:], FREQUENT),
            words.first + np.arange(len(words.first)))


@dataclass
class Model:
    """Counts of the common tokens, class totals and weights."""

    n_tokens: int
    n_words: int
    words: np.ndarray  # common tokens, sorted
    counts: np.ndarray
    own_class: np.ndarray  # of each common token, or -1
    log_total: np.ndarray  # log10 of what the counts in a class add up to
    bias: np.ndarray
    weights: np.ndarray  # (FEATURES, CLASSES)

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token among the common ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, found), max(len(self.words) - 1, 0))
        return at, self.words[at] == found if len(self.words) else np.zeros(len(found), bool)

    def classes(self, at: np.ndarray, common: np.ndarray, ending: np.ndarray) -> np.ndarray:
        own = np.where(common, self.own_class[at], -1) if len(self.words) else np.full(len(ending), -1)
        return np.where(own >= 0, own, ending)

    @staticmethod
    def features(found: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hashed feature rows of each token, from the two tokens before it in its document."""
        place = np.arange(len(found)) - np.repeat(first[:-1], np.diff(first))
        before = [np.where(place >= k, np.roll(found, k), U64(k)) for k in (1, 2)]
        kind = [np.where(place >= k, np.roll(classes, k), CLASSES).astype(U64) for k in (1, 2)]
        rows = np.stack([before[0], before[1] ^ U64(0xABCDEF), kind[0] * U64(CLASSES + 1) + kind[1]])
        return (mix(rows) % U64(FEATURES)).astype(np.int64)

    def exponents(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Unnormalised log-probabilities of all classes for each column of ``features``."""
        total = np.take(weights, features[0], axis=0)
        for row in features[1:]:
            total += np.take(weights, row, axis=0)
        total += self.bias
        np.clip(total, -60, 60, out=total)  # keeps exp() finite without a maximum per row
        return total

    def log_class(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log-probability of the given class for each column of ``features``."""
        total = self.exponents(features, self.weights)
        true = total[np.arange(len(classes)), classes]
        return true - np.log(np.exp(total, out=total) @ np.ones(CLASSES, dtype=np.float32))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` (class) and ``n`` of every distinct token in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=16 << 20):
            found, ending, _ = tokens(block)
            words, first, n = np.unique(found, return_index=True, return_counts=True)
            yield pa.record_batch(
                [pa.array(words.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(n)],
                names=["word", "ending", "n"],
            )

    rows = docs.select("doc_id", "text").mapInArrow(count, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _start(counts: DataFrame) -> Model:
    """A model that knows the counts and has no weights yet."""
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # ENDINGS rows
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    word, n, ending = (common.column(c).to_numpy() for c in ("word", "n", "ending"))
    mass, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals:
        mass[row["ending"]], words[row["ending"]] = row["n"], row["words"]
    top = np.arange(min(FREQUENT, len(n)))
    np.subtract.at(mass, ending[top], n[top])
    np.subtract.at(words, ending[top], 1)
    mass[top] = n[top]
    own = np.full(len(n), -1)
    own[top] = top
    # One more in each class of endings for a token never seen; a frequent token is alone in its class.
    total = mass + np.where(np.arange(CLASSES) < FREQUENT, 1, words + 1)
    order = np.argsort(word.view(U64))
    return Model(
        int(sum(r["n"] for r in totals)), int(sum(r["words"] for r in totals)), word.view(U64)[order], n[order], own[order],
        np.log10(total), np.log((mass + 1) / (mass + 1).sum()).astype(np.float32),
        np.zeros((FEATURES, CLASSES), dtype=np.float32),
    )


def _descend(model: Model, weights: np.ndarray, seen: np.ndarray, squares: np.ndarray, block: Texts,
             turn: int, rounds: int) -> None:
    """Gradient steps on this turn's tokens of a block, one in ``rounds``; changes the arrays in place."""
    found, ending, first = tokens(block)
    classes = model.classes(*model.look_up(found), ending)
    features = model.features(found, classes, first)[:, turn::rounds]
    target = classes[turn::rounds]
    for a in range(0, len(target), STEP):
        rows, y = features[:, a : a + STEP], target[a : a + STEP]
        slope = np.exp(model.exponents(rows, weights))
        slope /= slope.sum(axis=1, keepdims=True)
        slope[np.arange(len(y)), y] -= 1
        for row in rows:
            order = np.argsort(row, kind="stable")
            which, at, n = np.unique(row[order], return_index=True, return_counts=True)
            step = np.add.reduceat(slope[order], at, axis=0)
            squares[which] += (step * step).mean(axis=1)
            weights[which] -= 0.1 * step / np.sqrt(squares[which] + 1e-2)[:, None]
            seen[which] += n


def _train_round(docs: DataFrame, model: Model, turn: int, rounds: int) -> Model:
    """One pass of every partition from the same weights, then their average by use of each feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n_chunks = FEATURES // CHUNK

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = shared.value
        weights, seen = base.weights.copy(), np.zeros(FEATURES, dtype=np.float32)
        squares = np.zeros(FEATURES, dtype=np.float32)
        for block in blocks(batches):
            _descend(base, weights, seen, squares, block, turn, rounds)
        if seen.any():
            moved = np.column_stack([(weights - base.weights) * seen[:, None], seen]).astype("<f4")
            yield pa.record_batch(
                [pa.array(np.full(n_chunks, TaskContext.get().partitionId() // 64, np.int32)),
                 pa.array(np.arange(n_chunks, dtype=np.int32)),
                 binary_column(moved.ravel(), np.full(n_chunks, CHUNK * (CLASSES + 1)))],
                names=["batch", "chunk", "moved"],
            )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK * (CLASSES + 1), dtype="<f4")
        for value in table.column("moved"):
            total += np.frombuffer(value.as_buffer(), "<f4")
        return table.slice(0, 1).set_column(2, "moved", pa.array([total.tobytes()], pa.binary()))

    schema = "batch int, chunk int, moved binary"
    moved = docs.select("doc_id", "text").mapInArrow(learn, schema)
    # First within groups of 64 partitions, so that no task holds the weights of all.
    moved = moved.groupBy("batch", "chunk").applyInArrow(add, schema).groupBy("chunk").applyInArrow(add, schema)
    weights = model.weights.copy()
    for row in moved.collect():  # as large as the weights
        total = np.frombuffer(row["moved"], "<f4").reshape(CHUNK, CLASSES + 1)
        weights[row["chunk"] * CHUNK :][:CHUNK] += total[:, :-1] / np.maximum(total[:, -1:], 1)
    return replace(model, weights=weights)


def score_documents(docs: DataFrame, training: DataFrame, rounds: int = 2) -> DataFrame:
    """Log10 probability of every text under a model learnt from ``training``.

    Both take ``doc_id`` (not null, unique in ``docs``) and ``text``. Tokens are words between ASCII
    white space, A-Z in lower case, and one end per document; a null text has only the end.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document:
    ``n_known`` tokens occur in the training text, and ``base_score`` is the text's log10
    probability by add-one smoothed counts alone. With no training text, every token is unknown.
    """
    counts = cut(count_tokens(training))
    model = _start(counts)
    for turn in range(rounds):
        model = _train_round(training, model, turn, rounds)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        log_count = np.log10(model.counts + 1.0)
        for block in blocks(batches, max_bytes=2 << 20):
            found, ending, first = tokens(block)
            at, common = model.look_up(found)
            classes = model.classes(at, common, ending)
            features = model.features(found, classes, first)
            chosen = np.empty(len(found))
            for a in range(0, len(found), STEP):
                part = slice(a, a + STEP)
                chosen[part] = model.log_class(features[:, part], classes[part])
            known = np.where(common, log_count[at], 0) if len(log_count) else np.zeros(len(found))
            context = chosen / np.log(10) - model.log_total[classes]
            sums = [np.add.reduceat(x, first[:-1]) for x in (common.astype(np.int64), known, context)]
            rare = np.append(0, np.cumsum(~common))[first].astype(np.int32)
            yield pa.record_batch(
                [pa.array(block.ids), pa.array(np.diff(first)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~common].view(np.int64)))],
                names=["doc_id", "n_tokens", "n_common", "log_counts", "context", "rare"],
            )

    scored = cut(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_common long, log_counts double, context double, rare array<long>"
    ))
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    everything = float(np.log10(model.n_tokens + model.n_words + 1))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * everything).alias("base_score"),
        (log_counts + F.col("context")).alias("score"),
    )

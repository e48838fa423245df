"""Toxicity scores from logistic regression over hashed word patterns.

Features are the words of a text, its pairs of neighbours and its pairs with one
word between, each hashed to one of ``2 ** BITS`` weights.  So are the beginnings of
words that go on after them: insults are then known by their stem, whatever the
ending.  The weights are learnt by FTRL-proximal updates: every weight has its own
learning rate, and the L1 term leaves most weights at zero, so the model is small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import documents, fold
from dayfold.llm.words import LETTERS, LOWER, Block, blocks, distinct, mix
from dayfold.sources.tables import read_table

BITS = 20
#: Texts whose features are in memory at once; these take far more room than the texts.
BLOCK_BYTES = 1 << 18
SAMPLE = 20_000
FOLDS = 5
#: Bytes of a word that make a beginning.
BEGINNINGS = range(4, 9)


@dataclass
class Model:
    """Weights by hashed feature; the last one is the intercept."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic."""
        weights, out = self.weights, np.empty(len(texts))
        for block, features, doc in _features(texts):
            telling = np.flatnonzero(weights[features])
            pairs = distinct(doc[telling].astype(np.int64) << BITS | features[telling])
            sums = np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], minlength=len(block.rows))
            out[block.rows.start : block.rows.stop] = sums
        return 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))


def _features(texts: pa.Array) -> Iterator[tuple]:
    """For each block of texts: the hashed features of all its words, and the document of each."""
    for block in blocks(texts, kept=LETTERS, size=BLOCK_BYTES):
        h, doc = block.hash, block.doc
        found, of = [h >> np.uint64(64 - BITS)], [doc]
        for gap in (1, 2):
            same = doc[gap:] == doc[:-gap]
            pair = mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] ^ np.uint64(gap)))
            found.append(pair[same] >> np.uint64(64 - BITS))
            of.append(doc[gap:][same])
        for beginning, begins in _beginnings(block):
            found.append(beginning >> np.uint64(64 - BITS))
            of.append(begins)
        yield block, np.concatenate(found).astype(np.int64), np.concatenate(of)


def _beginnings(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashed beginnings of all words with more letters, and the document of each."""
    at, end, doc = block.start, block.end, block.doc
    h = np.zeros(len(at), dtype=np.uint64)
    for size in range(1, max(BEGINNINGS) + 1):
        h = mix(h + LOWER[block.data[at]])
        longer = (at + 1 < end) & LETTERS[block.data[np.minimum(at + 1, len(block.data) - 1)]]
        at, end, doc, h = at[longer] + 1, end[longer], doc[longer], h[longer]
        if size in BEGINNINGS:
            yield mix(h + np.uint64(size)), doc


def fit(texts: pa.Array, toxic: np.ndarray, rate: float = 1.0, l1: float = 10.0, l2: float = 1.0, epochs: int = 3) -> np.ndarray:
    """Weights after going over the texts ``epochs`` times, one text at a time.

    Toxic texts are rare, so each weighs as much as the square root of the number
    of others to each of them; otherwise doubtful ones would all pass as clean.
    Features are found anew each time, as those of all texts would take several times
    the memory of the texts.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rare = max(1.0, np.sqrt((toxic == 0).sum() / max(1, (toxic == 1).sum())))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    def rows() -> Iterator[np.ndarray]:
        for block, features, doc in _features(texts):
            pairs = distinct(doc.astype(np.int64) << BITS | features)
            yield from np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, len(block.rows))))

    for _ in range(epochs):
        for features, label in zip(rows(), toxic, strict=True):
            at = np.append(features, 1 << BITS)
            w = weights(z[at], n[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            g *= rare if label else 1
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same on every run.  One
    task learns from it, as each update builds on the last; only weights other
    than zero come back.  Without labelled documents every score is one half.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(FOLDS) != 0))
    known = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.lit(0).alias("one"), "doc_id", "text", "toxic")

    def learn(rows: pa.Table) -> pa.Table:
        toxic = rows["toxic"].to_numpy()
        order = np.lexsort([toxic, pd.util.hash_array(rows["doc_id"].to_numpy())])
        weights = fit(rows["text"].cast(pa.large_string()).take(order), toxic[order])
        at = np.flatnonzero(weights)
        return pa.table({"feature": at, "weight": weights[at]})

    weights = np.zeros((1 << BITS) + 1)
    found = chosen.groupBy("one").applyInArrow(learn, "feature long, weight double").toPandas()
    weights[found["feature"]] = found["weight"]
    return Model(weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every document; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(batch["text"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch["text"]) < limit))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored corpus with a model learnt from its labels."""
    docs = documents(spark, folder)
    scored = score(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

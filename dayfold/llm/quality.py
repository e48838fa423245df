"""Quality scores from a regularised quadratic discriminant.

Each text is described by a few statistics of its characters, words and lines,
transformed so that they are roughly normal.  Either class has its own mean and
covariance, the latter shrunk towards the common one; a score compares the two
log densities, which differ by Mahalanobis distances and determinants taken from
Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import documents, fold, stage
from dayfold.llm.words import LETTERS, SPACE, blocks, distinct, runs
from dayfold.sources.tables import read_table

FOLDS = 5
_BYTES = np.arange(256)
_MARKS = np.isin(_BYTES, [ord(c) for c in ".,;:!?'\"()-"])
#: Kinds of bytes whose share of a text is a statistic.
KINDS = {
    "capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "digits": (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    "marks": _MARKS,
    "exclamations": np.isin(_BYTES, [ord("!"), ord("?")]),
    "symbols": ~LETTERS & ~SPACE & ~_MARKS,
    "line ends": _BYTES == ord("\n"),
}
N = len(KINDS) + 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``N`` transformed statistics for each text, whatever its length."""
    out = np.zeros((len(texts), N))
    for block in blocks(texts):
        rows = out[block.rows.start : block.rows.stop]
        size = np.diff(block.bounds)
        for k, kind in enumerate(KINDS.values()):
            found = np.diff(np.append(0, np.cumsum(kind[block.data]))[block.bounds])
            rows[:, k] = np.log((found + 0.5) / (size - found + 50))
        words = np.diff(block.first)
        rows[:, -6] = np.log1p(words)
        rows[:, -5] = np.log((size + 6) / (words + 1))
        for doc, (a, b) in enumerate(zip(block.first[:-1], block.first[1:], strict=True)):
            h = block.hash[a:b]
            once, pairs = distinct(h), distinct(runs(h, 2))
            most = np.diff(np.append(np.searchsorted(np.sort(h), once), b - a)).max() if b > a else 0
            rows[doc, -4] = np.log((len(once) + 1) / (b - a + 1))
            rows[doc, -3] = np.log((len(pairs) + 1) / (b - a + 1))
            rows[doc, -2] = np.log((most + 1) / (b - a + 5))
            length = block.end[a:b] - block.start[a:b]
            rows[doc, -1] = np.log(length.std() + 0.5) if b > a else 0
    return out


@dataclass
class Discriminant:
    """For each class: log prior, mean and the inverse of the covariance's Cholesky factor."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [p + np.log(np.diag(w)).sum() - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for p, m, w in zip(self.prior, self.mean, self.whiten, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def discriminant(n: np.ndarray, total: np.ndarray, squares: np.ndarray, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """The discriminant for classes 0 and 1 from their counts, sums and sums of products.

    A share ``shrink`` of each covariance comes from the common one, more for a
    class with few rows, and ``ridge`` times its variances is added, so that it
    can always be inverted.  A class without rows has the common mean.
    """
    k = total.shape[1]
    all_n = max(n.sum(), 1)
    centre = total.sum(axis=0) / all_n
    mean = np.array([t / c if c else centre for t, c in zip(total, n, strict=True)])
    within = [s - c * np.outer(m, m) for s, c, m in zip(squares, n, mean, strict=True)]
    common = sum(within) / all_n
    common += np.diag(ridge * np.diag(common) + 1e-6)
    whiten = []
    for own, c in zip(within, n, strict=True):
        part = max(shrink, k / (k + c))
        covariance = (1 - part) * own / max(c, 1) + part * common
        whiten.append(np.linalg.inv(np.linalg.cholesky(covariance + np.diag(ridge * np.diag(covariance)))))
    return Discriminant(np.log((n + 1) / (n.sum() + 2)), mean, np.array(whiten))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the statistics of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch["text"]).ravel()), N).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], x], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, x array<double>")


def train(described: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from all labelled documents outside the held-out fold.

    Tasks add up the moments of their rows, so the labels can be any number.
    """
    known = labels.where((F.col("quality").isin(0, 1)) & (fold(FOLDS) != 0)).select("doc_id", F.col("quality").cast("int").alias("quality"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N + 1, N + 1))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch["x"].flatten().to_numpy().reshape(-1, N)])
            for k in (0, 1):
                own = x[batch["quality"].to_numpy() == k]
                sums[k] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    found = described.join(known, "doc_id").select("quality", "x").mapInArrow(moments, "place long, value double")
    sums = np.zeros((2, N + 1, N + 1))
    for place, value in found.groupBy("place").agg(F.sum("value")).collect():
        sums.flat[place] = value
    return discriminant(sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:])


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` from the statistics of :func:`describe`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(batch["x"].flatten().to_numpy().reshape(-1, N))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored corpus with a discriminant learnt from its labels."""
    described = stage(describe(documents(spark, folder)), "text-statistics")
    scored = score(described, train(described, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

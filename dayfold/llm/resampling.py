"""Documents drawn so that their words are spread like those of a target corpus.

A document's words and word runs are hashed to buckets.  A bucket gains by how much
more often the target uses it than the documents do, and a document weighs as much
as its buckets gain on average.  Adding Gumbel noise to the weights and keeping the
highest sums draws documents without replacement, in proportion to their weights.

Texts are not read one by one: those of a block are joined with a mark between them,
one search finds all words, and runs of words that cross a mark are masked.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm.staging import documents, stage
from dayfold.llm.words import slices
from dayfold.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1
SHARE = 10
SEED = 2024
LEAST_WORDS = 20
#: Digits, small letters and characters beyond ASCII, in lowered UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARK = b"\n"


def features(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its rows, how many words each has, and the bucket and row of every word run.

    A run's bucket is the checksum of its words with one blank between.
    """
    for rows, data, bounds in slices(texts):
        joined = MARK.join(data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)).lower()
        begins = bounds[:-1] + np.arange(len(rows)) * len(MARK)
        words, starts = [], []
        for found in WORD.finditer(joined):
            words.append(found[0])
            starts.append(found.start())
        of = np.searchsorted(begins, np.array(starts, dtype=np.int64), side="right") - 1
        sums = list(map(zlib.crc32, words))
        found, docs = [np.array(sums, dtype=np.int64)], [of]
        if longest > 1:
            words = [b" " + word for word in words]
        for more in range(1, longest):
            sums = list(map(zlib.crc32, words[more:], sums))
            inside = of[more:] == of[: len(of) - more]
            found.append(np.array(sums, dtype=np.int64)[inside])
            docs.append(of[more:][inside])
        yield rows, np.bincount(of, minlength=len(rows)), np.concatenate(found) % buckets, np.concatenate(docs)


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; every task sends at most one row for a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found, _ in features(batch["text"], buckets, longest):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[counts["bucket"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the source, rounded down."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each text's word runs, rounded down, or 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, found, of in features(batch["text"], len(shared.value), longest):
                n = np.bincount(of, minlength=len(rows))
                total = np.zeros(len(rows), dtype=np.int64)
                np.add.at(total, of, shared.value[found])
                columns = [batch["doc_id"].slice(rows.start, len(rows)), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def rank_highest(scored: DataFrame, able: F.Column, share: int) -> DataFrame:
    """Add ``rank`` 1, 2, 3... to the ``share`` percent of the able rows with the highest ``score``; null for others.

    Ties go to the smaller ``doc_id``.  Whole scores take few different values however
    many rows there are, so ranks start from counts of each score and no task sorts
    more rows than share one.
    """
    scored = scored.withColumn("_able", able)
    counts = scored.where("_able").groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    above = F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = stage(counts.select("score", above.alias("_above"), F.sum("_n").over(Window.partitionBy()).alias("_all")), "score-counts")
    drawn = F.floor(F.col("_all") * share / 100)
    marked = scored.join(F.broadcast(counts.where(F.col("_above") < drawn)), "score", "left")
    high = F.col("_able") & F.col("_above").isNotNull()
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = marked.where(high).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    rest = marked.where(~high).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*[c for c in scored.columns if c != "_able"], "rank")


def resample(
    docs: DataFrame, target: DataFrame, share: int = SHARE, buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Draw ``share`` percent of the documents so that they resemble the ``text`` of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is
    null for those not drawn.  Features are all runs of 1 to ``longest`` words.  Only
    documents with at least ``least_words`` words take part.  Null and empty texts have
    no features and weigh 0.  The noise comes from ``seed`` and the id alone, so a
    draw can be repeated; rows that repeat an id get the same noise, and each has a
    rank of its own.  A null id counts as empty text and comes last among equals.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stage(weigh(docs, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")), "document-weights")
    return rank_highest(scored, F.col("n_words") >= least_words, share).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the stored documents, drawn to resemble the texts of the stored benchmark."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))

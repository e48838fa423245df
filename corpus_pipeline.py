"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns the rows
that it keeps, as they were; the last returns packed sequences.  Stages are
written out in between, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dayfold.llm import decontamination, exact_copies, packing, shingle_join, toxicity
from dayfold.llm.staging import documents, stage
from dayfold.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learnt from the stored labels finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents that are linked by nearly the same runs of five words."""
    return shingle_join.drop_similar(docs, size=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the stored benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what is left into token sequences, none of which crosses documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    rows = documents(spark, folder)
    for name, function in STAGES[:-1]:
        rows = stage(function(spark, rows, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, rows, folder)

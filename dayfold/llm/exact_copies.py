"""Exact duplicates of whole texts, found in two passes over a Bloom filter.

The first pass sets slots of a filter for every text's digest and keeps those
that were set twice.  The second pass tests each digest against them: texts whose
slots were set once are surely unique and pass straight through, and only the
rest is shuffled and grouped.  All work is done with column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm import bloom
from dayfold.llm.staging import attach, documents, stage

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one blank; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256)


def find_copies(docs: DataFrame, max_bits: int = bloom.MAX_BITS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when they are identical up to runs of white space; all empty and null texts
    are one group.  The smallest id stays; rows that repeat that id stay with it.
    Rows without an id are counted, and stay only in groups that have no id at
    all.  ``max_bits`` bounds the filter that is broadcast.
    """
    prints = stage(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    bits = bloom.filter_bits(prints.count(), max_bits)
    twice = bloom.build(prints, "text_sha256", bits, times=2)
    marked = bloom.maybe(prints, "text_sha256", twice, bits, "repeated")
    alone = marked.where(~F.col("repeated")).select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    again = stage(marked.where("repeated").drop("repeated"), "possible-copies")
    groups = again.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = alone.unionByName(attach(again, groups, "text_sha256", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, all columns as they were.

    It is one with the smallest id, or any if none has an id.  Rows are dropped by id
    and text together, so another text under the same id stays, and of a row stored
    several times one stays.
    """
    key = F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), text_digest(F.col("text"))))
    found = find_copies(docs).withColumn("_key", F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256")))
    again = found.where("group_size > 1").groupBy("_key").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    again = stage(again.where("not kept or rows > 1"), "copies")
    rows = docs.withColumn("_key", key)
    stored_twice = again.where("kept")
    alone = bloom.without(rows, "_key", again)
    if stored_twice.isEmpty():
        return alone.drop("_key")
    return alone.unionByName(bloom.within(rows, "_key", stored_twice).dropDuplicates(["_key"])).drop("_key")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the stored corpus are exact copies, and of which one."""
    return find_copies(documents(spark, folder))

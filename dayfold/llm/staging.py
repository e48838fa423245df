"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.session import fresh_folder
from dayfold.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stage(frame: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def kept(frame: DataFrame) -> Iterator[DataFrame]:
    """The rows, kept on the executors' disks for a few steps; their space is free again afterwards."""
    frame = frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id; a null id counts as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def row_key() -> Column:
    """A number for a document's row: the same for equal rows only, also where ids repeat or are missing."""
    return F.xxhash64("doc_id", "text")


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """Join every row with its group, however large one group is.

    ``groups`` has one row for each key, with the number of rows that belong to
    it.  At most ``share`` groups can hold a ``share``-th of the rows each, so
    these are broadcast and their rows stay where they are; only the rest shuffle.
    """
    total = rows.count()
    large = F.broadcast(groups.where(F.col(size) * share > total))
    few = rows.join(large.select(key), key, "left_anti").join(groups, key)
    return rows.join(large, key).unionByName(few)

"""Documents with nearly the same word shingles, found without comparing all pairs.

Similar documents are put side by side and cut into groups.  For each group the
union of its members' shingles is kept, as rows of a token-group matrix.  How many
of a document's shingles a group has bounds how similar any member can be, so only
groups that reach the bound are opened, and the document is compared with their
members exactly.

Shingles are ordered, rare ones first.  Two sets that are similar enough share
several of their first shingles, so the matrix needs only those.  The order decides
how much work is done, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm import bloom
from dayfold.llm.components import components
from dayfold.llm.staging import attach, documents, row_key, stage
from dayfold.llm.words import mix, shingle_sets

GROUP_BITS = 10
QUERIES = 4096
COMMON = 1 << 18


def needed(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any set similar to it."""
    return -(-percent * n // 100)


def in_common(n: int) -> int:
    """How many of their first shingles similar sets of at least ``n`` share; longer beginnings are compared to be sure of it."""
    return max(min(3, n), n // 16)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Up to ``COMMON`` shingles that many documents have, sorted.

    A shingle is counted where at least one in 2500 documents of a batch has it, and four at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"], size)]))
            at = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
            n = np.diff(np.append(at, len(found)))
            often = n >= max(4, len(batch) // 2500)
            yield pa.RecordBatch.from_arrays([pa.array(found[at[often]].astype(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(dtype=np.int64).astype(np.uint64))


def sketch(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """What is needed to find a document's like: ``doc_id, n, least, whole, lowest, leading``.

    ``n`` is the size of its set, ``whole`` a digest of it, ``lowest`` its lowest hash,
    and ``least`` how many of its first shingles, ``leading``, any similar set has
    among its own first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            n, least, whole, lowest, leading = [], [], [], [], []
            for found in shingle_sets(batch["text"], size):
                smallest = needed(len(found), percent)
                n.append(len(found))
                least.append(in_common(smallest))
                whole.append(np.array([found.sum(), mix(found).sum(), len(found)], dtype=np.uint64).tobytes())
                lowest.append(int(found[:1].astype(np.int64).sum()))
                if len(common) and len(found):
                    often = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
                    found = np.concatenate([found[~often], found[often]])
                leading.append(found[: len(found) - smallest + in_common(len(found))].astype(np.int64))
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(least, pa.int64()), pa.array(whole, pa.binary()), pa.array(lowest, pa.int64()), pa.array(leading, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "least", "whole", "lowest", "leading"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, least long, whole binary, lowest long, leading array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles``: all shingles of each document as sorted 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles binary")


def links_within(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of an opened group as edges ``a, b``: of members with each other and of other documents with members.

    Documents that are linked, also by way of others, all get an edge to the
    smallest of them, so there are never more edges than documents.
    """
    rows = rows.sort_values(["member", "doc_id"], ascending=[False, True])
    ids, members = rows["doc_id"].to_numpy(), int(rows["member"].sum())
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(sizes))
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    inside = token[: bounds[members]]
    holder = np.repeat(np.arange(members), sizes[:members])[np.argsort(inside, kind="stable")]
    first = np.append(0, np.cumsum(np.bincount(inside, minlength=token.max() + 1)))
    root = np.arange(len(ids))
    for doc in range(1, len(ids)):
        own = token[bounds[doc] : bounds[doc + 1]]
        count = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(holder[at], minlength=members)[:doc]
        linked = np.flatnonzero(100 * both >= percent * (sizes[: len(both)] + sizes[doc] - both))
        roots = np.unique(np.append(root[linked], doc))
        if len(roots) > 1:
            root[: doc + 1][np.isin(root[: doc + 1], roots)] = roots[0]
    smallest = pd.Series(ids).groupby(root).transform("min").to_numpy()
    return pd.DataFrame({"a": ids, "b": smallest})[ids != smallest]


def find_links(docs: DataFrame, different: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect all similar documents among ``different``, rows of :func:`sketch` with one row for each set."""
    order = different.repartitionByRange("lowest", "whole").sortWithinPartitions("lowest", "whole")
    order = stage(order.select(F.monotonically_increasing_id().alias("place"), "doc_id", "least", "leading"), "groups")
    group = F.shiftright("place", GROUP_BITS)
    tokens = order.select("place", F.explode("leading").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("token")
    tokens = stage(tokens.join(repeated, "token"), "shared-shingles")

    matrix = tokens.groupBy("token", group.alias("group")).agg(F.count(F.lit(1)).alias("holders"))
    met = tokens.join(matrix, "token").where((group < F.col("group")) | (group == F.col("group")) & (F.col("holders") > 1))
    hits = met.groupBy("place", "group").agg(F.count(F.lit(1)).alias("hits"))
    open_groups = hits.join(order.select("place", "doc_id", "least"), "place").where("hits >= least").select("doc_id", group.alias("own"), "group")
    open_groups = stage(open_groups, "open-groups")

    queries = open_groups.where("own < group").select("doc_id", "group")
    wanted = open_groups.select("group").distinct()
    able = tokens.groupBy("place").agg(F.count(F.lit(1)).alias("hits")).join(order.select("place", "doc_id", "least"), "place").where("hits >= least")
    members = able.select("doc_id", group.alias("group")).join(wanted, "group")
    parts = queries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("parts"))
    queries = queries.join(parts, "group").select("doc_id", "group", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), F.lit(False).alias("member"))
    last = F.coalesce("parts", F.lit(1)) - 1
    members = members.join(parts, "group", "left").select("doc_id", "group", F.explode(F.sequence(F.lit(0), last)).alias("part"), F.lit(True).alias("member"))
    visits = stage(members.unionByName(queries), "visits")
    sets = full_sets(bloom.within(docs.select("doc_id", "text"), "doc_id", visits), size).dropDuplicates(["doc_id"])
    return visits.join(sets, "doc_id").groupBy("group", "part").applyInPandas(lambda rows: links_within(rows, percent), "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    A document's set holds its different runs of ``size`` words, or its whole
    sequence if it has fewer.  Documents are linked when the shared part of their
    sets is at least ``percent`` of all their shingles together; ``component_id`` is
    the smallest id that links lead to.  Documents without words, null texts among
    them, and rows without an id are linked with nothing.  Rows that repeat an id are
    returned each time.  Shingles are compared by 64-bit hashes.
    """
    profile = stage(sketch(docs, size, percent, common_shingles(docs, size)), "shingle-sketches")
    full = profile.where("n > 0 and doc_id is not null")
    classes = full.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    different = full.join(classes.select("whole", "doc_id"), ["whole", "doc_id"], "left_semi").dropDuplicates(["whole", "doc_id"])
    found = components(find_links(docs, different, size, percent))
    named = classes.join(found, F.col("doc_id") == F.col("node"), "left").select("whole", "copies", F.coalesce("component", "doc_id").alias("component_id"))
    linked = attach(full.select("doc_id", "n", "whole"), named, "whole", "copies").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = profile.where("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, all columns as they were.

    Documents are told apart by id and text together, so rows that share an id are
    judged each by its own text, and rows without an id like all others.  Rows equal
    in both stay or go together.
    """
    rows = docs.withColumn("_row", row_key())
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    return bloom.without(rows, "_row", found.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"))).drop("_row")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents that share at least 85% of their runs of four words."""
    return similar_documents(documents(spark, folder), size=4, percent=85)

"""Documents that contain benchmark questions, also with other numbers and names.

Texts become templates: numbers, names and units of measure turn into typed
placeholders.  Windows of template words are joined by hash with those of the
benchmark.  A window counts only if its placeholders are filled consistently: where
the question repeats a value, the document must repeat its own.

A capital that opens a sentence may or may not begin a name, so windows with one are
joined in both readings.  Windows that are mostly placeholders would fit anything;
these are joined by their own words and values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm import bloom
from dayfold.llm.staging import documents, row_key
from dayfold.llm.words import LETTERS, Block, blocks, mix, runs, word_hash
from dayfold.sources.tables import read_table

WINDOW = 8
COVERAGE = 0.5
MASK_BITS = 22
BROADCAST_WINDOWS = 500_000
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Units of measure, in the forms that follow a number.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs "
    "pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()
_DIGITS, _SMALL = (np.isin(np.arange(256), list(kind)) for kind in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"))
_CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOPS = np.isin(np.arange(256), list(b".!?:"))


def template(block: Block, plain: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash from ``plain``, or the placeholder of its type, and which words are names only if one opens their sentence.

    A number has digits and no letters, a unit follows a number, and a name begins
    with a capital.  Words all in capitals are no names: whole texts are written so.
    """
    data, start, end = block.data, block.start, block.end
    digits, letters, small = (np.append(0, np.cumsum(kind[data])) for kind in (_DIGITS, LETTERS, _SMALL))
    number = (digits[end] > digits[start]) & (digits[end] - digits[start] == letters[end] - letters[start])
    follows = np.append(False, block.doc[1:] == block.doc[:-1]) if len(start) else number
    out = plain.copy()
    name = _CAPITALS[data[start]] & (small[end] > small[start]) & ~number
    opens = ~follows | np.append(True, _STOPS[data[end[:-1] - 1]])[: len(start)]
    out[name & ~opens] = NAME
    unit = follows & np.append(False, number[:-1])[: len(start)] & np.isin(plain, units)
    out[unit] = UNIT
    out[number] = NUMBER
    return out, name & opens & ~unit


def readings(words: np.ndarray, maybe: np.ndarray, plain: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both readings of possible names: the hash of every window, which words are placeholders, and which windows differ."""
    before, either = None, np.append(0, np.cumsum(maybe))
    for reading in (words, np.where(maybe, NAME, words)):
        slot = reading <= UNIT
        filled = np.append(0, np.cumsum(slot))
        mostly = 2 * (filled[size:] - filled[:-size]) > size
        h = np.where(mostly, mix(runs(plain, size)), runs(reading, size)).astype(np.int64)
        yield h, slot, (np.ones(len(h), dtype=bool) if before is None else (either[size:] > either[:-size]) & (h != before))
        before = h


def windows(rows: DataFrame, key: str, sizes: list[int], mask: np.ndarray | None = None) -> DataFrame:
    """Windows of template words: ``key, place, hash, slots``, the hashes of what fills the placeholders.

    A window with a possible name has a row for each reading.  With ``mask``, only
    windows whose low bits are set in it are returned.
    """
    units = np.array([word_hash(u) for u in UNITS], dtype=np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(mask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[key]
            for block in blocks(batch["text"]):
                plain = next(blocks(batch["lower"].slice(block.rows.start, len(block.rows)), kept=LETTERS, size=1 << 40)).hash
                words, maybe = template(block, plain, units)
                doc, found = block.doc, []
                for size in sizes:
                    if len(words) < size:
                        continue
                    for h, slot, new in readings(words, maybe, plain, size):
                        inside = new & (doc[size - 1 :] == doc[: len(h)])
                        if shared.value is not None:
                            inside &= shared.value[h & ((1 << MASK_BITS) - 1)]
                        found += [(doc[at], at - block.first[doc[at]], h[at], plain[at : at + size][slot[at : at + size]].astype(np.int64)) for at in np.flatnonzero(inside)]
                if found:
                    of, place, h, slots = zip(*found, strict=True)
                    columns = [ids.take(pa.array(np.array(of) + block.rows.start)), pa.array(place, pa.int64()), pa.array(h), pa.array(slots, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, [key, "place", "hash", "slots"])

    fields = f"{key} long, place long, hash long, slots array<long>"
    return rows.select(F.col(key).cast("long").alias(key), "text", F.lower("text").alias("lower")).mapInArrow(run, fields)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and benchmark item of which it has enough windows.

    Returns ``doc_id, item_id, coverage`` (share of the item's windows that the
    document has, consistently filled) and ``verbatim`` (whether all of them have the
    item's own values).  An item of fewer than ``window`` words is one
    window.  Items and documents without words match nothing; rows without an id
    are left out; repeated rows count once.
    """
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    items = items.where(F.col("item_id").isNotNull()).select("item_id", "text", F.least(n_words, F.lit(window)).alias("size")).where("size > 0")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, verbatim boolean")
    parts = [windows(items.where(F.col("size") == n), "item_id", [n]) for n in sizes]
    wanted = parts[0]
    for part in parts[1:]:
        wanted = wanted.unionByName(part)
    # Windows that an item repeats count once.
    wanted = wanted.groupBy("item_id", "hash").agg(F.min(F.struct("place", "slots")).alias("first"))
    wanted = wanted.select("item_id", "hash", F.col("first.place").alias("window"), F.col("first.slots").alias("asked"))
    places = wanted.select(F.col("hash").bitwiseAND(F.lit((1 << MASK_BITS) - 1)).alias("place")).distinct().toPandas()["place"]
    mask = np.zeros(1 << MASK_BITS, dtype=bool)
    mask[places.to_numpy(dtype=np.int64)] = True
    totals = wanted.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    wanted = wanted.join(totals, "item_id")
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    found = windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", sizes, mask).join(wanted, "hash")
    consistent = F.size(F.array_distinct(F.arrays_zip("asked", "slots"))) == F.size(F.array_distinct("asked"))
    same = F.col("asked") == F.col("slots")
    matched = found.where(consistent).groupBy("doc_id", "item_id", "window").agg(F.max("windows").alias("windows"), F.max(same).alias("same"))
    pairs = matched.groupBy("doc_id", "item_id").agg((F.count(F.lit(1)) / F.max("windows")).alias("coverage"), F.min("same").alias("verbatim"))
    return pairs.where(F.col("coverage") >= coverage)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, all columns as they were.

    Every row is judged by its own text, also where ids repeat or are missing.
    """
    rows = docs.withColumn("_row", row_key())
    found = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), items)
    return bloom.without(rows, "_row", found.select(F.col("doc_id").alias("_row"))).drop("_row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents contain which items of the stored benchmark."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))

"""Bloom filters as small tables of 64-bit words, built and read with column functions.

A key sets two of ``2 ** bits`` slots.  Only words with a bit set are stored, so
a filter has at most ``2 ** bits / 64`` rows and can be broadcast whatever the
size of the data.  A fuller filter lets more rows through but never loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 27


def filter_bits(keys: int, max_bits: int = MAX_BITS) -> int:
    """Slots, as a power of two, for this many keys: at least 16 each up to the bound."""
    return min(max_bits, max(10, (16 * max(1, keys)).bit_length()))


def _slots(key: Column, bits: int) -> list[Column]:
    return [F.xxhash64(key, F.lit(k)).bitwiseAND(F.lit((1 << bits) - 1)) for k in range(2)]


def build(keys: DataFrame, key: str, bits: int, times: int = 1) -> DataFrame:
    """The filter of all slots that were set at least ``times`` times: rows of word number and bits."""
    slots = keys.select(F.explode(F.array(*_slots(F.col(key), bits))).alias("slot"))
    often = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)
    one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    return often.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(one).alias("bits"))


def maybe(rows: DataFrame, key: str, words: DataFrame, bits: int, flag: str) -> DataFrame:
    """Add ``flag``: false where the key is surely not in the filter."""
    found = F.lit(True)
    for k, slot in enumerate(_slots(F.col(key), bits)):
        word = words.select(F.col("word").alias(f"{flag}_word{k}"), F.col("bits").alias(f"{flag}_bits{k}"))
        rows = rows.join(F.broadcast(word), F.shiftright(slot, 6) == F.col(f"{flag}_word{k}"), "left")
        bit = F.getbit(F.col(f"{flag}_bits{k}"), slot.bitwiseAND(F.lit(63)).cast("int")) == 1
        found = found & F.coalesce(bit, F.lit(False))
    return rows.withColumn(flag, found).drop(*(f"{flag}_{what}{k}" for k in range(2) for what in ("word", "bits")))


def within(rows: DataFrame, key: str, members: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows whose key occurs in ``members``; few others are shuffled on the way."""
    members = members.select(F.col(key)).distinct()
    bits = filter_bits(members.count(), max_bits)
    near = maybe(rows, key, build(members, key, bits), bits, "_maybe_within").where("_maybe_within").drop("_maybe_within")
    return near.join(members, key, "left_semi")


def without(rows: DataFrame, key: str, members: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows whose key does not occur in ``members``; rows surely outside pass straight through."""
    members = members.select(F.col(key)).distinct()
    bits = filter_bits(members.count(), max_bits)
    marked = maybe(rows, key, build(members, key, bits), bits, "_maybe_within")
    clear = marked.where(~F.col("_maybe_within"))
    rest = marked.where("_maybe_within").join(members, key, "left_anti")
    return clear.unionByName(rest).drop("_maybe_within")

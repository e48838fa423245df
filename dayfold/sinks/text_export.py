"""Delimited text exports of daily rows, and reading them back.

One line per daily row, six fields joined by the byte 0x01 in the order id,
behavior_total, behavior_publish, behavior_view, behavior_comment, day_time;
no header, counters in plain decimal, ids and days verbatim (outer blanks,
tabs, apostrophes and long suffixes kept) and NULL written as ``null``.
Lines are built with built-in string functions and written with the text
source, so no CSV quoting or trimming can alter an id.  Each task writes its
own part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.schemas import DAILY_VALUES

SEPARATOR = "\u0001"
NULL_TEXT = "null"
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
# A counter field: an optionally signed run of ASCII digits, or no value.
COUNTER_FIELD = r"^([+-]?[0-9]+|null)\z"


def to_lines(daily: DataFrame, id_col: str) -> DataFrame:
    """One ``value`` line per daily row."""
    fields = [F.coalesce(F.col(id_col), F.lit(NULL_TEXT))]
    fields += [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in DAILY_VALUES]
    fields += [F.coalesce(F.col("day_time"), F.lit(NULL_TEXT))]
    return daily.select(F.concat_ws(SEPARATOR, *fields).alias("value"))


def write_lines(daily: DataFrame, id_col: str, folder: str, mode: str = "append") -> None:
    """Write the daily rows as text part files; ``append`` keeps earlier lines,
    ``overwrite`` replaces an earlier export in the folder."""
    to_lines(daily, id_col).write.mode(mode).text(folder)


def split_lines(lines: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, bad lines) from a frame of ``value`` lines.

    A line is good when it has exactly six fields and fields two to five are
    optionally signed integers that fit BIGINT, or ``null``, which counts as 0.
    """
    parts = F.split(F.col("value"), SEPARATOR, -1)
    good = F.size(parts) == 6
    for field in (F.get(parts, i) for i in range(1, 5)):
        good = good & field.rlike(COUNTER_FIELD) & ((field == NULL_TEXT) | field.try_cast("bigint").isNotNull())
    tagged = lines.select("value", parts.alias("parts"), F.coalesce(good, F.lit(False)).alias("good"))
    rows = tagged.where("good").select(
        F.col("parts")[0].alias(id_col),
        *[F.coalesce(F.col("parts")[i].try_cast("bigint"), F.lit(0)).alias(c) for i, c in zip(range(1, 5), DAILY_VALUES)],
        F.col("parts")[5].alias("day_time"),
    )
    bad = tagged.where(~F.col("good")).select("value")
    return rows, bad


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The export's lines, read with the declared one-column schema."""
    return spark.read.schema(LINE_SCHEMA).text(folder)


def read_export(spark: SparkSession, folder: str, id_col: str, bad_folder: str | None = None) -> DataFrame:
    """Typed rows of an export; lines that do not parse go to ``bad_folder``."""
    rows, bad = split_lines(read_lines(spark, folder), id_col)
    if bad_folder is not None:
        bad.write.mode("overwrite").text(bad_folder)
    return rows

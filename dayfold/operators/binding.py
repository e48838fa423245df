"""Bind an hourly counter table to the five columns the daily rollup needs.

Hourly tables are loaded by an upstream job and their column names are not
always reliable.  When the id, the three counters and ``day_time`` exist by
name they are taken by name; otherwise by position (first, third, fourth, fifth
and second-to-last column), the layout the hourly loader writes.  The stored
total and the hour are dropped: the total is recomputed after the rollup.
Counters become BIGINT with NULL counted as 0; id and day are copied as they
are (NULL stays NULL, case and blanks kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.functions.counters import bigint_or_zero
from dayfold.schemas import COUNTERS


def bind_hourly(hourly: DataFrame, id_col: str) -> DataFrame:
    """Project ``id, publish, view, comment, day_time`` from an hourly table."""
    names = hourly.columns
    wanted = [id_col, *COUNTERS, "day_time"]
    if all(name in names for name in wanted):
        picked = [F.col(f"`{name}`") for name in wanted]
    else:
        if len(names) < 6:
            raise ValueError(f"hourly table needs at least 6 columns, got {names}")
        positions = [0, 2, 3, 4, len(names) - 2]
        picked = [F.col(f"`{names[i]}`") for i in positions]
    ident, publish, view, comment, day = picked
    return hourly.select(
        ident.cast("string").alias(id_col),
        bigint_or_zero(publish).alias("behavior_publish"),
        bigint_or_zero(view).alias("behavior_view"),
        bigint_or_zero(comment).alias("behavior_comment"),
        day.cast("string").alias("day_time"),
    )


def bind_user_hourly(hourly: DataFrame) -> DataFrame:
    return bind_hourly(hourly, "uid")


def bind_article_hourly(hourly: DataFrame) -> DataFrame:
    return bind_hourly(hourly, "aid")

"""Keeping existing daily targets current without a full refresh.

* ``upsert_days``: recompute the days present in an hourly input and replace
  exactly those day partitions; other days keep their rows as stored.
* ``backfill_days``: recompute a text range of days from the hourly rows of
  that range only (the range filter reaches the Parquet scan) and replace the
  range; days of the range without hourly rows are emptied.
* ``append_daily``: add freshly computed rows to a target, touching nothing
  already stored.

All three are partition-level operations on day-partitioned targets, so the
work grows with the days written, not with the size of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.operators import rollup
from dayfold.sinks import daily_targets
from dayfold.sinks.daily_targets import TableTarget


def in_day_range(first_day: str, last_day: str) -> F.Column:
    """Plain text comparison; NULL is never in range."""
    day = F.col("day_time")
    return day.isNotNull() & (day >= F.lit(first_day)) & (day <= F.lit(last_day))


def upsert_days(hourly: DataFrame, target: TableTarget, grain: str) -> DataFrame:
    """Replace the target's rows of every day present in ``hourly``."""
    daily = rollup.rollup_for_grain(hourly, grain)
    daily_targets.replace_days(target, daily)
    return daily_targets.read(hourly.sparkSession, target)


def backfill_days(hourly: DataFrame, target: TableTarget, grain: str, first_day: str, last_day: str) -> None:
    """Recompute ``first_day..last_day`` from the hourly rows of that range."""
    spark = hourly.sparkSession
    daily = rollup.rollup_for_grain(hourly.where(in_day_range(first_day, last_day)), grain)
    daily = daily.checkpoint(eager=True)
    daily_targets.replace_days(target, daily)
    stored = daily_targets.read(spark, target).where(in_day_range(first_day, last_day))
    stale = stored.select("day_time").distinct().join(daily.select("day_time").distinct(), "day_time", "left_anti")
    # One value per stale day of the requested range: bounded by the range length.
    days = [row["day_time"] for row in stale.collect()]
    if days:
        daily_targets.empty_days(target, days, daily)


def append_daily(daily: DataFrame, target) -> None:
    """Append computed daily rows in the target's stored layout."""
    daily_targets.append(target, daily)


def targets_with_grain(user: DataFrame, article: DataFrame) -> DataFrame:
    return rollup.both_grains(
        daily_targets.typed_rows(user, "uid"), daily_targets.typed_rows(article, "aid")
    )

"""Hour-to-day rollups per user and per article.

One ``groupBy(id, day_time)`` with partial (map-side) and final aggregation:
each hot id is reduced to one buffer per input partition before the single
shuffle, so a key holding a third of all rows does not overload one task.

Publish rule for articles: a day with one hourly row keeps that row's publish
as it is; a day with two or more hourly rows publishes at most 1, i.e. the
smaller of 1 and the sum (3 and 0 give 1; 1, 1 and -1 give 1).  Every hourly
row counts toward the row count, all-zero and repeated rows included, so
nothing may be filtered or pre-aggregated before the rollup.  The stored
hourly total is ignored and ``behavior_total`` is recomputed from the capped
publish plus view plus comment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfold.operators.binding import bind_hourly
from dayfold.schemas import DAILY_VALUES


def capped_publish(publish_sum: Column, rows: Column) -> Column:
    """The article publish rule: the sum for one row, else at most 1."""
    return F.when(rows > 1, F.least(publish_sum, F.lit(1).cast("bigint"))).otherwise(publish_sum)


def rollup_with_counts(bound: DataFrame, id_col: str, cap_publish: bool) -> DataFrame:
    """Daily rows plus ``rows_merged`` and the plain ``publish_sum``.

    ``bound`` has the five columns of :func:`bind_hourly`.
    """
    grouped = bound.groupBy(id_col, "day_time").agg(
        F.sum("behavior_publish").alias("publish_sum"),
        F.sum("behavior_view").alias("behavior_view"),
        F.sum("behavior_comment").alias("behavior_comment"),
        F.count(F.lit(1)).alias("rows_merged"),
    )
    publish = (
        capped_publish(F.col("publish_sum"), F.col("rows_merged"))
        if cap_publish
        else F.col("publish_sum")
    )
    return grouped.select(
        id_col,
        (publish + F.col("behavior_view") + F.col("behavior_comment")).alias("behavior_total"),
        publish.alias("behavior_publish"),
        "behavior_view",
        "behavior_comment",
        "day_time",
        "rows_merged",
        "publish_sum",
    )


def daily_rollup(bound: DataFrame, id_col: str, cap_publish: bool) -> DataFrame:
    """``id, behavior_total, behavior_publish, behavior_view, behavior_comment, day_time``."""
    return rollup_with_counts(bound, id_col, cap_publish).select(id_col, *DAILY_VALUES, "day_time")


def user_daily_rollup(hourly: DataFrame) -> DataFrame:
    """One row per exact (uid, day_time); counters summed, NULL as 0."""
    return daily_rollup(bind_hourly(hourly, "uid"), "uid", cap_publish=False)


def article_daily_rollup(hourly: DataFrame) -> DataFrame:
    """One row per exact (aid, day_time) with the article publish rule."""
    return daily_rollup(bind_hourly(hourly, "aid"), "aid", cap_publish=True)


def rollup_for_grain(hourly: DataFrame, grain: str) -> DataFrame:
    return user_daily_rollup(hourly) if grain == "uid" else article_daily_rollup(hourly)


def with_grain(daily: DataFrame, grain: str) -> DataFrame:
    """Rename the id column to ``id`` and prefix a ``grain`` column."""
    id_col = "uid" if grain == "uid" else "aid"
    rest = [c for c in daily.columns if c != id_col]
    return daily.select(F.lit(grain).alias("grain"), F.col(id_col).alias("id"), *rest)


def both_grains(user_rows: DataFrame, article_rows: DataFrame) -> DataFrame:
    """Union of user and article rows under ``grain, id, ...``."""
    return with_grain(user_rows, "uid").unionByName(with_grain(article_rows, "aid"))


def rows_merged(hourly: DataFrame, grain: str) -> DataFrame:
    """Hourly rows behind each daily row: ``id, day_time, rows_merged``."""
    id_col = "uid" if grain == "uid" else "aid"
    bound = bind_hourly(hourly, id_col)
    return bound.groupBy(id_col, "day_time").agg(F.count(F.lit(1)).alias("rows_merged"))


def cap_effect(hourly_articles: DataFrame) -> DataFrame:
    """Article days whose capped publish differs from the plain publish sum."""
    full = rollup_with_counts(bind_hourly(hourly_articles, "aid"), "aid", cap_publish=True)
    return full.where(F.col("behavior_publish") != F.col("publish_sum")).select(
        "aid",
        "day_time",
        "rows_merged",
        "publish_sum",
        F.col("behavior_publish").alias("publish_capped"),
    )

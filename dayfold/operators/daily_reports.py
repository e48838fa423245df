"""Reports over the daily rollups: control totals, activity and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayfold.operators.binding import bind_hourly
from dayfold.operators.rollup import rollup_with_counts

ACCURACY = 10000


def daily_control_totals(hourly: DataFrame, grain: str) -> DataFrame:
    """Per day: hourly rows in, daily rows out, and the daily column sums.

    ``capped_groups`` counts daily groups of two or more hourly rows whose
    plain publish sum exceeds 1, reported for both grains.  The rollup and
    the per-day fold are two chained aggregations over pre-aggregated rows.
    """
    id_col = "uid" if grain == "uid" else "aid"
    daily = rollup_with_counts(bind_hourly(hourly, id_col), id_col, cap_publish=(grain == "aid"))
    per_day = daily.groupBy("day_time").agg(
        F.sum("rows_merged").alias("hourly_rows"),
        F.count(F.lit(1)).alias("daily_rows"),
        F.sum("behavior_total").alias("sum_total"),
        F.sum("behavior_publish").alias("sum_publish"),
        F.sum("behavior_view").alias("sum_view"),
        F.sum("behavior_comment").alias("sum_comment"),
        F.count_if((F.col("rows_merged") >= 2) & (F.col("publish_sum") > 1)).alias("capped_groups"),
    )
    return per_day.select(
        F.lit(grain).alias("grain"),
        "day_time",
        "hourly_rows",
        "daily_rows",
        "sum_total",
        "sum_publish",
        "sum_view",
        "sum_comment",
        "capped_groups",
    )


def daily_active_users(user_daily: DataFrame) -> DataFrame:
    """Per day, the rollup rows with a non-NULL uid and a positive total."""
    active = user_daily.where(F.col("uid").isNotNull() & (F.col("behavior_total") > 0))
    return active.groupBy("day_time").agg(F.count(F.lit(1)).alias("active_users"))


def user_days_active(user_daily: DataFrame) -> DataFrame:
    """Per user: active days and the first and last of them in text order."""
    active = user_daily.where(
        F.col("uid").isNotNull() & F.col("day_time").isNotNull() & (F.col("behavior_total") > 0)
    )
    return active.groupBy("uid").agg(
        # Rollup rows are unique per (uid, day_time), so a row count is the day count.
        F.count(F.lit(1)).alias("active_days"),
        F.min("day_time").alias("first_day"),
        F.max("day_time").alias("last_day"),
    )


# A day text must be zero-padded yyyy-MM-dd to count as a calendar date.
PADDED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def user_active_streaks(user_daily: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive active calendar days.

    Gaps and islands: within a user, ``date - row_number`` is constant along a
    run of consecutive dates (rollup rows are unique per user and day).  The window is partitioned by user over daily
    rows, so one task holds at most one row per calendar day of a user; runs
    are then folded with plain aggregations and the earliest longest run is
    picked with ``min_by`` over an ordering key, not by sorting the groups.
    """
    day = F.try_to_date(F.col("day_time"), "yyyy-MM-dd")
    active = (
        user_daily.where(
            F.col("uid").isNotNull()
            & (F.col("behavior_total") > 0)
            & F.col("day_time").rlike(PADDED_DAY)
        )
        .select("uid", day.alias("day"))
        .where(F.col("day").isNotNull())
    )
    order = Window.partitionBy("uid").orderBy("day")
    islands = active.withColumn(
        "island", F.date_sub(F.col("day"), F.row_number().over(order))
    )
    runs = islands.groupBy("uid", "island").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("day").alias("start")
    )
    # Longest run first, earliest start among equals.
    best = runs.groupBy("uid").agg(
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("streak_start"),
    )
    return best.select("uid", "longest_streak", F.col("streak_start").cast("string").alias("streak_start"))


def top_articles_per_day(article_daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed articles of each day, ties by aid ascending.

    ``row_number() <= k`` over a day window lets Spark insert a partial
    window group limit before the shuffle, so each task sends at most ``k``
    rows per day instead of every article of that day.
    """
    rows = article_daily.where(F.col("aid").isNotNull() & F.col("day_time").isNotNull())
    order = Window.partitionBy("day_time").orderBy(F.col("behavior_view").desc(), F.col("aid").asc())
    ranked = rows.select("day_time", "aid", "behavior_view", F.row_number().over(order).alias("view_rank"))
    return ranked.where(F.col("view_rank") <= k).select(
        "day_time", F.col("view_rank").cast("int").alias("view_rank"), "aid", "behavior_view"
    )


def article_lifetime_totals(article_daily: DataFrame) -> DataFrame:
    """Per article, sums over all its daily rows (publish summed after each day's cap)."""
    return article_daily.groupBy("aid").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("behavior_total").alias("behavior_total"),
        F.sum("behavior_publish").alias("behavior_publish"),
        F.sum("behavior_view").alias("behavior_view"),
        F.sum("behavior_comment").alias("behavior_comment"),
    )


def view_quantiles(article_daily: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of daily article views per day.

    ``percentile_approx`` keeps a mergeable quantile summary per day, built
    map-side and merged after the shuffle, with rank error at most
    ``1 / accuracy`` of the day's row count.
    """
    quantiles = F.percentile_approx("behavior_view", [0.5, 0.9, 0.99], accuracy)
    per_day = article_daily.where(F.col("day_time").isNotNull()).groupBy("day_time").agg(quantiles.alias("q"))
    return per_day.select(
        "day_time",
        F.col("q")[0].cast("bigint").alias("p50_view"),
        F.col("q")[1].cast("bigint").alias("p90_view"),
        F.col("q")[2].cast("bigint").alias("p99_view"),
    )

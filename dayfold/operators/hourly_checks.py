"""Data checks on the stored hourly counter tables, run before a rollup.

All checks are single aggregations (or one filter) over the hourly table, so
they cost one scan and at most one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.functions.counters import bigint_or_zero
from dayfold.schemas import COUNTERS


def computed_total():
    return sum((bigint_or_zero(F.col(c)) for c in COUNTERS[1:]), bigint_or_zero(F.col(COUNTERS[0])))


def stored_total_mismatch(hourly: DataFrame, id_col: str, grain: str) -> DataFrame:
    """Rows whose stored total is NULL or differs from publish + view + comment."""
    total = computed_total()
    return hourly.where(
        F.col("behavior_total").isNull() | (F.col("behavior_total").cast("bigint") != total)
    ).select(
        F.lit(grain).alias("grain"),
        F.col(id_col).alias("id"),
        "day_time",
        "hour_time",
        F.col("behavior_total").alias("stored_total"),
        total.alias("computed_total"),
    )


def duplicate_hour_keys(hourly: DataFrame, id_col: str, grain: str) -> DataFrame:
    """Hourly keys present in two or more rows, with the number of distinct rows.

    Two aggregations: full rows are first counted per distinct row (one shuffle
    of pre-aggregated rows), then folded per key.  Both shuffle on keys that
    include the key of the next step's grouping, so Catalyst reuses the first
    exchange's partitioning where it can.
    """
    full_rows = hourly.groupBy(*hourly.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = full_rows.groupBy(id_col, "day_time", "hour_time").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(grain).alias("grain"),
        F.col(id_col).alias("id"),
        "day_time",
        "hour_time",
        "row_count",
        "versions",
    )


def hourly_table_summary(hourly: DataFrame, id_col: str, grain: str) -> DataFrame:
    """One row of problem counts for an hourly table.

    Three aggregation levels and no join: full rows are counted per distinct
    row, those are folded per (id, day_time, hour_time) key, and the keys are
    folded into one global row.  Every per-row flag is carried up as a sum
    weighted by its row's copies, so each level only shuffles pre-aggregated
    rows.  An empty table still gives its one row of zeros.
    """
    counters = [F.col(c) for c in COUNTERS]
    any_null = counters[0].isNull() | counters[1].isNull() | counters[2].isNull()
    any_negative = F.coalesce((counters[0] < 0) | (counters[1] < 0) | (counters[2] < 0), F.lit(False))
    mismatch = F.col("behavior_total").isNull() | (F.col("behavior_total").cast("bigint") != computed_total())
    flags = {
        "null_id": F.col(id_col).isNull(),
        "null_day": F.col("day_time").isNull(),
        "null_hour": F.col("hour_time").isNull(),
        "null_counter": any_null,
        "negative_counter": any_negative,
        "total_mismatch": mismatch,
    }
    full_rows = hourly.groupBy(*hourly.columns).agg(F.count(F.lit(1)).alias("copies"))
    weighted = full_rows.select(
        id_col,
        "day_time",
        "hour_time",
        "copies",
        *[F.when(flag, F.col("copies")).otherwise(F.lit(0)).alias(name) for name, flag in flags.items()],
    )
    per_key = weighted.groupBy(id_col, "day_time", "hour_time").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(name).alias(name) for name in flags],
    )
    total = per_key.agg(
        F.sum("copies").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        *[F.sum(name).alias(name) for name in flags],
    )

    def zero(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return total.select(
        F.lit(grain).alias("grain"),
        zero("row_count").alias("row_count"),
        *[zero(name).alias(name) for name in flags],
        (zero("row_count") - zero("distinct_rows")).alias("duplicate_rows"),
        (zero("row_count") - zero("distinct_keys")).alias("repeated_key_rows"),
    )


def hourly_activity_profile(hourly: DataFrame) -> DataFrame:
    """Totals by hour of day over every id and day; the stored total ignored."""
    publish, view, comment = (bigint_or_zero(F.col(c)) for c in COUNTERS)
    grouped = hourly.groupBy("hour_time").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(publish).alias("sum_publish"),
        F.sum(view).alias("sum_view"),
        F.sum(comment).alias("sum_comment"),
    )
    return grouped.select(
        "hour_time",
        "row_count",
        (F.col("sum_publish") + F.col("sum_view") + F.col("sum_comment")).alias("sum_total"),
        "sum_publish",
        "sum_view",
        "sum_comment",
    )

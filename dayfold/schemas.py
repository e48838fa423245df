"""Declared schemas and column names of the behaviour tables."""

from __future__ import annotations

from pyspark.sql import types as T

COUNTERS = ("behavior_publish", "behavior_view", "behavior_comment")
DAILY_VALUES = ("behavior_total",) + COUNTERS

# Raw behaviour log as delivered by the collectors.
BEHAVIOR_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("publish", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("aid", T.StringType()),
        T.StructField("behavior_time", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LOG_COLUMNS = tuple(f.name for f in BEHAVIOR_LOG.fields)


def hourly_schema(id_col: str) -> T.StructType:
    """Stored hourly counters per user (``uid``) or per article (``aid``)."""
    return T.StructType(
        [
            T.StructField(id_col, T.StringType()),
            T.StructField("behavior_total", T.IntegerType()),
            T.StructField("behavior_publish", T.IntegerType()),
            T.StructField("behavior_view", T.IntegerType()),
            T.StructField("behavior_comment", T.IntegerType()),
            T.StructField("day_time", T.StringType()),
            T.StructField("hour_time", T.IntegerType()),
        ]
    )


def daily_schema(id_col: str, counter_type: T.DataType = T.LongType()) -> T.StructType:
    """Daily rows per user or article; BIGINT in frames, INT in stored targets."""
    return T.StructType(
        [T.StructField(id_col, T.StringType())]
        + [T.StructField(c, counter_type) for c in DAILY_VALUES]
        + [T.StructField("day_time", T.StringType())]
    )


def daily_columns(id_col: str) -> list[str]:
    return [id_col, *DAILY_VALUES, "day_time"]


def hourly_columns(id_col: str) -> list[str]:
    return [id_col, *DAILY_VALUES, "day_time", "hour_time"]


GRAIN_IDS = {"uid": "uid", "aid": "aid"}

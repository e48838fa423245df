"""Upstream jobs: behaviour log to hourly tables, and on to the daily tables.

``log_to_hourly_tables`` makes one pass over the log: every record is tagged
with its problems, copies are dropped by ``log_id`` in one hash aggregation,
and the tagged records are written once, partitioned by ``status`` into the
usable records (the clean table) and the quarantine with its reasons.  The
hourly tables are then aggregated from the clean table (which cuts lineage,
so the de-duplication never runs twice) and written partitioned by
``day_time`` with dynamic partition overwrite: a rerun replaces exactly the
days it writes.

``log_to_daily_tables`` makes the same checked split, then aggregates hours
and rolls them up to days in one plan for the daily refresh, so the article
publish rule sees hourly rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold import session
from dayfold.operators import behavior_log, rollup
from dayfold.plans import refresh
from dayfold.plans.log_queries import (
    HOURLY_COUNTS_BY_ARTICLE_SQL,
    HOURLY_COUNTS_BY_USER_SQL,
    PARSED_LOG_SQL,
    REASONS_SQL,
)
from dayfold.schemas import BEHAVIOR_LOG, LOG_COLUMNS, hourly_columns
from dayfold.sinks.layout import rebalanced
from dayfold.sources import tables

CHECKED_LOG = T.StructType(
    BEHAVIOR_LOG.fields
    + [T.StructField(f"parsed_{c}", T.LongType()) for c in behavior_log.TEXT_COUNTERS]
    + [T.StructField("hour_bucket", T.LongType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
)
USABLE = "usable"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LogLayout:
    """Where the upstream job keeps its outputs."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def clean(self) -> str:
        return f"{self.records}/status={USABLE}"

    @property
    def quarantine(self) -> str:
        return f"{self.records}/status={QUARANTINE}"

    def hourly(self, grain: str) -> str:
        return f"{self.root}/userbehaviorhour_{grain}"


def write_checked_records(log: DataFrame, layout: LogLayout, zone: str = "UTC") -> None:
    """Tag, de-duplicate and write every record once, split by status.

    Records are written from where the de-duplication left them: its shuffle is
    by ``log_id`` and spreads evenly, while ``status`` has only two values.
    """
    tagged = behavior_log.tagged_records(log, zone)
    status = F.when(F.size("reasons") == 0, F.lit(USABLE)).otherwise(F.lit(QUARANTINE))
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(layout.records)


def read_usable(spark: SparkSession, layout: LogLayout, zone: str = "UTC") -> DataFrame:
    """The clean records with the values parsed when they were written."""
    return behavior_log.usable_from_tagged(spark.read.schema(CHECKED_LOG).parquet(layout.clean), zone)


def read_quarantine(spark: SparkSession, layout: LogLayout) -> DataFrame:
    return spark.read.schema(CHECKED_LOG).parquet(layout.quarantine)


def write_hourly(usable: DataFrame, layout: LogLayout) -> None:
    """Aggregate the clean records per user and per article hour; replace those days."""
    for grain in ("uid", "aid"):
        hourly = behavior_log.hourly_counts(usable, grain)
        (
            rebalanced(hourly, "day_time")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day_time")
            .parquet(layout.hourly(grain))
        )


def read_hourly(spark: SparkSession, layout: LogLayout, grain: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(grain, T.StringType()),
            T.StructField("behavior_total", T.LongType()),
            T.StructField("behavior_publish", T.LongType()),
            T.StructField("behavior_view", T.LongType()),
            T.StructField("behavior_comment", T.LongType()),
            T.StructField("hour_time", T.IntegerType()),
            T.StructField("day_time", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(layout.hourly(grain)).select(*hourly_columns(grain))


def run_log_to_hourly(spark: SparkSession, log: DataFrame, layout: LogLayout, zone: str = "UTC") -> None:
    write_checked_records(log, layout, zone)
    write_hourly(read_usable(spark, layout, zone), layout)


def log_to_hourly_tables(spark: SparkSession, folder: str, zone: str = "UTC", out: str | None = None) -> DataFrame:
    """Behaviour log to both hourly tables; returns both as written, with grain."""
    layout = LogLayout(out or session.fresh_folder(spark, "log-to-hourly"))
    run_log_to_hourly(spark, tables.read_log(spark, folder), layout, zone)
    user = read_hourly(spark, layout, "uid")
    article = read_hourly(spark, layout, "aid")
    return rollup.with_grain(user, "uid").unionByName(rollup.with_grain(article, "aid"))


def behavior_log_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the log into clean records and a quarantine; returns the quarantine."""
    layout = LogLayout(out or session.fresh_folder(spark, "log-quarantine"))
    write_checked_records(tables.read_log(spark, folder), layout)
    return read_quarantine(spark, layout).select(*LOG_COLUMNS, "reasons")


def log_to_daily_tables(
    spark: SparkSession, folder: str, zone: str = "UTC", out: str | None = None, user_target=None, article_target=None
) -> DataFrame:
    """Behaviour log through the hourly grain, replacing both daily targets.

    The log is checked and split once (clean table and quarantine); the
    hourly counters are aggregated from the clean table and rolled up to days
    in the same plan, so the article publish rule sees hourly rows without
    the hourly tables being written.
    """
    layout = LogLayout(out or session.fresh_folder(spark, "log-to-daily"))
    write_checked_records(tables.read_log(spark, folder), layout, zone)
    usable = read_usable(spark, layout, zone)
    report = refresh.refresh_targets(
        spark,
        behavior_log.hourly_counts(usable, "uid"),
        behavior_log.hourly_counts(usable, "aid"),
        user_target or refresh.default_target(spark, refresh.USER_TARGET, "uid"),
        article_target or refresh.default_target(spark, refresh.ARTICLE_TARGET, "aid"),
    )
    return report.rows()


# Reference SQL (DuckDB dialect), wall times read in UTC.

LOG_TO_HOURLY_TABLES_SQL = f"""
SELECT 'uid' AS grain, uid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time, hour_time FROM ({HOURLY_COUNTS_BY_USER_SQL}) u
UNION ALL
SELECT 'aid' AS grain, aid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time, hour_time FROM ({HOURLY_COUNTS_BY_ARTICLE_SQL}) a
"""


def _daily_from_hourly_sql(hourly_sql: str, id_col: str, cap: bool) -> str:
    publish = "CASE WHEN n > 1 THEN LEAST(s, 1) ELSE s END" if cap else "s"
    return f"""
SELECT {id_col}, CAST({publish} + v + c AS BIGINT) AS behavior_total,
       CAST({publish} AS BIGINT) AS behavior_publish, CAST(v AS BIGINT) AS behavior_view,
       CAST(c AS BIGINT) AS behavior_comment, day_time
FROM (SELECT {id_col}, day_time, COUNT(*) AS n, SUM(behavior_publish) AS s,
             SUM(behavior_view) AS v, SUM(behavior_comment) AS c
      FROM ({hourly_sql}) h GROUP BY {id_col}, day_time) g
"""


LOG_TO_DAILY_USER_SQL = _daily_from_hourly_sql(HOURLY_COUNTS_BY_USER_SQL, "uid", cap=False)
LOG_TO_DAILY_ARTICLE_SQL = _daily_from_hourly_sql(HOURLY_COUNTS_BY_ARTICLE_SQL, "aid", cap=True)

LOG_TO_DAILY_TABLES_SQL = f"""
SELECT 'uid' AS grain, uid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({LOG_TO_DAILY_USER_SQL}) u
UNION ALL
SELECT 'aid' AS grain, aid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({LOG_TO_DAILY_ARTICLE_SQL}) a
"""

BEHAVIOR_LOG_QUARANTINE_SQL = f"""
SELECT l.*, r.reasons
FROM (SELECT DISTINCT * FROM behavior_log) l
JOIN (SELECT log_id, {REASONS_SQL} AS reasons FROM ({PARSED_LOG_SQL}) p) r USING (log_id)
WHERE len(r.reasons) > 0
"""

STREAMING_ACTIVE_USERS_SQL = f"""
SELECT day_time, CAST(COUNT(*) AS BIGINT) AS active_users
FROM ({LOG_TO_DAILY_USER_SQL}) d
WHERE uid IS NOT NULL AND behavior_total > 0
GROUP BY day_time
"""

"""Read-only jobs over the raw behaviour log.

Each job takes a session, the folder of stored tables and, where time matters,
the zone in which device wall times are read (UTC by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold.operators import audience, behavior_log
from dayfold.sources import tables


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_log(spark, folder)


def log_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct log_id with all eight stored columns."""
    return behavior_log.dedup(_log(spark, folder))


def clean_text_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed counters per distinct record, with a flag for malformed text."""
    return behavior_log.clean_text_counters(_log(spark, folder))


def event_hour_bucket(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Hour bucket in epoch seconds per distinct record, time read in ``zone``."""
    return behavior_log.event_hour_bucket(_log(spark, folder), zone)


def event_hour_of_day(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Hour of day of each record's bucket in ``zone``."""
    return behavior_log.event_hour_of_day(_log(spark, folder), zone)


def event_day(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Day (yyyy-MM-dd) of each record's bucket in ``zone``."""
    return behavior_log.event_day(_log(spark, folder), zone)


def event_time_label(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Date-time label of each record's bucket in ``zone``; '' for bucket 0."""
    return behavior_log.event_time_label(_log(spark, folder), zone)


def behavior_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records the hourly job cannot use, with reasons."""
    return behavior_log.validation(_log(spark, folder))


def hourly_counts_by_user(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Usable distinct records counted per user and hour."""
    return behavior_log.hourly_counts(behavior_log.usable_parsed(_log(spark, folder), zone), "uid")


def hourly_counts_by_article(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Usable distinct records counted per article and hour."""
    return behavior_log.hourly_counts(behavior_log.usable_parsed(_log(spark, folder), zone), "aid")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, how late records arrive after their device time."""
    return behavior_log.late_arrivals(_log(spark, folder))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """User and article ids holding at least 1% of the distinct records."""
    return behavior_log.hot_keys(_log(spark, folder))


def id_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that differ only by case, outer white space or character width."""
    return audience.id_variants(_log(spark, folder))


def article_unique_viewers(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Exact distinct viewing users per article and day."""
    return audience.article_unique_viewers(_log(spark, folder), zone)


def approx_article_unique_viewers(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Estimated distinct viewing users per article and day."""
    return audience.approx_article_unique_viewers(_log(spark, folder), zone)


def approx_daily_active_users(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Estimated distinct users with a usable record per day."""
    return audience.approx_daily_active_users(_log(spark, folder), zone)


def heavy_hitter_articles(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Per day, articles drawing at least 1% of the day's views."""
    return audience.heavy_hitter_articles(_log(spark, folder), zone)


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables
# registered as views under their own names, with wall times read in UTC.
# Tests compare each job with it.


def _counter_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL OR {column} = 'null' THEN CAST(0 AS BIGINT)
            WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *')
            THEN CAST(TRY_CAST(trim({column}) AS INTEGER) AS BIGINT)
            ELSE NULL END"""


_SECONDS = """epoch(try_strptime(regexp_extract(regexp_replace(behavior_time, '[ \t]+', ' ', 'g'),
      '^ ?([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})', 1),
      '%Y-%m-%d %H:%M:%S'))::BIGINT"""

PARSED_LOG_SQL = f"""
SELECT DISTINCT log_id, uid, aid,
       {_counter_sql('publish')} AS publish,
       {_counter_sql('view')} AS view,
       {_counter_sql('comment')} AS comment,
       behavior_time,
       {_SECONDS} AS event_seconds,
       {_SECONDS} - ({_SECONDS}) % 3600 AS hour_bucket,
       received_at
FROM behavior_log
"""

TIMED_LOG_SQL = f"""
SELECT *, strftime(make_timestamp(hour_bucket * 1000000), '%Y-%m-%d') AS day_time,
       CAST(hour(make_timestamp(hour_bucket * 1000000)) AS INTEGER) AS hour_time
FROM ({PARSED_LOG_SQL}) p
"""

USABLE_LOG_SQL = f"""
SELECT * FROM ({TIMED_LOG_SQL}) t
WHERE publish IS NOT NULL AND view IS NOT NULL AND comment IS NOT NULL AND hour_bucket IS NOT NULL
"""

LOG_REPLAY_DEDUP_SQL = "SELECT DISTINCT * FROM behavior_log"

CLEAN_TEXT_COUNTERS_SQL = f"""
SELECT log_id, publish, view, comment,
       publish IS NOT NULL AND view IS NOT NULL AND comment IS NOT NULL AS counters_ok
FROM ({PARSED_LOG_SQL}) p
"""

EVENT_HOUR_BUCKET_SQL = f"SELECT log_id, behavior_time, hour_bucket FROM ({PARSED_LOG_SQL}) p"

EVENT_HOUR_OF_DAY_SQL = f"""
SELECT log_id, CAST(hour(make_timestamp(hour_bucket * 1000000)) AS INTEGER) AS hour_of_day
FROM ({PARSED_LOG_SQL}) p
"""

EVENT_DAY_SQL = f"""
SELECT log_id, strftime(make_timestamp(hour_bucket * 1000000), '%Y-%m-%d') AS day_time
FROM ({PARSED_LOG_SQL}) p
"""

EVENT_TIME_LABEL_SQL = f"""
SELECT log_id, CASE WHEN hour_bucket = 0 THEN ''
                    ELSE strftime(make_timestamp(hour_bucket * 1000000), '%Y-%m-%d %H:%M:%S') END AS label
FROM ({PARSED_LOG_SQL}) p
"""

REASONS_SQL = """list_filter([
    CASE WHEN publish IS NULL THEN 'bad_publish' END,
    CASE WHEN view IS NULL THEN 'bad_view' END,
    CASE WHEN comment IS NULL THEN 'bad_comment' END,
    CASE WHEN hour_bucket IS NULL THEN 'bad_time' END], lambda x: x IS NOT NULL)"""

BEHAVIOR_LOG_VALIDATION_SQL = f"""
SELECT log_id, reasons FROM (SELECT log_id, {REASONS_SQL} AS reasons FROM ({PARSED_LOG_SQL}) p) r
WHERE len(reasons) > 0
"""


def _hourly_counts_sql(id_col: str, only: str = "TRUE") -> str:
    return f"""
SELECT {id_col}, CAST(SUM(publish) + SUM(view) + SUM(comment) AS BIGINT) AS behavior_total,
       CAST(SUM(publish) AS BIGINT) AS behavior_publish, CAST(SUM(view) AS BIGINT) AS behavior_view,
       CAST(SUM(comment) AS BIGINT) AS behavior_comment, day_time, hour_time
FROM ({USABLE_LOG_SQL}) u WHERE {only}
GROUP BY {id_col}, day_time, hour_time
"""


HOURLY_COUNTS_BY_USER_SQL = _hourly_counts_sql("uid")
HOURLY_COUNTS_BY_ARTICLE_SQL = _hourly_counts_sql("aid")
#: Without records that arrived more than 72 hours after their hour.
HOURLY_COUNTS_BY_USER_ON_TIME_SQL = _hourly_counts_sql("uid", "epoch_us(received_at) <= (hour_bucket + 3600 + 72 * 3600) * 1000000")

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT strftime(make_timestamp(event_seconds * 1000000), '%Y-%m-%d') AS day_time,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS late_1h,
       CAST(COUNT(*) FILTER (WHERE lateness > 86400) AS BIGINT) AS late_24h,
       CAST(COUNT(*) FILTER (WHERE lateness < 0) AS BIGINT) AS early,
       CAST(MAX(lateness) AS BIGINT) AS max_lateness_seconds
FROM (SELECT event_seconds, CAST(epoch(received_at) AS BIGINT) - event_seconds AS lateness
      FROM ({PARSED_LOG_SQL}) p WHERE event_seconds IS NOT NULL) t
GROUP BY 1
"""

HOT_KEY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT log_id, uid, aid FROM behavior_log),
n AS (SELECT COUNT(*) AS n FROM d),
k AS (
  SELECT 'uid' AS column_name, uid AS key_value, COUNT(*) AS records FROM d GROUP BY uid
  UNION ALL
  SELECT 'aid' AS column_name, aid AS key_value, COUNT(*) AS records FROM d GROUP BY aid
)
SELECT column_name, key_value, CAST(records AS BIGINT) AS records,
       CAST(records AS DOUBLE) / n.n AS share
FROM k, n
WHERE records >= 0.01 * n.n
"""

ARTICLE_UNIQUE_VIEWERS_SQL = f"""
SELECT aid, day_time, CAST(COUNT(DISTINCT uid) AS BIGINT) AS viewers
FROM ({USABLE_LOG_SQL}) u
WHERE view > 0 AND uid IS NOT NULL AND aid IS NOT NULL
GROUP BY aid, day_time
"""

HEAVY_HITTER_ARTICLES_SQL = f"""
WITH a AS (SELECT day_time, aid, SUM(view) AS views FROM ({USABLE_LOG_SQL}) u GROUP BY day_time, aid),
t AS (SELECT day_time, SUM(views) AS total FROM a GROUP BY day_time)
SELECT a.day_time, a.aid, CAST(a.views AS BIGINT) AS views_estimate
FROM a JOIN t ON a.day_time IS NOT DISTINCT FROM t.day_time
WHERE a.views >= 0.01 * t.total
"""

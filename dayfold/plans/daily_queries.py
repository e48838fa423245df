"""Read-only jobs over the hourly counter tables and the loaded daily targets.

Each job takes a session and the folder that holds the stored tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators import daily_reports, hourly_checks, rollup, targets
from dayfold.operators.binding import bind_hourly
from dayfold.sources import tables

GRAINS = ("uid", "aid")


def _hourly(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    return tables.read_hourly(spark, folder, grain)


def user_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact (uid, day_time) with summed counters."""
    return rollup.user_daily_rollup(_hourly(spark, folder, "uid"))


def article_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact (aid, day_time) with the article publish rule."""
    return rollup.article_daily_rollup(_hourly(spark, folder, "aid"))


def bind_user_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly user table bound to the five columns the rollup needs."""
    return bind_hourly(_hourly(spark, folder, "uid"), "uid")


def bind_article_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly article table bound to the five columns the rollup needs."""
    return bind_hourly(_hourly(spark, folder, "aid"), "aid")


def rows_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows behind every daily row of both grains."""
    parts = [
        rollup.rows_merged(_hourly(spark, folder, g), g).select(
            F.lit(g).alias("grain"), F.col(g).alias("id"), "day_time", "rows_merged"
        )
        for g in GRAINS
    ]
    return parts[0].unionByName(parts[1])


def day_slice(spark: SparkSession, folder: str, day: str = "2025-03-07") -> DataFrame:
    """Every hourly user row of one exact day text; the filter reaches the scan."""
    return _hourly(spark, folder, "uid").where(F.col("day_time") == F.lit(day))


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct day texts of each hourly table, NULL once when present."""
    parts = [
        _hourly(spark, folder, g).select("day_time").distinct().select(F.lit(g).alias("grain"), "day_time")
        for g in GRAINS
    ]
    return parts[0].unionByName(parts[1])


def day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct day texts per table, NULL counted as one day when present."""
    days = distinct_days(spark, folder)
    counted = days.groupBy("grain").agg(F.count(F.lit(1)).alias("days"))
    # A table with no rows still reports 0 days.
    grains = days.sparkSession.createDataFrame([(g,) for g in GRAINS], "grain string")
    return grains.join(counted, "grain", "left").select(
        "grain", F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days")
    )


def daily_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per grain and day: hourly rows in, daily rows out, column sums and capped groups."""
    parts = [daily_reports.daily_control_totals(_hourly(spark, folder, g), g) for g in GRAINS]
    return parts[0].unionByName(parts[1])


def cap_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    """Article days whose capped publish differs from the plain publish sum."""
    return rollup.cap_effect(_hourly(spark, folder, "aid"))


def catalog_table_scan(spark: SparkSession, folder: str, table_name: str = tables.HOURLY_ARTICLE) -> DataFrame:
    """Register the folder's stored table under its name, then scan it by name."""
    tables.register_folder_table(spark, folder, table_name)
    return tables.catalog_table_scan(spark, table_name)


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly user rows and counter sums by hour of day."""
    return hourly_checks.hourly_activity_profile(_hourly(spark, folder, "uid"))


def hourly_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One row of data-problem counts per hourly table."""
    parts = [hourly_checks.hourly_table_summary(_hourly(spark, folder, g), g, g) for g in GRAINS]
    return parts[0].unionByName(parts[1])


def hourly_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly keys stored more than once, with the number of distinct versions."""
    parts = [hourly_checks.duplicate_hour_keys(_hourly(spark, folder, g), g, g) for g in GRAINS]
    return parts[0].unionByName(parts[1])


def stored_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows whose stored total differs from the sum of their counters."""
    parts = [hourly_checks.stored_total_mismatch(_hourly(spark, folder, g), g, g) for g in GRAINS]
    return parts[0].unionByName(parts[1])


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users with a positive daily total."""
    return daily_reports.daily_active_users(user_daily_rollup(spark, folder))


def user_days_active(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, active days and the first and last of them."""
    return daily_reports.user_days_active(user_daily_rollup(spark, folder))


def user_active_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the longest run of consecutive active calendar days."""
    return daily_reports.user_active_streaks(user_daily_rollup(spark, folder))


def top_articles_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most viewed articles of each day."""
    return daily_reports.top_articles_per_day(article_daily_rollup(spark, folder), k)


def article_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per article, sums over all its daily rows."""
    return daily_reports.article_lifetime_totals(article_daily_rollup(spark, folder))


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily article views per day."""
    return daily_reports.view_quantiles(article_daily_rollup(spark, folder))


def target_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows stored more than once in the loaded daily tables."""
    parts = [targets.duplicate_rows(tables.read_loaded(spark, folder, g), g, g) for g in GRAINS]
    return parts[0].unionByName(parts[1])


def target_reconciliation_user(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded user target against a fresh user rollup, key by key."""
    return targets.reconcile(user_daily_rollup(spark, folder), tables.read_loaded(spark, folder, "uid"), "uid")


def target_reconciliation_article(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded article target against a fresh article rollup, key by key."""
    return targets.reconcile(
        article_daily_rollup(spark, folder), tables.read_loaded(spark, folder, "aid"), "aid"
    )


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables
# registered as views under their own names.  Tests compare each job with it.

_USER_ROLLUP = """
SELECT uid,
       CAST(SUM(COALESCE(behavior_publish, 0)) + SUM(COALESCE(behavior_view, 0))
            + SUM(COALESCE(behavior_comment, 0)) AS BIGINT) AS behavior_total,
       CAST(SUM(COALESCE(behavior_publish, 0)) AS BIGINT) AS behavior_publish,
       CAST(SUM(COALESCE(behavior_view, 0)) AS BIGINT) AS behavior_view,
       CAST(SUM(COALESCE(behavior_comment, 0)) AS BIGINT) AS behavior_comment,
       day_time
FROM userbehaviorhour_uid
GROUP BY uid, day_time
"""

_ARTICLE_GROUPS = """
SELECT aid, day_time, COUNT(*) AS n,
       SUM(COALESCE(behavior_publish, 0)) AS s,
       SUM(COALESCE(behavior_view, 0)) AS v,
       SUM(COALESCE(behavior_comment, 0)) AS c
FROM userbehaviorhour_aid
GROUP BY aid, day_time
"""

_ARTICLE_ROLLUP = f"""
SELECT aid,
       CAST(CASE WHEN n > 1 THEN LEAST(s, 1) ELSE s END + v + c AS BIGINT) AS behavior_total,
       CAST(CASE WHEN n > 1 THEN LEAST(s, 1) ELSE s END AS BIGINT) AS behavior_publish,
       CAST(v AS BIGINT) AS behavior_view,
       CAST(c AS BIGINT) AS behavior_comment,
       day_time
FROM ({_ARTICLE_GROUPS}) g
"""

USER_DAILY_ROLLUP_SQL = _USER_ROLLUP
ARTICLE_DAILY_ROLLUP_SQL = _ARTICLE_ROLLUP

BIND_USER_HOURLY_SQL = """
SELECT uid, CAST(COALESCE(behavior_publish, 0) AS BIGINT) AS behavior_publish,
       CAST(COALESCE(behavior_view, 0) AS BIGINT) AS behavior_view,
       CAST(COALESCE(behavior_comment, 0) AS BIGINT) AS behavior_comment, day_time
FROM userbehaviorhour_uid
"""

BIND_ARTICLE_HOURLY_SQL = """
SELECT aid, CAST(COALESCE(behavior_publish, 0) AS BIGINT) AS behavior_publish,
       CAST(COALESCE(behavior_view, 0) AS BIGINT) AS behavior_view,
       CAST(COALESCE(behavior_comment, 0) AS BIGINT) AS behavior_comment, day_time
FROM userbehaviorhour_aid
"""

ROWS_MERGED_SQL = """
SELECT 'uid' AS grain, uid AS id, day_time, CAST(COUNT(*) AS BIGINT) AS rows_merged
FROM userbehaviorhour_uid GROUP BY uid, day_time
UNION ALL
SELECT 'aid' AS grain, aid AS id, day_time, CAST(COUNT(*) AS BIGINT) AS rows_merged
FROM userbehaviorhour_aid GROUP BY aid, day_time
"""

DAY_SLICE_SQL = "SELECT * FROM userbehaviorhour_uid WHERE day_time = '2025-03-07'"

DISTINCT_DAYS_SQL = """
SELECT DISTINCT 'uid' AS grain, day_time FROM userbehaviorhour_uid
UNION ALL
SELECT DISTINCT 'aid' AS grain, day_time FROM userbehaviorhour_aid
"""

DAY_COUNT_SQL = """
SELECT 'uid' AS grain, CAST(COUNT(*) AS BIGINT) AS days
FROM (SELECT DISTINCT day_time FROM userbehaviorhour_uid) d
UNION ALL
SELECT 'aid' AS grain, CAST(COUNT(*) AS BIGINT) AS days
FROM (SELECT DISTINCT day_time FROM userbehaviorhour_aid) d
"""

_USER_GROUPS = """
SELECT uid, day_time, COUNT(*) AS n,
       SUM(COALESCE(behavior_publish, 0)) AS s,
       SUM(COALESCE(behavior_view, 0)) AS v,
       SUM(COALESCE(behavior_comment, 0)) AS c
FROM userbehaviorhour_uid
GROUP BY uid, day_time
"""

DAILY_CONTROL_TOTALS_SQL = f"""
SELECT 'uid' AS grain, day_time, CAST(SUM(n) AS BIGINT) AS hourly_rows,
       CAST(COUNT(*) AS BIGINT) AS daily_rows, CAST(SUM(s + v + c) AS BIGINT) AS sum_total,
       CAST(SUM(s) AS BIGINT) AS sum_publish, CAST(SUM(v) AS BIGINT) AS sum_view,
       CAST(SUM(c) AS BIGINT) AS sum_comment,
       CAST(COUNT(*) FILTER (WHERE n >= 2 AND s > 1) AS BIGINT) AS capped_groups
FROM ({_USER_GROUPS}) g GROUP BY day_time
UNION ALL
SELECT 'aid' AS grain, day_time, CAST(SUM(n) AS BIGINT),
       CAST(COUNT(*) AS BIGINT),
       CAST(SUM(CASE WHEN n > 1 THEN LEAST(s, 1) ELSE s END + v + c) AS BIGINT),
       CAST(SUM(CASE WHEN n > 1 THEN LEAST(s, 1) ELSE s END) AS BIGINT),
       CAST(SUM(v) AS BIGINT), CAST(SUM(c) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE n >= 2 AND s > 1) AS BIGINT)
FROM ({_ARTICLE_GROUPS}) g GROUP BY day_time
"""

CAP_EFFECT_REPORT_SQL = f"""
SELECT aid, day_time, CAST(n AS BIGINT) AS rows_merged, CAST(s AS BIGINT) AS publish_sum,
       CAST(LEAST(s, 1) AS BIGINT) AS publish_capped
FROM ({_ARTICLE_GROUPS}) g
WHERE n > 1 AND LEAST(s, 1) <> s
"""

CATALOG_TABLE_SCAN_SQL = "SELECT * FROM userbehaviorhour_aid"

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT hour_time, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(COALESCE(behavior_publish, 0) + COALESCE(behavior_view, 0)
                + COALESCE(behavior_comment, 0)) AS BIGINT) AS sum_total,
       CAST(SUM(COALESCE(behavior_publish, 0)) AS BIGINT) AS sum_publish,
       CAST(SUM(COALESCE(behavior_view, 0)) AS BIGINT) AS sum_view,
       CAST(SUM(COALESCE(behavior_comment, 0)) AS BIGINT) AS sum_comment
FROM userbehaviorhour_uid GROUP BY hour_time
"""


def _validation_sql(table: str, id_col: str, grain: str) -> str:
    total = (
        "COALESCE(behavior_publish, 0) + COALESCE(behavior_view, 0) + COALESCE(behavior_comment, 0)"
    )
    return f"""
SELECT '{grain}' AS grain, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE {id_col} IS NULL) AS BIGINT) AS null_id,
       CAST(COUNT(*) FILTER (WHERE day_time IS NULL) AS BIGINT) AS null_day,
       CAST(COUNT(*) FILTER (WHERE hour_time IS NULL) AS BIGINT) AS null_hour,
       CAST(COUNT(*) FILTER (WHERE behavior_publish IS NULL OR behavior_view IS NULL
                             OR behavior_comment IS NULL) AS BIGINT) AS null_counter,
       CAST(COUNT(*) FILTER (WHERE behavior_publish < 0 OR behavior_view < 0
                             OR behavior_comment < 0) AS BIGINT) AS negative_counter,
       CAST(COUNT(*) FILTER (WHERE behavior_total IS NULL OR behavior_total <> {total}) AS BIGINT)
           AS total_mismatch,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) d) AS BIGINT)
           AS duplicate_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {id_col}, day_time, hour_time
                                              FROM {table}) k) AS BIGINT) AS repeated_key_rows
FROM {table}
"""


HOURLY_TABLE_VALIDATION_SQL = (
    _validation_sql("userbehaviorhour_uid", "uid", "uid")
    + " UNION ALL "
    + _validation_sql("userbehaviorhour_aid", "aid", "aid")
)


def _duplicate_keys_sql(table: str, id_col: str, grain: str) -> str:
    return f"""
SELECT '{grain}' AS grain, {id_col} AS id, day_time, hour_time,
       CAST(SUM(copies) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM {table} GROUP BY ALL) r
GROUP BY {id_col}, day_time, hour_time
HAVING SUM(copies) > 1
"""


HOURLY_DUPLICATE_KEYS_SQL = (
    _duplicate_keys_sql("userbehaviorhour_uid", "uid", "uid")
    + " UNION ALL "
    + _duplicate_keys_sql("userbehaviorhour_aid", "aid", "aid")
)


def _mismatch_sql(table: str, id_col: str, grain: str) -> str:
    total = (
        "CAST(COALESCE(behavior_publish, 0) AS BIGINT) + COALESCE(behavior_view, 0)"
        " + COALESCE(behavior_comment, 0)"
    )
    return f"""
SELECT '{grain}' AS grain, {id_col} AS id, day_time, hour_time, behavior_total AS stored_total,
       CAST({total} AS BIGINT) AS computed_total
FROM {table}
WHERE behavior_total IS NULL OR behavior_total <> {total}
"""


STORED_TOTAL_MISMATCH_SQL = (
    _mismatch_sql("userbehaviorhour_uid", "uid", "uid")
    + " UNION ALL "
    + _mismatch_sql("userbehaviorhour_aid", "aid", "aid")
)

DAILY_ACTIVE_USERS_SQL = f"""
SELECT day_time, CAST(COUNT(*) AS BIGINT) AS active_users
FROM ({_USER_ROLLUP}) r
WHERE uid IS NOT NULL AND behavior_total > 0
GROUP BY day_time
"""

USER_DAYS_ACTIVE_SQL = f"""
SELECT uid, CAST(COUNT(DISTINCT day_time) AS BIGINT) AS active_days,
       MIN(day_time) AS first_day, MAX(day_time) AS last_day
FROM ({_USER_ROLLUP}) r
WHERE uid IS NOT NULL AND day_time IS NOT NULL AND behavior_total > 0
GROUP BY uid
"""

USER_ACTIVE_STREAKS_SQL = f"""
WITH active AS (
  SELECT uid, CAST(day_time AS DATE) AS d
  FROM ({_USER_ROLLUP}) r
  WHERE uid IS NOT NULL AND behavior_total > 0
    AND regexp_full_match(day_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(day_time AS DATE) IS NOT NULL
), islands AS (
  SELECT uid, d, d - CAST(ROW_NUMBER() OVER (PARTITION BY uid ORDER BY d) AS INTEGER) AS island
  FROM active
), runs AS (
  SELECT uid, island, COUNT(*) AS len, MIN(d) AS start FROM islands GROUP BY uid, island
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY uid ORDER BY len DESC, start ASC) AS rn FROM runs
)
SELECT uid, CAST(len AS INTEGER) AS longest_streak, strftime(start, '%Y-%m-%d') AS streak_start
FROM ranked WHERE rn = 1
"""

TOP_ARTICLES_PER_DAY_SQL = f"""
SELECT day_time, CAST(view_rank AS INTEGER) AS view_rank, aid, behavior_view
FROM (
  SELECT day_time, aid, behavior_view,
         ROW_NUMBER() OVER (PARTITION BY day_time ORDER BY behavior_view DESC, aid ASC) AS view_rank
  FROM ({_ARTICLE_ROLLUP}) r
  WHERE aid IS NOT NULL AND day_time IS NOT NULL
) t
WHERE view_rank <= 10
"""

ARTICLE_LIFETIME_TOTALS_SQL = f"""
SELECT aid, CAST(COUNT(*) AS BIGINT) AS days,
       CAST(SUM(behavior_total) AS BIGINT) AS behavior_total,
       CAST(SUM(behavior_publish) AS BIGINT) AS behavior_publish,
       CAST(SUM(behavior_view) AS BIGINT) AS behavior_view,
       CAST(SUM(behavior_comment) AS BIGINT) AS behavior_comment
FROM ({_ARTICLE_ROLLUP}) r
GROUP BY aid
"""


def _duplicate_rows_sql(table: str, id_col: str, grain: str) -> str:
    return f"""
SELECT '{grain}' AS grain, {id_col} AS id, behavior_total, behavior_publish, behavior_view,
       behavior_comment, day_time, CAST(COUNT(*) AS BIGINT) AS copies
FROM {table}
GROUP BY ALL
HAVING COUNT(*) > 1
"""


TARGET_DUPLICATE_ROWS_SQL = (
    _duplicate_rows_sql("loaded_day_uid", "uid", "uid")
    + " UNION ALL "
    + _duplicate_rows_sql("loaded_day_aid", "aid", "aid")
)


def _reconciliation_sql(expected: str, loaded: str, id_col: str) -> str:
    return f"""
WITH e AS ({expected}),
l AS (
  SELECT {id_col}, day_time, COUNT(*) AS loaded_rows,
         FIRST(behavior_total) AS t, FIRST(behavior_publish) AS p,
         FIRST(behavior_view) AS v, FIRST(behavior_comment) AS c
  FROM {loaded} GROUP BY {id_col}, day_time
)
SELECT CASE WHEN e.behavior_total IS NOT NULL THEN e.{id_col} ELSE l.{id_col} END AS {id_col},
       CASE WHEN e.behavior_total IS NOT NULL THEN e.day_time ELSE l.day_time END AS day_time,
       CASE WHEN e.behavior_total IS NOT NULL AND l.loaded_rows IS NULL THEN 'missing'
            WHEN e.behavior_total IS NULL THEN 'extra'
            WHEN l.loaded_rows > 1 THEN 'duplicated'
            WHEN e.behavior_total IS DISTINCT FROM l.t OR e.behavior_publish IS DISTINCT FROM l.p
              OR e.behavior_view IS DISTINCT FROM l.v OR e.behavior_comment IS DISTINCT FROM l.c
            THEN 'changed'
            ELSE 'same' END AS status,
       CAST(COALESCE(l.loaded_rows, 0) AS BIGINT) AS loaded_rows
FROM e FULL OUTER JOIN l
  ON e.{id_col} IS NOT DISTINCT FROM l.{id_col} AND e.day_time IS NOT DISTINCT FROM l.day_time
"""


TARGET_RECONCILIATION_USER_SQL = _reconciliation_sql(_USER_ROLLUP, "loaded_day_uid", "uid")
TARGET_RECONCILIATION_ARTICLE_SQL = _reconciliation_sql(_ARTICLE_ROLLUP, "loaded_day_aid", "aid")

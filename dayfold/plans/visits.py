"""What users do on articles: visits, comments after views, and days on which they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions import event_time
from dayfold.operators import behavior_log, rollup
from dayfold.plans.daily_queries import USER_DAILY_ROLLUP_SQL
from dayfold.plans.log_queries import USABLE_LOG_SQL
from dayfold.sources import tables

#: Seconds of inactivity that may lie within a visit.
GAP = 30 * 60


def timed_records(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Usable records, each once, with their parsed counters and ``at``, their time in epoch seconds."""
    values = behavior_log.parsed_counter_values() | {"at": event_time.instant_seconds(F.col("behavior_time"), zone)}
    parsed = behavior_log.dedup_values(log, ["log_id", "uid", "aid"], values)
    return parsed.where(" and ".join(f"{name} is not null" for name in values))


def sessions(records: DataFrame, gap: int = GAP) -> DataFrame:
    """One row for each visit: a user's records of which none follows more than ``gap`` seconds after the one before.

    A user may have far more records than one task should sort.  Records are first
    put together by stretches of time, where they are counted; within a stretch no
    two are further apart than ``gap``, so a visit never begins inside one.  Only the
    stretches, whose number depends on time and not on activity, are put in order.
    """
    stretch = F.floor(F.col("at") / (gap + 1))
    counters = behavior_log.TEXT_COUNTERS
    parts = records.where("uid is not null").groupBy("uid", stretch.alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in counters]
    )
    in_time = Window.partitionBy("uid").orderBy("stretch")
    begins = F.when(F.col("first") - F.lag("last").over(in_time) <= gap, None).otherwise(F.col("first"))
    parts = parts.withColumn("begins", begins).withColumn("start", F.last("begins", ignorenulls=True).over(in_time))
    visits = parts.groupBy("uid", "start").agg(F.max("last").alias("end"), F.sum("records").alias("records"), *[F.sum(c).alias(c) for c in counters])
    read = records.where("uid is not null and aid is not null").select("uid", stretch.alias("stretch"), "aid").distinct()
    read = read.join(parts.select("uid", "stretch", "start"), ["uid", "stretch"]).select("uid", "start", "aid").distinct()
    articles = read.groupBy("uid", "start").agg(F.count(F.lit(1)).alias("articles"))
    return visits.join(articles, ["uid", "start"], "left").select(
        "uid", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), "records",
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"), *[F.col(c).alias(f"behavior_{c}") for c in counters],
    )


def user_sessions(spark: SparkSession, folder: str, gap: int = GAP, zone: str = "UTC") -> DataFrame:
    """Visits of every user of the stored log."""
    return sessions(timed_records(tables.read_log(spark, folder), zone), gap)


def comments_after_views(records: DataFrame) -> DataFrame:
    """Per article: users who viewed it, and how many of them commented at or after their first view."""
    pairs = records.where("uid is not null and aid is not null").groupBy("aid", "uid").agg(
        F.min(F.when(F.col("view") > 0, F.col("at"))).alias("viewed"), F.max(F.when(F.col("comment") > 0, F.col("at"))).alias("commented")
    )
    counted = pairs.where("viewed is not null").groupBy("aid").agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("commented") >= F.col("viewed")).alias("commenters"))
    return counted.withColumn("conversion", F.col("commenters") / F.col("viewers"))


def view_to_comment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many viewers of each article went on to comment on it."""
    return comments_after_views(timed_records(tables.read_log(spark, folder)))


def active_days(hourly: DataFrame) -> DataFrame:
    """``uid, day``: the dates on which a user has activity; days that are not written as dates are left out."""
    day = F.when(F.col("day_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day_time").try_cast("date"))
    daily = rollup.user_daily_rollup(hourly).where("uid is not null and behavior_total > 0")
    return daily.select("uid", day.alias("day")).where("day is not null")


def retention(days: DataFrame) -> DataFrame:
    """Of the users who start on a day: how many are active again so many days later."""
    first = F.min("day").over(Window.partitionBy("uid"))
    since = days.withColumn("first", first).groupBy("first", F.datediff("day", "first").alias("days_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active on its own day; a cohort has a row for each later day at most.
    users = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return since.select(F.col("first").cast("string").alias("cohort_day"), "days_since", users.alias("cohort_users"), "active_users")


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of the users in the stored hourly table."""
    return retention(active_days(tables.read_hourly(spark, folder, "uid")))


# Reference SQL (DuckDB dialect).

USER_RETENTION_COHORTS_SQL = f"""
WITH days AS (
    SELECT uid, TRY_CAST(day_time AS DATE) AS d FROM ({USER_DAILY_ROLLUP_SQL}) r
    WHERE uid IS NOT NULL AND behavior_total > 0 AND regexp_full_match(day_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day_time AS DATE) IS NOT NULL
), firsts AS (SELECT uid, MIN(d) AS f FROM days GROUP BY uid),
sizes AS (SELECT f, COUNT(*) AS n FROM firsts GROUP BY f)
SELECT CAST(f AS VARCHAR), CAST(d - f AS INTEGER), n, COUNT(*) FROM days JOIN firsts USING (uid) JOIN sizes USING (f) GROUP BY f, d, n
"""

USER_SESSIONS_SQL = f"""
WITH r AS (SELECT *, event_seconds - LAG(event_seconds) OVER (PARTITION BY uid ORDER BY event_seconds) AS idle FROM ({USABLE_LOG_SQL}) u WHERE uid IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN idle <= {GAP} THEN 0 ELSE 1 END) OVER (PARTITION BY uid ORDER BY event_seconds, log_id) AS visit FROM r)
SELECT uid, make_timestamp(MIN(event_seconds) * 1000000), make_timestamp(MAX(event_seconds) * 1000000), COUNT(*), COUNT(DISTINCT aid),
       CAST(SUM(publish) AS BIGINT), CAST(SUM(view) AS BIGINT), CAST(SUM(comment) AS BIGINT)
FROM s GROUP BY uid, visit
"""

VIEW_TO_COMMENT_CONVERSION_SQL = f"""
WITH r AS (SELECT * FROM ({USABLE_LOG_SQL}) u WHERE uid IS NOT NULL AND aid IS NOT NULL),
v AS (SELECT aid, uid, MIN(event_seconds) AS viewed FROM r WHERE view > 0 GROUP BY aid, uid),
c AS (SELECT DISTINCT v.aid, v.uid FROM v JOIN r ON r.aid = v.aid AND r.uid = v.uid AND r.comment > 0 AND r.event_seconds >= v.viewed)
SELECT v.aid, COUNT(*), COUNT(c.uid), COUNT(c.uid) / COUNT(*) FROM v LEFT JOIN c ON c.aid = v.aid AND c.uid = v.uid GROUP BY v.aid
"""

"""How articles find readers: what is read next, how far authors reach, and whether the audience grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.plans.daily_queries import USER_DAILY_ROLLUP_SQL
from dayfold.plans.log_queries import USABLE_LOG_SQL
from dayfold.plans.visits import GAP, active_days, timed_records
from dayfold.sources import tables

#: Articles offered after each article.
OFFERED = 10


def reading_steps(records: DataFrame, gap: int = GAP) -> DataFrame:
    """``aid, next_aid``: each time a user viewed an article and, at most ``gap`` seconds later, another one next.

    A very active user is spread over tasks by stretches of ``gap + 1`` seconds: a
    step stays within a stretch or leads from its last view to the first of the
    next one, so only these two are put in order for the whole user.
    """
    views = records.where("view > 0 and uid is not null and aid is not null")
    views = views.select("uid", F.floor(F.col("at") / (gap + 1)).alias("stretch"), F.struct("at", "log_id", "aid").alias("seen"))
    within = views.select("seen", F.lead("seen").over(Window.partitionBy("uid", "stretch").orderBy("seen")).alias("next"))
    ends = views.groupBy("uid", "stretch").agg(F.min("seen").alias("first"), F.max("seen").alias("seen"))
    between = ends.select("seen", F.lead("first").over(Window.partitionBy("uid").orderBy("stretch")).alias("next"))
    steps = within.unionByName(between).where((F.col("next.at") - F.col("seen.at") <= gap) & (F.col("next.aid") != F.col("seen.aid")))
    return steps.select("seen.aid", F.col("next.aid").alias("next_aid"))


def most_read_next(steps: DataFrame, offered: int = OFFERED) -> DataFrame:
    """The articles that most steps from each article lead to, and their share of all its steps."""
    counted = steps.groupBy("aid", "next_aid").agg(F.count(F.lit(1)).alias("steps"))
    rank = F.row_number().over(Window.partitionBy("aid").orderBy(F.desc("steps"), "next_aid"))
    best = counted.withColumn("next_rank", rank).where(F.col("next_rank") <= offered)
    totals = counted.groupBy("aid").agg(F.sum("steps").alias("all_steps"))
    return best.join(totals, "aid").select("aid", "next_rank", "next_aid", "steps", (F.col("steps") / F.col("all_steps")).alias("share"))


def read_next_articles(spark: SparkSession, folder: str) -> DataFrame:
    """What to offer in a read-next box under each article of the stored log."""
    return most_read_next(reading_steps(timed_records(tables.read_log(spark, folder))))


def reach(records: DataFrame) -> DataFrame:
    """One row per author: their articles, and the readers, views and comments these drew from other users.

    The user of an article's earliest publish record is its author.  Records are
    added up per article and user first, so a popular article takes one row for each
    of its users into the join, and its readers are counted in many tasks.
    """
    records = records.where("uid is not null and aid is not null")
    authors = records.where("publish > 0").groupBy("aid").agg(F.min(F.struct("at", "log_id", "uid")).alias("published")).select("aid", F.col("published.uid").alias("author"))
    users = records.groupBy("aid", "uid").agg(F.max("view").alias("most"), F.sum("view").alias("view"), F.sum("comment").alias("comment"))
    drawn = users.join(authors, "aid").where("uid != author").groupBy("author", "uid").agg(*(f(c).alias(c) for f, c in ((F.max, "most"), (F.sum, "view"), (F.sum, "comment"))))
    drawn = drawn.groupBy("author").agg(F.count_if(F.col("most") > 0).alias("readers"), F.sum("view").alias("behavior_view"), F.sum("comment").alias("behavior_comment"))
    written = authors.groupBy("author").agg(F.count(F.lit(1)).alias("articles"))
    return written.join(drawn, "author", "left").na.fill(0).withColumnRenamed("author", "uid")


def author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How far the articles of each author in the stored log reach."""
    return reach(timed_records(tables.read_log(spark, folder)))


def growth(days: DataFrame) -> DataFrame:
    """For each calendar day: users active within 7 and 28 days, and who was new, came back or lapsed.

    ``days`` has one row for each user and active day.  A user joins a period's
    audience on an active day without another one so shortly before, and leaves it
    when the period is over without a new one.  These changes are counted by day;
    only the days, never the users, are put in one order and added up.
    """
    by_user = Window.partitionBy("uid").orderBy("day")
    since, until = F.datediff("day", F.lag("day").over(by_user)), F.datediff(F.lead("day").over(by_user), "day")
    changes = days.select("day", since.alias("since"), until.alias("until")).groupBy("day").agg(
        F.count_if(F.col("since").isNull()).alias("new_users"), F.count_if(F.col("since") > 7).alias("returned_users"), F.count_if(F.col("since") > 28).alias("after_28"),
        *(F.count_if(F.col("until").isNull() | (F.col("until") > n)).alias(f"last_for_{n}") for n in (7, 28)),
    )
    calendar = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    in_order = Window.orderBy("day")
    daily = calendar.join(changes, "day", "left").na.fill(0)
    daily = daily.withColumn("lapsed_users", F.lag("last_for_7", 7, 0).over(in_order)).withColumn("gone", F.lag("last_for_28", 28, 0).over(in_order))
    found = daily.select(
        F.date_format("day", "yyyy-MM-dd").alias("day_time"),
        F.sum(F.expr("new_users + returned_users - lapsed_users")).over(in_order).alias("active_7d"),
        F.sum(F.expr("new_users + after_28 - gone")).over(in_order).alias("active_28d"),
        "new_users", "returned_users", "lapsed_users",
    )
    return found.where("active_28d > 0")


def audience_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, how the audience in the stored hourly user table changes."""
    return growth(active_days(tables.read_hourly(spark, folder, "uid")))


# Reference SQL (DuckDB dialect).

READ_NEXT_ARTICLES_SQL = f"""
WITH r AS (
    SELECT aid, event_seconds AS s, LEAD(aid) OVER w AS next_aid, LEAD(event_seconds) OVER w AS next_s
    FROM ({USABLE_LOG_SQL}) u WHERE view > 0 AND uid IS NOT NULL AND aid IS NOT NULL WINDOW w AS (PARTITION BY uid ORDER BY event_seconds, log_id)
), c AS (SELECT aid, next_aid, COUNT(*) AS steps FROM r WHERE next_s - s <= {GAP} AND next_aid <> aid GROUP BY aid, next_aid)
SELECT aid, ROW_NUMBER() OVER (PARTITION BY aid ORDER BY steps DESC, next_aid) AS k, next_aid, steps, steps / SUM(steps) OVER (PARTITION BY aid)
FROM c QUALIFY k <= {OFFERED}
"""

AUTHOR_REACH_SQL = f"""
WITH r AS (SELECT * FROM ({USABLE_LOG_SQL}) u WHERE uid IS NOT NULL AND aid IS NOT NULL),
a AS (SELECT aid, uid AS author FROM r WHERE publish > 0 QUALIFY ROW_NUMBER() OVER (PARTITION BY aid ORDER BY event_seconds, log_id) = 1)
SELECT author, COUNT(DISTINCT a.aid), COUNT(DISTINCT CASE WHEN view > 0 THEN uid END), CAST(COALESCE(SUM(view), 0) AS BIGINT), CAST(COALESCE(SUM(comment), 0) AS BIGINT)
FROM a LEFT JOIN r ON r.aid = a.aid AND r.uid <> a.author GROUP BY author
"""

AUDIENCE_GROWTH_SQL = f"""
WITH t AS (
    SELECT uid, TRY_CAST(day_time AS DATE) AS d FROM ({USER_DAILY_ROLLUP_SQL}) r
    WHERE uid IS NOT NULL AND behavior_total > 0 AND regexp_full_match(day_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day_time AS DATE) IS NOT NULL
), spread AS (SELECT uid, d + CAST(k AS INTEGER) AS day, k FROM t, range(28) x(k)),
ages AS (SELECT uid, day, MIN(k) AS age FROM spread WHERE day <= (SELECT MAX(d) FROM t) GROUP BY uid, day),
within AS (SELECT day, COUNT_IF(age < 7) AS a7, COUNT(*) AS a28 FROM ages GROUP BY day),
marked AS (
    SELECT uid, d, NOT EXISTS (FROM t p WHERE p.uid = t.uid AND p.d < t.d) AS first, NOT EXISTS (FROM t p WHERE p.uid = t.uid AND p.d BETWEEN t.d - 7 AND t.d - 1) AS anew,
           NOT EXISTS (FROM t p WHERE p.uid = t.uid AND p.d BETWEEN t.d + 1 AND t.d + 7) AS last
    FROM t
)
SELECT strftime(day, '%Y-%m-%d'), a7, a28, (SELECT COUNT(*) FROM marked WHERE d = day AND first), (SELECT COUNT(*) FROM marked WHERE d = day AND anew AND NOT first),
       (SELECT COUNT(*) FROM marked WHERE d = day - 7 AND last)
FROM within
"""

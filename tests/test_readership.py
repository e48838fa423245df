"""Articles read next, reach of authors and growth of the audience, with a hand-made case for every rule."""

import datetime

from pyspark.sql import functions as F

from dayfold.plans import readership
from dayfold.plans.visits import active_days
from dayfold.sources import tables

COLUMNS = "log_id long, uid string, aid string, publish long, view long, comment long, at long"


def views(spark, *rows):
    return spark.createDataFrame([(k, uid, aid, 0, 1, 0, at) for k, (uid, aid, at) in enumerate(rows)], COLUMNS)


def test_steps_lead_to_another_article_within_half_an_hour(spark):
    rows = [("u", "a", 0), ("u", "a", 10), ("u", "b", 1810), ("u", "c", 3611), ("v", "c", 5), ("v", "a", 5), (None, "a", 0), (None, "b", 1), ("w", "a", 1), ("w", None, 2), ("w", "b", 3)]
    got = readership.reading_steps(views(spark, *rows)).collect()
    assert sorted(map(tuple, got)) == [("a", "b"), ("a", "b"), ("c", "a")]


def test_shares_count_steps_beyond_the_offered_ones(spark):
    steps = spark.createDataFrame([("a", x) for x in "ccbbd"], "aid string, next_aid string")
    got = readership.most_read_next(steps, 2).orderBy("next_rank").collect()
    assert [tuple(r) for r in got] == [("a", 1, "b", 2, 0.4), ("a", 2, "c", 2, 0.4)]


def test_reach_counts_other_users_once_for_each_author(spark):
    rows = [
        (2, "p", "a", 1, 0, 0, 10), (1, "q", "a", 1, 0, 0, 10), (3, "q", "b", 1, 0, 0, 50),  # q: same second, smaller log_id
        (4, "r", "a", 0, 2, 0, 5), (5, "r", "b", 0, 1, 0, 60), (6, "q", "a", 0, 9, 9, 60), (7, "s", "a", 0, 0, 1, 60),
        (8, "t", "c", 1, 0, 0, 60), (9, "r", "d", 0, 1, 0, 60), (10, None, "a", 0, 1, 0, 60),
    ]
    got = readership.reach(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got)) == [("q", 2, 1, 3, 1), ("t", 1, 0, 0, 0)]


def test_growth_after_pauses_of_a_week_and_of_four(spark):
    day = datetime.date(2025, 3, 1)
    rows = [(uid, day + datetime.timedelta(k)) for uid, active in (("u", (0, 7, 15)), ("v", (0, 60))) for k in active]
    got = {r.day_time: tuple(r)[1:] for r in readership.growth(spark.createDataFrame(rows, "uid string, day date")).collect()}
    assert got["2025-03-01"] == (2, 2, 2, 0, 0)
    assert got["2025-03-08"] == (1, 2, 0, 0, 1)
    assert got["2025-03-15"] == (0, 2, 0, 0, 1)
    assert got["2025-03-16"] == (1, 2, 0, 1, 0)
    assert "2025-04-12" in got and "2025-04-13" not in got
    assert got["2025-04-30"] == (1, 1, 0, 1, 0)


def test_new_users_add_up_to_all_active_ones(spark, odd_folder):
    days = active_days(tables.read_hourly(spark, odd_folder, "uid"))
    assert readership.growth(days).agg(F.sum("new_users")).first()[0] == days.select("uid").distinct().count()

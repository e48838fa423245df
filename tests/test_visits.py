"""Visits, conversions, retention and erasure, with a hand-made case for every rule."""

import datetime

from pyspark.sql import functions as F

from dayfold.plans import erasure, visits
from dayfold.schemas import hourly_schema
from dayfold.sources import tables

# Made-up parsed records for the test: (log_id, uid, aid, publish, view, comment, time).
RECORDS = [
    (1, "u", "a", 0, 1, 0, "23:40:00"), (2, "u", "b", 0, 0, 1, "24:10:00"), (3, "u", None, 0, 0, 0, "24:10:00"),  # exactly half an hour later, past midnight
    (4, "u", "a", 1, 0, 0, "24:40:01"),  # one second more
    (5, "v", "a", 0, 0, 1, "10:00:00"), (6, "v", "a", 0, 1, 0, "10:00:00"),  # comment and view in the same second
    (7, "w", "a", 0, 0, 1, "09:00:00"), (8, "w", "a", 0, 1, 0, "10:00:00"),  # comment before the view
    (9, "x", "a", 0, 0, 1, "09:00:00"), (10, None, "a", 0, 1, 1, "09:00:00"),  # comment without a view; no user
]


def seconds(time):
    hour, minute, second = map(int, time.split(":"))
    return 1741132800 + hour * 3600 + minute * 60 + second


def records(spark):
    rows = [(*r[:6], seconds(r[6])) for r in RECORDS]
    return spark.createDataFrame(rows, "log_id long, uid string, aid string, publish long, view long, comment long, at long")


def test_visits_end_after_half_an_hour_without_activity(spark):
    got = visits.sessions(records(spark)).where("uid = 'u'").orderBy("session_start").collect()
    assert [tuple(r)[3:] for r in got] == [(3, 2, 0, 1, 1), (1, 1, 1, 0, 0)]
    assert got[0].session_end - got[0].session_start == datetime.timedelta(minutes=30)
    assert visits.sessions(records(spark)).agg(F.sum("records")).first()[0] == 9


def test_only_comments_after_the_first_view_count(spark):
    got = visits.comments_after_views(records(spark)).collect()
    assert [tuple(r) for r in got] == [("a", 3, 1, 1 / 3)]


def test_retention_adds_up(spark, odd_folder):
    rows = [("u", 1, 0, 1, 0, day, 3) for day in ("2025-03-30", "2025-04-02", "2025-4-1", "2025-02-30")] + [("v", 1, 0, 1, 0, "2025-03-30", 1), ("w", 0, 0, 0, 0, "2025-03-30", 1)]
    got = visits.retention(visits.active_days(spark.createDataFrame(rows, hourly_schema("uid")))).collect()
    assert sorted(tuple(r) for r in got) == [("2025-03-30", 0, 2, 2), ("2025-03-30", 3, 2, 1)]
    days = visits.active_days(tables.read_hourly(spark, odd_folder, "uid"))
    sums = visits.retention(days).agg(F.sum(F.when(F.col("days_since") == 0, F.col("cohort_users"))), F.sum("active_users")).first()
    assert tuple(sums) == (days.select("uid").distinct().count(), days.count())


def test_erased_users_are_gone_in_all_written_forms(spark):
    # Made-up ids; the third has full-width digits.
    rows = spark.createDataFrame([("ab1",), (" AB1\t",), ("ab１",), ("ab12",), (None,), ("ab12",)], "uid string")
    left = erasure.without_users(rows, ["Ab1", "nobody"])
    assert sorted((r.uid for r in left.collect()), key=str) == [None, "ab12", "ab12"]
    assert erasure.without_users(left, ["Ab1"]).count() == 3

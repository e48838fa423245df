"""Counter text parsing, hour buckets and id normal forms."""

import pytest
from pyspark.sql import functions as F

from dayfold.functions import counters, event_time
from dayfold.functions.ids import normal_id

COUNTER_CASES = [
    ("7", 7),
    ("+7", 7),
    ("-7", -7),
    (None, 0),
    ("null", 0),
    (" 7", 7),
    ("7 ", 7),
    ("  0", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("NULL", None),
    ("", None),
    ("7.0", None),
    ("2147483648", None),
    ("seven", None),
    ("\t7", None),
    ("+", None),
    ("７", None),
]


def test_parse_counter(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTER_CASES], "t string")
    got = [r[0] for r in df.select(counters.parse_counter(F.col("t"))).collect()]
    assert got == [expected for _, expected in COUNTER_CASES]


# (text, zone, bucket, hour, day, label)
TIME_CASES = [
    ("2025-03-09 02:30:00", "America/New_York", None, None, None, None),  # skipped when clocks go forward
    (" 2015-01-09  16:03:41", "UTC", 1420819200, 16, "2015-01-09", "2015-01-09 16:00:00"),
    (" 2015-01-09  16:03:41", "Asia/Shanghai", 1420790400, 16, "2015-01-09", "2015-01-09 16:00:00"),
    (" 2015-01-09  16:03:41", "Asia/Kolkata", 1420797600, 15, "2015-01-09", "2015-01-09 15:30:00"),
    ("2015-1-9 6:3:4", "UTC", 1420783200, 6, "2015-01-09", "2015-01-09 06:00:00"),
    ("2015-01-09 16:03:41.123 x", "UTC", 1420819200, 16, "2015-01-09", "2015-01-09 16:00:00"),
    ("1969-12-31 22:30:00", "UTC", -3600, 23, "1969-12-31", "1969-12-31 23:00:00"),
    ("1970-01-01 00:30:00", "UTC", 0, 0, "1970-01-01", ""),
    ("2040-01-01 00:10:00", "UTC", 2208988800, 0, "2040-01-01", "2040-01-01 00:00:00"),
    ("2015-02-30 25:00:00", "UTC", None, None, None, None),
    ("garbage", "UTC", None, None, None, None),
    (None, "UTC", None, None, None, None),
    ("2025-03-01\t07:43:07", "UTC", 1740812400, 7, "2025-03-01", "2025-03-01 07:00:00"),
    ("2024-02-29 23:59:59", "UTC", 1709247600, 23, "2024-02-29", "2024-02-29 23:00:00"),
    ("2023-02-29 10:00:00", "UTC", None, None, None, None),
    ("2025-03-01 24:00:00", "UTC", None, None, None, None),
    ("2025-03-01 10:61:00", "UTC", None, None, None, None),
    ("2025-03-01 10:00:60", "UTC", None, None, None, None),
    ("2025-13-01 10:00:00", "UTC", None, None, None, None),
    ("2025/03/01 10:00:00", "UTC", None, None, None, None),
    ("1740836627", "UTC", None, None, None, None),
    ("2025-03-01 05:46:03 CST", "UTC", 1740805200, 5, "2025-03-01", "2025-03-01 05:00:00"),
    ("  2025-03-01 05:46:03", "UTC", 1740805200, 5, "2025-03-01", "2025-03-01 05:00:00"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_time_functions_follow_the_given_zone_only(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        for text, zone, bucket, hour, day, label in TIME_CASES:
            df = spark.createDataFrame([(text,)], "t string")
            b = event_time.hour_bucket(F.col("t"), zone)
            row = df.select(
                b.alias("b"),
                event_time.hour_of_day(b, zone).alias("h"),
                event_time.event_day(b, zone).alias("d"),
                event_time.time_label(b, zone).alias("l"),
            ).first()
            assert (row.b, row.h, row.d, row.l) == (bucket, hour, day, label), (text, zone)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_normal_id(spark):
    # Made-up ids for the test: case, outer blanks, a tab and full-width digits.
    ids = ["A0000000001", "a0000000001", " A0000000001\t", "Ａ０００００００００１", None]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    got = [r[0] for r in df.select(normal_id(F.col("i"))).collect()]
    assert got == ["a0000000001"] * 4 + [None]

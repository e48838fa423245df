"""Property tests: counter parsing and hour buckets against plain-Python rules.

Each example batch is evaluated in one Spark job.
"""

import calendar
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayfold.functions import counters, event_time

COUNTER_PIECES = st.sampled_from(["0", "1", "7", "9", "+", "-", " ", "\t", ".", "null", "NULL", "x", "2147483648"])


def counter_rule(text):
    if text is None or text == "null":
        return 0
    if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(COUNTER_PIECES, max_size=5).map("".join)), min_size=1, max_size=200))
def test_counter_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(counters.parse_counter(F.col("t"))).collect()]
    assert got == [counter_rule(t) for t in texts]


def bucket_rule(text):
    if text is None:
        return None
    cleaned = re.sub(r"[ \t]+", " ", text)
    match = re.match(r" ?([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", cleaned)
    if not match:
        return None
    y, mo, d, h, mi, s = (int(g) for g in match.groups())
    if not 1 <= mo <= 12 or not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    if not (0 <= h <= 23 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    seconds = calendar.timegm((y, mo, d, h, mi, s))
    # Truncate toward zero to a whole hour.
    whole = abs(seconds) // 3600 * 3600
    return whole if seconds >= 0 else -whole


FIELD = st.integers(min_value=0, max_value=99).map(str)
TIMES = st.builds(
    lambda lead, y, mo, d, gap, h, mi, s, tail: f"{lead}{y}-{mo}-{d}{gap}{h}:{mi}:{s}{tail}",
    st.sampled_from(["", " ", "\t", "  "]),
    st.integers(min_value=1900, max_value=2100).map(str),
    FIELD,
    FIELD,
    st.sampled_from([" ", "  ", "\t", " \t "]),
    FIELD,
    FIELD,
    FIELD,
    st.sampled_from(["", ".123", " CST", "x", ":00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TIMES), min_size=1, max_size=200))
def test_hour_bucket_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time.hour_bucket(F.col("t"))).collect()]
    assert got == [bucket_rule(t) for t in texts]

"""Daily rollups: golden rows, publish rule edge cases, laws and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from dayfold.operators import rollup
from dayfold.operators.binding import bind_hourly
from dayfold.schemas import hourly_schema

# The seven demo rows: (day_time, uid, publish, view, comment, aid).
DEMO = [
    ("1", "1", 1, 0, 0, "A"),
    ("1", "1", 0, 1, 0, "B"),
    ("1", "2", 0, 1, 0, "C"),
    ("1", "2", 0, 0, 1, "A"),
    ("2", "1", 1, 0, 0, "B"),
    ("2", "1", 0, 0, 1, "D"),
    ("2", "1", 0, 0, 1, "A"),
]


def hourly_frame(spark, id_col, rows):
    """rows: (id, publish, view, comment, day) with stored total 999 and hour 0."""
    data = [(i, 999, p, v, c, d, 0) for i, p, v, c, d in rows]
    return spark.createDataFrame(data, hourly_schema(id_col))


def test_demo_rows_by_user(spark):
    hourly = hourly_frame(spark, "uid", [(u, p, v, c, d) for d, u, p, v, c, _ in DEMO])
    got = rollup.user_daily_rollup(hourly).collect()
    assert sorted(map(tuple, got)) == sorted(
        [("1", 2, 1, 1, 0, "1"), ("2", 2, 0, 1, 1, "1"), ("1", 3, 1, 0, 2, "2")]
    )


def test_demo_rows_by_article(spark):
    hourly = hourly_frame(spark, "aid", [(a, p, v, c, d) for d, _, p, v, c, a in DEMO])
    got = rollup.article_daily_rollup(hourly).collect()
    assert sorted(map(tuple, got)) == sorted(
        [
            ("A", 2, 1, 0, 1, "1"),
            ("B", 1, 0, 1, 0, "1"),
            ("C", 1, 0, 1, 0, "1"),
            ("A", 1, 0, 0, 1, "2"),
            ("B", 1, 1, 0, 0, "2"),
            ("D", 1, 0, 0, 1, "2"),
        ]
    )


# (hourly rows as (publish, view, comment), user result, article result) as (total, p, v, c)
EDGE_CASES = [
    ([(3, 1, 0)], (4, 3, 1, 0), (4, 3, 1, 0)),
    ([(3, 1, 0), (0, 0, 0)], (4, 3, 1, 0), (2, 1, 1, 0)),
    ([(1, 2, 3), (1, 2, 3)], (12, 2, 4, 6), (11, 1, 4, 6)),
    ([(0, 5, 0), (0, 0, 2)], (7, 0, 5, 2), (7, 0, 5, 2)),
    ([(1, 0, 0), (1, 0, 0), (-1, 0, 0)], (1, 1, 0, 0), (1, 1, 0, 0)),
    ([(None, 1, None), (None, 1, 0)], (2, 0, 2, 0), (2, 0, 2, 0)),
    ([(0, 2147483647, 1)], (2147483648, 0, 2147483647, 1), (2147483648, 0, 2147483647, 1)),
]


@pytest.mark.parametrize("rows,user,article", EDGE_CASES)
def test_publish_rule_edge_cases(spark, rows, user, article):
    for id_col, expected, fn in (
        ("uid", user, rollup.user_daily_rollup),
        ("aid", article, rollup.article_daily_rollup),
    ):
        hourly = hourly_frame(spark, id_col, [("x", p, v, c, "d") for p, v, c in rows])
        got = fn(hourly).collect()
        assert [tuple(got[0])[1:5]] == [expected] and len(got) == 1


def test_keys_are_exact_text_and_null_is_a_group(spark):
    rows = [("a", 1, 0, 0, "d"), ("A", 1, 0, 0, "d"), (" a", 1, 0, 0, "d"), (None, 1, 0, 0, "d"),
            (None, 0, 1, 0, "d"), ("a", 0, 0, 1, None)]
    hourly = hourly_frame(spark, "uid", rows)
    got = {(r.uid, r.day_time): r.behavior_total for r in rollup.user_daily_rollup(hourly).collect()}
    assert got == {("a", "d"): 1, ("A", "d"): 1, (" a", "d"): 1, (None, "d"): 2, ("a", None): 1}


def test_empty_input_gives_empty_output(spark):
    hourly = spark.createDataFrame([], hourly_schema("aid"))
    assert rollup.article_daily_rollup(hourly).count() == 0


def test_binding_by_position_when_names_differ(spark):
    df = spark.createDataFrame([("u1", 5, 1, 2, 3, "2025-03-01", 7)], "a string, b int, c int, d int, e int, f string, g int")
    got = bind_hourly(df, "uid").collect()
    assert [tuple(r) for r in got] == [("u1", 1, 2, 3, "2025-03-01")]


def test_binding_by_name_for_a_day_partitioned_layout(spark):
    # A table partitioned by day moves day_time last; names still bind.
    df = spark.createDataFrame(
        [("u1", 5, 1, 2, 3, 7, "2025-03-01")],
        "uid string, behavior_total int, behavior_publish int, behavior_view int, "
        "behavior_comment int, hour_time int, day_time string",
    )
    assert [tuple(r) for r in bind_hourly(df, "uid").collect()] == [("u1", 1, 2, 3, "2025-03-01")]


def test_laws_over_dirty_tables(spark, odd_folder):
    from dayfold.sources import tables

    for grain in ("uid", "aid"):
        hourly = tables.read_hourly(spark, odd_folder, grain)
        merged = rollup.rows_merged(hourly, grain).agg(F.sum("rows_merged")).first()[0]
        assert merged == hourly.count()
        daily = rollup.rollup_for_grain(hourly, grain)
        sums = daily.agg(F.sum("behavior_view"), F.sum("behavior_comment")).first()
        raw = hourly.agg(F.sum("behavior_view"), F.sum("behavior_comment")).first()
        assert tuple(sums) == tuple(raw)
        shuffled = rollup.rollup_for_grain(hourly.repartition(7).orderBy(F.rand(3)), grain)
        assert sorted(map(tuple, daily.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rollup_plan_has_one_shuffle_and_no_python(spark, small_folder):
    from dayfold.sources import tables

    daily = rollup.article_daily_rollup(tables.read_hourly(spark, small_folder, "aid"))
    plan = plan_text(daily)
    assert plan.count("Exchange (") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "hour_time" not in read_schema and "behavior_total" not in read_schema

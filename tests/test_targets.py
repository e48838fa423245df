"""Daily targets: full refresh, day upsert, range backfill, append and text exports."""

import contextlib
import io

import pytest
from pyspark.errors import AnalysisException

from dayfold.operators import rollup
from dayfold.plans import maintenance, refresh
from dayfold.schemas import hourly_schema
from dayfold.sinks import daily_targets, text_export
from dayfold.sinks.daily_targets import TableTarget


def hourly(spark, id_col, rows):
    """rows: (id, publish, view, comment, day, hour)."""
    return spark.createDataFrame([(i, 0, p, v, c, d, h) for i, p, v, c, d, h in rows], hourly_schema(id_col))


def table(scratch, name, id_col, layout="database"):
    return TableTarget(f"{name}_{abs(hash(scratch)) % 10**8}", f"{scratch}/{name}", id_col, layout)


def stored(spark, target):
    return sorted((tuple(r) for r in daily_targets.read(spark, target).collect()), key=repr)


def test_refresh_stores_null_as_text_and_ids_verbatim(spark, scratch):
    # Made-up ids for the test: an apostrophe, outer blanks and a tab.
    rows = [("o'x", 1, 2, 3, "2025-03-01", 1), (" a\t", 0, 1, 0, "2025-03-01", 2), (None, 0, 0, 1, None, 3)]
    target = table(scratch, "uid_target", "uid")
    report = refresh.refresh_targets(spark, hourly(spark, "uid", rows), None, target, None)
    assert stored(spark, target) == sorted(
        [("o'x", 6, 1, 2, 3, "2025-03-01"), (" a\t", 1, 0, 1, 0, "2025-03-01"), ("null", 1, 0, 0, 1, "null")],
        key=repr,
    )
    assert report.row_counts[target.name] == 3
    returned = {(r.uid, r.day_time) for r in report.user_rows.collect()}
    assert (None, None) in returned


def test_refresh_twice_gives_the_same_target(spark, scratch):
    rows = [("u", 1, 1, 1, "2025-03-01", 1), ("u", 1, 1, 1, "2025-03-01", 2)]
    target = table(scratch, "aid_target", "aid")
    frame = hourly(spark, "aid", rows)
    refresh.refresh_targets(spark, None, frame, None, target)
    first = stored(spark, target)
    refresh.refresh_targets(spark, None, frame, None, target)
    assert stored(spark, target) == first == [("u", 5, 1, 2, 2, "2025-03-01")]


def test_counter_beyond_32_bits_fails_the_load(spark, scratch):
    rows = [("u", 0, 2147483647, 1, "2025-03-01", 1)]
    target = table(scratch, "overflow", "uid")
    with pytest.raises(Exception, match="INT range"):
        refresh.refresh_targets(spark, hourly(spark, "uid", rows), None, target, None)


@pytest.mark.parametrize("layout", ["database", "rollup"])
def test_a_day_of_empty_text_fails_the_load_and_changes_nothing(spark, scratch, layout):
    target = table(scratch, f"empty_day_{layout}", "uid", layout)
    daily_targets.replace_all(target, rollup.user_daily_rollup(hourly(spark, "uid", [("u", 0, 1, 1, None, 1)])))
    before = stored(spark, target)
    bad = rollup.user_daily_rollup(hourly(spark, "uid", [("u", 0, 1, 1, "", 1), ("u", 0, 1, 1, None, 1)]))
    with pytest.raises(Exception, match="empty text"):
        daily_targets.replace_days(target, bad)
    assert stored(spark, target) == before


def test_a_failed_load_leaves_both_targets_as_they_were(spark, scratch):
    users, articles = table(scratch, "safe_users", "uid"), table(scratch, "safe_articles", "aid")
    good, bad = [("u", 1, 2, 2, "2025-03-01", 1)], [("u", 0, 2147483647, 1, "2025-03-01", 1)]
    refresh.refresh_targets(spark, hourly(spark, "uid", good), hourly(spark, "aid", good), users, articles)
    before = stored(spark, users), stored(spark, articles)
    for user_rows, article_rows in ((bad, good), (good * 2, bad)):
        with pytest.raises(Exception, match="INT range"):
            refresh.refresh_targets(spark, hourly(spark, "uid", user_rows), hourly(spark, "aid", article_rows), users, articles)
        assert (stored(spark, users), stored(spark, articles)) == before


def test_empty_input_gives_an_empty_existing_target(spark, scratch):
    target = table(scratch, "empty_target", "uid")
    refresh.refresh_targets(spark, hourly(spark, "uid", []), None, target, None)
    assert stored(spark, target) == []


def test_upsert_replaces_exactly_the_days_present(spark, scratch):
    target = table(scratch, "upsert", "uid", "rollup")
    current = spark.createDataFrame(
        [("a", 1, 1, 0, 0, "d1"), ("a", 1, 1, 0, 0, "d1"), ("b", 2, 0, 2, 0, "d2"), ("c", 3, 0, 0, 3, None)],
        "uid string, behavior_total bigint, behavior_publish bigint, behavior_view bigint, "
        "behavior_comment bigint, day_time string",
    )
    daily_targets.replace_all(target, current)
    new = hourly(spark, "uid", [("z", 0, 5, 0, "d2", 1), ("y", 0, 1, 0, None, 2)])
    maintenance.upsert_days(new, target, "uid")
    expected = [("a", 1, 1, 0, 0, "d1"), ("a", 1, 1, 0, 0, "d1"), ("z", 5, 0, 5, 0, "d2"), ("y", 1, 0, 1, 0, None)]
    assert stored(spark, target) == sorted(expected, key=repr)
    maintenance.upsert_days(new, target, "uid")
    assert stored(spark, target) == sorted(expected, key=repr)


def test_backfill_replaces_the_range_and_empties_days_without_rows(spark, scratch):
    target = table(scratch, "backfill", "aid", "rollup")
    current = spark.createDataFrame(
        [("a", 1, 0, 1, 0, "2025-03-19"), ("a", 1, 0, 1, 0, "2025-03-20"), ("a", 1, 0, 1, 0, "2025-03-21"),
         ("a", 1, 0, 1, 0, "2025-03-26"), ("a", 1, 0, 1, 0, None)],
        "aid string, behavior_total bigint, behavior_publish bigint, behavior_view bigint, "
        "behavior_comment bigint, day_time string",
    )
    daily_targets.replace_all(target, current)
    source = hourly(
        spark, "aid",
        [("b", 3, 0, 0, "2025-03-20", 1), ("b", 0, 1, 0, "2025-03-20", 2), ("c", 0, 9, 0, "2025-03-19", 1)],
    )
    maintenance.backfill_days(source, target, "aid", "2025-03-20", "2025-03-25")
    assert stored(spark, target) == sorted(
        [("a", 1, 0, 1, 0, "2025-03-19"), ("b", 2, 1, 1, 0, "2025-03-20"), ("a", 1, 0, 1, 0, "2025-03-26"),
         ("a", 1, 0, 1, 0, None)],
        key=repr,
    )


def test_append_keeps_existing_rows(spark, scratch):
    target = table(scratch, "append", "uid")
    daily = rollup.user_daily_rollup(hourly(spark, "uid", [("u", 1, 0, 0, "d", 1)]))
    maintenance.append_daily(daily, target)
    maintenance.append_daily(daily, target)
    assert stored(spark, target) == [("u", 1, 1, 0, 0, "d")] * 2


def test_text_export_round_trip_keeps_ids_verbatim(spark, scratch):
    # Made-up ids for the test: blanks, a tab, an apostrophe, a long suffix and NULL.
    ids = [" a ", "b\t", "o'x", "A" + "7" * 900, None]
    daily = spark.createDataFrame(
        [(i, 3, 1, 1, 1, "2025-03-01") for i in ids],
        "uid string, behavior_total bigint, behavior_publish bigint, behavior_view bigint, "
        "behavior_comment bigint, day_time string",
    )
    folder = f"{scratch}/export"
    text_export.write_lines(daily, "uid", folder, "append")
    text_export.write_lines(daily, "uid", folder, "append")
    back = text_export.read_export(spark, folder, "uid").collect()
    assert sorted(r.uid for r in back) == sorted([i if i is not None else "null" for i in ids] * 2)
    text_export.write_lines(daily.limit(1), "uid", folder, "overwrite")
    assert text_export.read_export(spark, folder, "uid").count() == 1


def test_import_sets_damaged_lines_aside(spark, scratch):
    sep = text_export.SEPARATOR
    # Made-up lines for the test: two good ones, a short one, one with a decimal counter.
    lines = [
        sep.join(["a", "3", "1", "1", "1", "d"]),
        sep.join(["b", "-1", "+0", "0", "-1", "d"]),
        sep.join(["c", "3", "1", "1", "1"]),
        sep.join(["d", "3.0", "1", "1", "1", "d"]),
    ]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/in")
    good = text_export.read_export(spark, f"{scratch}/in", "aid", bad_folder=f"{scratch}/bad")
    assert sorted(tuple(r) for r in good.collect()) == [("a", 3, 1, 1, 1, "d"), ("b", -1, 0, 0, -1, "d")]
    assert spark.read.text(f"{scratch}/bad").count() == 2


def test_backfill_reads_only_the_range(spark, small_folder):
    from dayfold.sources import tables

    source = tables.read_hourly(spark, small_folder, "uid").where(maintenance.in_day_range("2025-03-20", "2025-03-25"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rollup.user_daily_rollup(source).explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "2025-03-20" in pushed[0] and "2025-03-25" in pushed[0]


def test_reset_empties_targets_in_place(spark, scratch):
    target = table(scratch, "reset", "uid")
    refresh.refresh_targets(spark, hourly(spark, "uid", [("u", 1, 0, 0, "d", 1)]), None, target, None)
    counts = refresh.reset_targets(spark, target).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [(target.name, 0)]
    assert spark.catalog.tableExists(target.name) and stored(spark, target) == []


def test_refresh_from_catalog_tables(spark, scratch):
    users, articles = table(scratch, "named_uid", "uid"), table(scratch, "named_aid", "aid")
    hourly(spark, "uid", [("u", 1, 0, 0, "d1", 1), ("u", 0, 1, 0, "d2", 1)]).createOrReplaceTempView("made_up_users")
    hourly(spark, "aid", [("a", 0, 1, 0, "d1", 1)]).createOrReplaceTempView("made_up_articles")
    refresh.refresh_from_catalog(spark, "made_up_users", "made_up_articles", users, articles)
    assert stored(spark, users) == [("u", 1, 0, 1, 0, "d2"), ("u", 1, 1, 0, 0, "d1")]
    # Days that are gone from the input leave the target, and a missing input changes nothing.
    hourly(spark, "uid", [("v", 0, 0, 1, "d2", 1)]).createOrReplaceTempView("made_up_users")
    refresh.refresh_from_catalog(spark, "made_up_users", "made_up_articles", users, articles)
    with pytest.raises(AnalysisException):
        refresh.refresh_from_catalog(spark, "made_up_users", "no_such_table", users, articles)
    assert stored(spark, users) == [("v", 1, 0, 0, 1, "d2")]
    assert stored(spark, articles) == [("a", 1, 0, 1, 0, "d1")]


def test_partitioned_write_takes_any_folder_name(spark, small_folder, scratch):
    written = refresh.partitioned_daily_write(spark, small_folder, f"{scratch}/my out-dir.1")
    assert written.count() == refresh.daily_rows(spark, small_folder).count()

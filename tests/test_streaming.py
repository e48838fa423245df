"""Streaming jobs: redelivered copies, late records, restarts and the publish rule."""

import contextlib
import datetime
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dayfold.operators import behavior_log, rollup
from dayfold.schemas import BEHAVIOR_LOG
from dayfold.streaming import jobs, merge_sink, sources


def at(hour, minute=0):
    return datetime.datetime(2025, 3, 5, hour, minute, tzinfo=datetime.timezone.utc)


# Made-up records for the test: (log_id, uid, publish, view, comment, aid, behavior_time, received_at).
FIRST = [
    (1, "u1", "1", "0", "0", "a1", "2025-03-05 10:10:00", at(10, 11)),
    (2, "u1", "0", "1", "0", "a1", "2025-03-05 10:20:00", at(10, 21)),
    (3, "u2", "0", "1", "0", "a1", "2025-03-05 11:05:00", at(11, 6)),
    (4, None, "x", "1", "0", "a2", "2025-03-05 11:05:00", at(11, 7)),
    (5, "u3", "1", "0", "0", "a3", "2025-03-05 11:30:00", at(11, 31)),
]
SECOND = [
    (2, "u1", "0", "1", "0", "a1", "2025-03-05 10:20:00", at(10, 21)),  # a redelivered copy
    (6, "u1", "0", "0", "1", "a1", "2025-03-04 23:50:00", at(12, 0)),  # late, earlier day
    (7, "u3", "2", "0", "0", "a3", "2025-03-05 12:10:00", at(12, 11)),  # second hour of a3's day
    (8, "u4", "0", "1", "0", "a4", "garbage", at(12, 12)),
]


def write_files(spark, folder):
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, BEHAVIOR_LOG).coalesce(1).write.mode("append").parquet(folder)


def batch_hourly(spark, folder, id_col):
    log = spark.read.schema(BEHAVIOR_LOG).parquet(folder)
    return behavior_log.hourly_counts(behavior_log.usable_parsed(log), id_col)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_stream_hourly_counts_equal_the_batch_job(spark, scratch):
    write_files(spark, f"{scratch}/log")
    layout = jobs.StreamLayout(f"{scratch}/job")
    table = jobs.stream_hourly_counts(spark, f"{scratch}/log", layout, "uid", max_files_per_trigger=1)
    got = merge_sink.read(spark, table).select(*jobs.hourly_schema("uid").fieldNames())
    assert rows(got) == rows(batch_hourly(spark, f"{scratch}/log", "uid"))
    assert ("u1", 1, 0, 0, 1, "2025-03-04", 23) in rows(got)


def test_counters_keep_no_state_that_grows_with_the_log(spark, scratch):
    write_files(spark, f"{scratch}/log")
    for run in (jobs.stream_hourly_counts, jobs.stream_daily_rollup):
        layout = jobs.StreamLayout(f"{scratch}/{run.__name__}")
        run(spark, f"{scratch}/log", layout, "uid", max_files_per_trigger=1)
        assert "commits" in os.listdir(layout.checkpoint) and "state" not in os.listdir(layout.checkpoint)


def test_stream_goes_on_after_a_stop_with_input_unread(spark, scratch):
    write_files(spark, f"{scratch}/log")
    # Made-up third delivery.
    third = [(10, "u9", "0", "1", "0", "a1", "2025-03-05 13:15:00", at(13, 30))]
    spark.createDataFrame(third, BEHAVIOR_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    layout = jobs.StreamLayout(f"{scratch}/job")

    def stop(batch, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_daily_rollup(spark, f"{scratch}/log", layout, "uid", extra_sink=stop, max_files_per_trigger=1)
    log = spark.read.schema(BEHAVIOR_LOG).parquet(f"{scratch}/log")
    expected = rows(rollup.user_daily_rollup(behavior_log.hourly_counts(behavior_log.usable_parsed(log), "uid")))
    table = jobs.daily_table(layout.output, "uid")
    assert "u9" not in {r.uid for r in merge_sink.read(spark, table).collect()}
    # The second micro-batch was merged but not committed, so it is merged again.
    jobs.stream_daily_rollup(spark, f"{scratch}/log", layout, "uid", max_files_per_trigger=1)
    assert rows(merge_sink.read(spark, table)) == expected


def test_active_users_resume_and_equal_the_batch_count(spark, scratch):
    write_files(spark, f"{scratch}/behavior_log.parquet")
    for _ in range(2):
        got = jobs.streaming_active_users(spark, scratch, root=f"{scratch}/job", max_files_per_trigger=1)
        assert rows(got) == [("2025-03-04", 1), ("2025-03-05", 3)]


def test_merging_reads_only_the_days_of_the_batch(spark, scratch):
    table = jobs.daily_table(f"{scratch}/table", "uid")
    current = spark.createDataFrame([("u", 1, 0, 1, 0, "d1"), ("u", 1, 0, 1, 0, "d2"), ("u", 1, 0, 1, 0, None)], table.schema)
    merge_sink.initialise(spark, table, current)
    found = merge_sink.read_days(table, current.where("day_time = 'd2'"))
    assert {r.day_time for r in found.collect()} == {"d2"}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        found.explain("formatted")
    filters = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert filters and "d2" in filters[0]


def test_stream_daily_articles_apply_the_publish_rule_to_late_hours(spark, scratch):
    write_files(spark, f"{scratch}/log")
    layout = jobs.StreamLayout(f"{scratch}/job")
    table = jobs.stream_daily_rollup(spark, f"{scratch}/log", layout, "aid")
    got = {(r.aid, r.day_time): r.behavior_publish for r in merge_sink.read(spark, table).collect()}
    # a3 published 1 in one hour, then 2 in a second hour: two hourly rows cap the day at 1.
    assert got[("a3", "2025-03-05")] == 1
    assert got[("a1", "2025-03-05")] == 1
    assert ("a2", "2025-03-05") not in got


def test_stream_quarantine_and_dedup_sinks(spark, scratch):
    write_files(spark, f"{scratch}/log")
    from dayfold.streaming import sources

    stream = sources.read_log_stream(spark, f"{scratch}/log", 1)
    layout = jobs.StreamLayout(f"{scratch}/quarantine")
    jobs._append_stream(sources.quarantine_stream(stream), layout)
    got = spark.read.schema(jobs.QUARANTINE_SCHEMA).parquet(layout.output)
    assert sorted((r.log_id, tuple(r.reasons)) for r in got.collect()) == [(4, ("bad_publish",)), (8, ("bad_time",))]
    layout = jobs.StreamLayout(f"{scratch}/dedup")
    jobs._append_stream(sources.dedup_stream(sources.read_log_stream(spark, f"{scratch}/log", 1)), layout)
    ids = [r.log_id for r in spark.read.schema(BEHAVIOR_LOG).parquet(layout.output).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_windowed_counts_close_hours_and_drop_later_records(spark, scratch):
    write_files(spark, f"{scratch}/log")
    # A third delivery, made up for the test, with a record for an hour the watermark has passed.
    late = [(9, "u5", "0", "1", "0", "a1", "2025-03-04 22:15:00", at(12, 30))]
    spark.createDataFrame(late, BEHAVIOR_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    from dayfold.streaming import sources

    parsed = sources.parsed_stream(sources.read_log_stream(spark, f"{scratch}/log", 1))
    layout = jobs.StreamLayout(f"{scratch}/windows")
    query = (
        jobs.windowed_article_counts(parsed, lateness="30 minutes")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", layout.output)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = spark.read.parquet(layout.output)
    closed = {(r.aid, r.window_start.hour): r.records for r in got.select("aid", "window_start", "records").collect()}
    # The 10:00 hour closes once later records move the watermark; its
    # redelivered copy counts once.  The 22:00 record of the day before
    # arrives after the watermark passed its hour and is dropped.
    assert closed[("a1", 10)] == 2
    assert ("a1", 22) not in closed


def test_a_clock_set_years_ahead_does_not_close_the_windows(spark, scratch):
    from dayfold.streaming import sources

    # Records made up for the test; the first one's device clock runs ten years ahead.
    for n, time in enumerate(["2035-03-05 10:00:00", "2025-03-05 10:10:00", "2025-03-06 10:10:00"]):
        row = (n, "u", "0", "1", "0", "a", time, at(12, n))
        spark.createDataFrame([row], BEHAVIOR_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    layout = jobs.StreamLayout(f"{scratch}/windows")
    parsed = sources.parsed_stream(sources.read_log_stream(spark, f"{scratch}/log", 1))
    jobs._append_stream(jobs.windowed_article_counts(parsed, lateness="30 minutes"), layout)
    assert [r.window_start.day for r in spark.read.parquet(layout.output).collect()] == [5]


def test_records_survive_files_delivered_out_of_order(spark, odd_folder, scratch):
    log = spark.read.parquet(f"{odd_folder}/behavior_log.parquet").toPandas()
    folder = f"{scratch}/log"
    os.makedirs(folder)
    size = -(-len(log) // 6)
    for part, start in enumerate([3, 0, 5, 1, 4, 2]):
        rows = log.iloc[start * size : (start + 1) * size]
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), f"{folder}/{part}.parquet", coerce_timestamps="us")
    stream = sources.dedup_stream(sources.read_log_stream(spark, folder, max_files_per_trigger=1))
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    kept = [row["log_id"] for row in spark.read.parquet(f"{scratch}/out").select("log_id").collect()]
    assert sorted(kept) == sorted(log["log_id"].unique())


def test_a_failed_read_is_not_a_missing_table(spark, scratch):
    assert not jobs._exists(spark, jobs.hourly_table(f"{scratch}/nothing", "uid"))
    with pytest.raises(Exception):
        jobs._exists(spark, jobs.hourly_table("nosuchscheme://host/table", "uid"))

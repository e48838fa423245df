"""Streaming jobs over the behaviour log.

Every job reads the log as a file stream with its declared schema, keeps its
progress in a checkpoint folder, and runs until the available input is
processed (``availableNow``), so the same code serves a continuous trigger.
Given a ``root`` folder, a job keeps its output and progress there and a later
call goes on where the last one stopped; ``max_files_per_trigger`` bounds what
one micro-batch reads, also on a first start with a long backlog.

* de-duplicated log, quarantine, hourly and daily counters: every micro-batch is
  added to a store (:mod:`dayfold.plans.increments`), where copies are found among
  the stored records of the same arrival day, so no state grows with the log;
* active users and days upserted into a loaded target: the days that the store changed
  are merged into a keyed, day-partitioned table (:mod:`dayfold.streaming.merge_sink`);
* windowed counts: event-time windows closed by a watermark, append mode.

Late records: a record is added to its own hour and day whenever it arrives.  Days are
rolled up again from their stored hours, so a late record that adds a new hour lowers
an article's publish when the rule says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold import session
from dayfold.plans import increments
from dayfold.plans.log_jobs import QUARANTINE
from dayfold.schemas import BEHAVIOR_LOG, LOG_COLUMNS, hourly_columns, daily_columns
from dayfold.sinks import versions
from dayfold.sinks.versions import Store
from dayfold.sources import tables
from dayfold.streaming import merge_sink, sources
from dayfold.streaming.merge_sink import KeyedTable


@dataclass(frozen=True)
class StreamLayout:
    """Output and checkpoint folders of one streaming job."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def part(self, name: str) -> str:
        return f"{self.root}/{name}"


def hourly_schema(id_col: str) -> T.StructType:
    return T.StructType(
        [T.StructField(id_col, T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("behavior_total", "behavior_publish", "behavior_view", "behavior_comment")]
        + [T.StructField("day_time", T.StringType()), T.StructField("hour_time", T.IntegerType())]
    )


def daily_schema(id_col: str) -> T.StructType:
    return T.StructType(
        [T.StructField(id_col, T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("behavior_total", "behavior_publish", "behavior_view", "behavior_comment")]
        + [T.StructField("day_time", T.StringType())]
    )


def hourly_table(path: str, id_col: str) -> KeyedTable:
    return KeyedTable(path, hourly_schema(id_col), (id_col, "day_time", "hour_time"))


def daily_table(path: str, id_col: str) -> KeyedTable:
    return KeyedTable(path, daily_schema(id_col), (id_col, "day_time"))


def job_layout(spark: SparkSession, name: str, root: str | None) -> StreamLayout:
    """Folders under ``root``, where a later call resumes, or new ones for a single run."""
    return StreamLayout(root or session.fresh_folder(spark, name))


def log_source(spark: SparkSession, folder: str) -> str:
    """The stored log as a streaming path (a glob on the one Parquet table)."""
    return tables.table_path(folder, "behavior_log*")


@dataclass(frozen=True)
class StoredHours:
    """The hourly counters of users or articles in a store."""

    store: Store
    grain: str

    def read(self, spark: SparkSession) -> DataFrame:
        return increments.read_hourly(spark, self.store, self.grain).select(*hourly_columns(self.grain))


def stream_hourly_counts(spark: SparkSession, log_path: str, layout: StreamLayout, id_col: str,
                         zone: str = "UTC", max_files_per_trigger: int | None = None,
                         continuous: bool = False):
    """Hourly counters per id kept in a store in ``layout.output``.

    Returns the table, or the running query when ``continuous``.  A restart
    with the same layout resumes from the checkpoint: finished micro-batches
    are not read again, and an unfinished one is replayed from its start.
    """
    store = Store(layout.output)
    query = stream_into_store(spark, log_path, layout, zone, max_files_per_trigger, continuous=continuous, hourly=[id_col], daily=[])
    return query if continuous else StoredHours(store, id_col)


def stream_daily_rollup(spark: SparkSession, log_path: str, layout: StreamLayout, id_col: str,
                        zone: str = "UTC", extra_sink=None, table: KeyedTable | None = None,
                        max_files_per_trigger: int | None = None) -> KeyedTable:
    """Daily counters per id kept in ``table``; resumes like :func:`stream_hourly_counts`.

    The counters come from a store beside the table.  Every micro-batch merges the days
    that the store changed last, so a replayed one merges the same rows again.
    """
    table = table or daily_table(layout.output, id_col)
    if not _exists(spark, table):
        merge_sink.initialise(spark, table)
    store = Store(layout.part("store"))

    def merge(batch_id: int) -> None:
        changed = versions.read_last(spark, store, increments.DAILY[id_col])
        merge_sink.merge_batch(changed, table)
        if extra_sink is not None:
            extra_sink(changed, batch_id)

    stream_into_store(spark, log_path, layout, zone, max_files_per_trigger, store, merge, hourly=[id_col], daily=[id_col])
    return table


def _exists(spark: SparkSession, table: KeyedTable) -> bool:
    try:
        spark.read.schema(table.schema).parquet(table.path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def stream_into_store(spark: SparkSession, log_path: str, layout: StreamLayout, zone: str = "UTC", max_files_per_trigger: int | None = None,
                      store: Store | None = None, after=None, continuous: bool = False, **kept):
    """Add the log to a store, by default in ``layout.output``, as it arrives; ``kept`` is passed to :func:`increments.add_records`.

    A replayed micro-batch changes nothing, because its records are known by then.
    ``after`` is called with the number of each micro-batch that was added.  The query
    drains the available input and stops, and the store is returned; with ``continuous``
    it keeps running on a one-second trigger and the running query is returned.
    """
    store = store or Store(layout.output)

    def add(batch: DataFrame, batch_id: int) -> None:
        increments.add_records(batch, store, zone, **kept)
        if after is not None:
            after(batch_id)

    stream = sources.read_log_stream(spark, log_path, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", layout.checkpoint).foreachBatch(add)
    if continuous:
        return writer.trigger(processingTime="1 second").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return store


def streaming_hourly_user_counts(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counters per user, late records included."""
    layout = job_layout(spark, "stream-hourly-uid", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, hourly=["uid"], daily=[])
    return increments.read_hourly(spark, store, "uid").select(*hourly_columns("uid"))


def streaming_hourly_article_counts(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counters per article, late records included."""
    layout = job_layout(spark, "stream-hourly-aid", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, hourly=["aid"], daily=[])
    return increments.read_hourly(spark, store, "aid").select(*hourly_columns("aid"))


def streaming_hourly_user_counts_late_bound(spark: SparkSession, folder: str, lateness: int = 72 * 3600, zone: str = "UTC", root: str | None = None,
                                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counters per user without records that arrive more than ``lateness`` seconds after their hour.

    Whether a record is late depends on the record alone, so the result is the same
    however the stream is cut into batches.  Late records are kept apart in the store.
    Once arrivals are past an hour's bound nothing reads or changes it any more.
    """
    layout = job_layout(spark, "stream-hourly-bound", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, lateness=lateness, hourly=["uid"], daily=[])
    return increments.read_hourly(spark, store, "uid").select(*hourly_columns("uid"))


def streaming_daily_user_rollup(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counters per user."""
    layout = job_layout(spark, "stream-daily-uid", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, hourly=["uid"], daily=["uid"])
    return increments.read_daily(spark, store, "uid").select(*daily_columns("uid"))


def streaming_daily_article_rollup(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counters per article, with the publish rule over all its hours."""
    layout = job_layout(spark, "stream-daily-aid", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, hourly=["aid"], daily=["aid"])
    return increments.read_daily(spark, store, "aid").select(*daily_columns("aid"))


ACTIVE_SCHEMA = T.StructType(
    [T.StructField("day_time", T.StringType()), T.StructField("active_users", T.LongType())]
)


def streaming_active_users(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Active users per day, recounted for the days each micro-batch touches."""
    layout = job_layout(spark, "stream-active-users", root)
    daily = daily_table(layout.part("daily_uid"), "uid")
    active = KeyedTable(layout.output, ACTIVE_SCHEMA, ("day_time",))
    if not _exists(spark, active):
        merge_sink.initialise(spark, active)

    def recount(batch: DataFrame, batch_id: int) -> None:
        counted = (
            merge_sink.read_days(daily, batch)
            .groupBy("day_time")
            .agg(F.count_if(F.col("uid").isNotNull() & (F.col("behavior_total") > 0)).alias("active_users"))
        )
        merge_sink.merge_batch(counted, active)

    stream_daily_rollup(spark, log_source(spark, folder), layout, "uid", zone, extra_sink=recount, table=daily, max_files_per_trigger=max_files_per_trigger)
    return merge_sink.read(spark, active).where(F.col("active_users") > 0)


def _append_stream(frame: DataFrame, layout: StreamLayout) -> None:
    query = (
        frame.writeStream.outputMode("append")
        .format("parquet")
        .option("path", layout.output)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_log_dedup(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each record once, stored as it arrives."""
    layout = job_layout(spark, "stream-dedup", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, "UTC", max_files_per_trigger, hourly=[], daily=[])
    return versions.read(spark, store, increments.RECORDS).select(*LOG_COLUMNS)


QUARANTINE_SCHEMA = T.StructType(BEHAVIOR_LOG.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


def streaming_quarantine(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Unusable records with reasons, stored apart from the others, each once."""
    layout = job_layout(spark, "stream-quarantine", root)
    store = stream_into_store(spark, log_source(spark, folder), layout, zone, max_files_per_trigger, hourly=[], daily=[])
    return increments.read_records(spark, store, QUARANTINE)


def windowed_article_counts(parsed: DataFrame, lateness: str = "72 hours", ahead: str = "24 hours") -> DataFrame:
    """Per article and event hour, counters of records that arrive within
    ``lateness`` of the newest event time seen; later records are dropped and
    each hour is emitted once, when the watermark passes its end.

    ``parsed`` comes from :func:`dayfold.streaming.sources.parsed_stream`.
    Records without an hour bucket are set aside before the watermark, and so
    are those timed more than ``ahead`` after their arrival: one device clock
    set years ahead would otherwise make every later record late.  The
    de-duplication inside the event-time watermark discards records whose
    hour is already behind it (and redelivered copies) before they reach the
    window state.
    """
    timed = parsed.where(F.col("hour_bucket").isNotNull()).withColumn(
        "event_hour", F.timestamp_seconds("hour_bucket")
    )
    timed = timed.where(F.col("received_at").isNull() | (F.col("event_hour") <= F.col("received_at") + F.expr(f"INTERVAL {ahead}")))
    on_time = timed.withWatermark("event_hour", lateness).dropDuplicatesWithinWatermark(["log_id"])
    usable = on_time.where(
        F.col("parsed_publish").isNotNull() & F.col("parsed_view").isNotNull() & F.col("parsed_comment").isNotNull()
    )
    grouped = usable.groupBy(F.window("event_hour", "1 hour"), "aid").agg(
        *[F.sum(f"parsed_{c}").alias(f"s_{c}") for c in ("publish", "view", "comment")],
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "aid",
        F.col("s_publish").alias("behavior_publish"),
        F.col("s_view").alias("behavior_view"),
        F.col("s_comment").alias("behavior_comment"),
        "records",
    )


def streaming_windowed_counts_watermark(spark: SparkSession, folder: str, zone: str = "UTC", root: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed hourly article windows; records later than the bound are dropped."""
    layout = job_layout(spark, "stream-windows", root)
    stream = sources.read_log_stream(spark, log_source(spark, folder), max_files_per_trigger)
    _append_stream(windowed_article_counts(sources.parsed_stream(stream, zone)), layout)
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("aid", T.StringType()),
            T.StructField("behavior_publish", T.LongType()),
            T.StructField("behavior_view", T.LongType()),
            T.StructField("behavior_comment", T.LongType()),
            T.StructField("records", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(layout.output)

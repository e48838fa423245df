"""Operators over the raw behaviour log.

The log is delivered at least once: whole batches can arrive twice, and copies
share the ``log_id`` and every other column.  Every operator here counts each
``log_id`` once.  Because copies are identical, anything computed from a row
(parsed counters, hour buckets, validity) is the same for all copies, so it is
computed in one projection before the de-duplication shuffle, only the
narrow columns a job needs cross the network, and filters on parsed values
run after the de-duplication on the carried values (:func:`dedup_values`).
De-duplication shuffles on ``log_id``, which spreads evenly even when one
user or article dominates, and partial aggregation folds a record's copies
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfold.functions import counters, event_time
from dayfold.schemas import LOG_COLUMNS

TEXT_COUNTERS = ("publish", "view", "comment")
REASONS = ("bad_publish", "bad_view", "bad_comment", "bad_time")


def dedup(rows: DataFrame) -> DataFrame:
    """One row per ``log_id``.

    Copies of a record share the ``log_id`` and every other column, and any
    column derived from them is equal too, so de-duplicating whole rows that
    include ``log_id`` keeps exactly one row per ``log_id``.  Whole-row
    de-duplication runs as a hash aggregate on grouping keys alone, where
    keeping one copy per ``log_id`` of string columns would need a
    sort-based aggregate.
    """
    if "log_id" not in rows.columns:
        raise ValueError("de-duplication needs the log_id column")
    return rows.distinct()


def dedup_values(rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """One row per ``log_id`` with parsed values computed once per record.

    ``keys`` (``log_id`` and stored text columns) are grouping keys; each
    parsed value is carried as ``max`` over the copies of a record, which
    are identical, so it is that record's value.  Values must be numbers or
    booleans so the aggregation stays a hash aggregate.  Because parsed
    values are aggregate outputs, filters on them stay above the
    de-duplication instead of being pushed down as a second copy of the
    parse, and the parse runs once per row inside generated code.
    """
    if "log_id" not in keys:
        raise ValueError("de-duplication needs the log_id column")
    projected = rows.select(*keys, *[expr.alias(name) for name, expr in values.items()])
    return projected.groupBy(*keys).agg(*[F.max(name).alias(name) for name in values])


def parsed_counter_values() -> dict[str, Column]:
    return {c: counters.parse_counter(F.col(c)) for c in TEXT_COUNTERS}


def clean_text_counters(log: DataFrame) -> DataFrame:
    """``log_id, publish, view, comment, counters_ok`` per distinct record."""
    parsed = dedup_values(log, ["log_id"], parsed_counter_values())
    ok = F.col("publish").isNotNull() & F.col("view").isNotNull() & F.col("comment").isNotNull()
    return parsed.select("log_id", "publish", "view", "comment", ok.alias("counters_ok"))


def _bucketed(log: DataFrame, zone: str, keys: list[str] | None = None) -> DataFrame:
    bucket = event_time.hour_bucket(F.col("behavior_time"), zone)
    return dedup_values(log, keys or ["log_id"], {"hour_bucket": bucket})


def event_hour_bucket(log: DataFrame, zone: str = "UTC") -> DataFrame:
    return _bucketed(log, zone, ["log_id", "behavior_time"]).select("log_id", "behavior_time", "hour_bucket")


def event_hour_of_day(log: DataFrame, zone: str = "UTC") -> DataFrame:
    bucketed = _bucketed(log, zone)
    return bucketed.select("log_id", event_time.hour_of_day(F.col("hour_bucket"), zone).alias("hour_of_day"))


def event_day(log: DataFrame, zone: str = "UTC") -> DataFrame:
    bucketed = _bucketed(log, zone)
    return bucketed.select("log_id", event_time.event_day(F.col("hour_bucket"), zone).alias("day_time"))


def event_time_label(log: DataFrame, zone: str = "UTC") -> DataFrame:
    bucketed = _bucketed(log, zone)
    return bucketed.select("log_id", event_time.time_label(F.col("hour_bucket"), zone).alias("label"))


def problem_values(zone: str = "UTC") -> dict[str, Column]:
    """Per-record values that decide usability: one malformed flag per
    counter, and the hour bucket (NULL when the time is NULL or unusable).

    The time check is made on the carried bucket after de-duplication
    rather than as ``isNull`` over the parse, which Catalyst would rewrite
    into many copies of the parse.
    """
    values = {name: counters.counter_is_malformed(F.col(c)) for name, c in zip(REASONS, TEXT_COUNTERS)}
    values["hour_bucket"] = event_time.hour_bucket(F.col("behavior_time"), zone)
    return values


def problem_checks() -> dict[str, Column]:
    """Reason name to check, over the columns of :func:`problem_values`."""
    checks = {name: F.col(name) for name in REASONS[:3]}
    checks[REASONS[3]] = F.col("hour_bucket").isNull()
    return checks


def reasons_from_values() -> Column:
    """The reasons array, in a fixed order, from the columns of :func:`problem_values`."""
    tagged = [F.when(check, F.lit(name)) for name, check in problem_checks().items()]
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())


def validation(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """``log_id, reasons`` for every distinct record the hourly job cannot use."""
    checked = dedup_values(log, ["log_id"], problem_values(zone))
    checks = list(problem_checks().values())
    any_problem = checks[0] | checks[1] | checks[2] | checks[3]
    return checked.where(any_problem).select("log_id", reasons_from_values().alias("reasons"))


def tagged_records(log: DataFrame, zone: str = "UTC", more: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct record: its stored columns, ``reasons`` and the parsed values.

    ``more`` names further columns to keep, which must follow from the stored ones.

    The values are ``parsed_publish``, ``parsed_view``, ``parsed_comment`` and
    ``hour_bucket``; a value that could not be parsed is NULL and named in ``reasons``.
    """
    values = {f"parsed_{c}": counters.parse_counter(F.col(c)) for c in TEXT_COUNTERS}
    values["hour_bucket"] = event_time.hour_bucket(F.col("behavior_time"), zone)
    checked = dedup_values(log, [*LOG_COLUMNS, *more], values)
    tagged = F.array(*[F.when(F.col(value).isNull(), F.lit(reason)) for reason, value in zip(REASONS, values)])
    return checked.withColumn("reasons", F.filter(tagged, lambda r: r.isNotNull()))


def usable_parsed(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Usable records, de-duplicated, with parsed counters and time columns.

    Columns: ``log_id, uid, aid, publish, view, comment, hour_bucket,
    day_time, hour_time`` (counters BIGINT).
    """
    values = parsed_counter_values()
    values["hour_bucket"] = event_time.hour_bucket(F.col("behavior_time"), zone)
    parsed = dedup_values(log, ["log_id", "uid", "aid"], values)
    usable = parsed.where(
        F.col("publish").isNotNull()
        & F.col("view").isNotNull()
        & F.col("comment").isNotNull()
        & F.col("hour_bucket").isNotNull()
    )
    return usable.withColumns(
        {
            "day_time": event_time.event_day(F.col("hour_bucket"), zone),
            "hour_time": event_time.hour_of_day(F.col("hour_bucket"), zone),
        }
    )


def usable_from_tagged(tagged: DataFrame, zone: str = "UTC") -> DataFrame:
    """The columns of :func:`usable_parsed` from usable rows of :func:`tagged_records`, without parsing again."""
    return tagged.select(
        "log_id",
        "uid",
        "aid",
        *[F.col(f"parsed_{c}").alias(c) for c in TEXT_COUNTERS],
        "hour_bucket",
        event_time.event_day(F.col("hour_bucket"), zone).alias("day_time"),
        event_time.hour_of_day(F.col("hour_bucket"), zone).alias("hour_time"),
    )


def hourly_counts(usable: DataFrame, id_col: str) -> DataFrame:
    """Hourly counter rows per id from usable parsed records; all-zero groups kept."""
    grouped = usable.groupBy(id_col, "day_time", "hour_time").agg(
        F.sum("publish").alias("behavior_publish"),
        F.sum("view").alias("behavior_view"),
        F.sum("comment").alias("behavior_comment"),
    )
    return grouped.select(
        id_col,
        (F.col("behavior_publish") + F.col("behavior_view") + F.col("behavior_comment")).alias("behavior_total"),
        "behavior_publish",
        "behavior_view",
        "behavior_comment",
        "day_time",
        F.col("hour_time").cast("int").alias("hour_time"),
    )


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per event day (UTC), how late records arrive after their device time."""
    event_seconds = event_time.event_seconds(F.col("behavior_time"))
    timed = dedup_values(
        log,
        ["log_id"],
        {
            "event_seconds": event_seconds,
            "lateness": F.unix_seconds("received_at") - event_seconds,
        },
    ).where(F.col("event_seconds").isNotNull())
    return timed.groupBy(event_time.day_of_seconds(F.col("event_seconds")).alias("day_time")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") > 3600).alias("late_1h"),
        F.count_if(F.col("lateness") > 86400).alias("late_24h"),
        F.count_if(F.col("lateness") < 0).alias("early"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def hot_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of the distinct records, per column.

    One de-duplication shuffle, then both id columns are counted from the
    same frame (one row per record and column) with partial aggregation.  The
    record total is a scalar subquery, evaluated once and used as a literal.
    """
    distinct = dedup(log.select("log_id", "uid", "aid"))
    stacked = distinct.select(
        F.explode(
            F.array(
                F.struct(F.lit("uid").alias("column_name"), F.col("uid").alias("key_value")),
                F.struct(F.lit("aid").alias("column_name"), F.col("aid").alias("key_value")),
            )
        ).alias("kv")
    ).select("kv.*")
    per_key = stacked.groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("records"))
    total = distinct.select(F.count(F.lit(1))).scalar()
    return per_key.where(F.col("records") >= total * min_share).select(
        "column_name",
        "key_value",
        "records",
        (F.col("records") / total).alias("share"),
    )

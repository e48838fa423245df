"""Hour buckets from device wall-time text.

Device clocks send ``yyyy-MM-dd HH:mm:ss`` text with no zone and plenty of
noise.  The text is cleaned first: every run of blanks and tabs becomes one
blank, then the text must start with an optional blank, a four-digit year and
one- or two-digit month, day, hour, minute and second; anything after the
seconds is ignored.  The fields must form a real wall time (month 1-12, a day
of that month, hour 0-23, minute and second 0-59), else the bucket is NULL.

The wall time is read in a zone ``Z`` and the resulting instant is truncated
toward zero to a multiple of 3600 epoch seconds.  Hour of day, day and label
are then the wall clock of that bucket instant in the same zone.  All of it is
integer arithmetic on built-in expressions, independent of the session zone,
and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaned wall-time text: optional blank, then y-M-d H:m:s; later text ignored.
WALL_TIME_PATTERN = r"^ ?([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
FIELD_SEPARATORS = r"[-: ]"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def clean_wall_time(text: Column) -> Column:
    return F.regexp_replace(text, r"[ \t]+", " ")


def wall_fields(text: Column) -> list[Column]:
    """Year, month, day, hour, minute and second of the text as INT columns.

    One extraction of the matched prefix and one split; NULL fields when the
    text does not match.
    """
    matched = F.regexp_extract(clean_wall_time(text), WALL_TIME_PATTERN, 1)
    parts = F.split(matched, FIELD_SEPARATORS)
    return [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in range(1, 7)]


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a Gregorian month; leap years are divisible by 4, except
    centuries not divisible by 400."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def wall_seconds(text: Column) -> Column:
    """Seconds of the wall time counted from 1970-01-01 00:00:00 of the same
    clock; NULL when the text does not match or is not a real time.

    Ranges are checked with integer arithmetic first, so the date is only
    built for valid fields and nothing throws under ANSI mode.  The fields
    are referenced several times; inside one projection whole-stage code
    generation evaluates the shared extraction once.  Jobs keep filters on
    parsed values above the de-duplication (see
    :mod:`dayfold.operators.behavior_log`), so the parse is not copied into
    a pushed-down filter.
    """
    year, month, day, hour, minute, second = wall_fields(text)
    valid = (
        month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    seconds = (
        F.unix_date(F.make_date(year, month, day)).cast("bigint") * SECONDS_PER_DAY
        + hour * SECONDS_PER_HOUR
        + minute * 60
        + second
    )
    return F.when(valid, seconds)


def wall_to_instant(wall: Column, zone: str) -> Column:
    """Epoch seconds of a wall time (as from :func:`wall_seconds`) local to ``zone``.

    NULL for a time that the zone's clocks skip when they are put forward.
    """
    if _is_utc(zone):
        return wall
    instant = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall), F.lit(zone)))
    return F.when(instant_to_wall(instant, zone) == wall, instant)


def instant_seconds(text: Column, zone: str = "UTC") -> Column:
    """Epoch seconds of the wall time read in ``zone``; NULL when not a real time."""
    return wall_to_instant(wall_seconds(text), zone)


def _is_utc(zone: str) -> bool:
    return zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "UTC+0", "+00:00")


def instant_to_wall(epoch: Column, zone: str) -> Column:
    """Wall clock of an instant in ``zone``, as seconds read as UTC."""
    if _is_utc(zone):
        return epoch
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), F.lit(zone)))


def truncate_to_hour(epoch: Column) -> Column:
    """Truncate toward zero to a multiple of 3600 (so -5400 gives -3600)."""
    return epoch - epoch % SECONDS_PER_HOUR


def hour_bucket(text: Column, zone: str = "UTC") -> Column:
    """BIGINT epoch seconds of the hour holding the wall time read in ``zone``."""
    return truncate_to_hour(instant_seconds(text, zone))


def hour_of_day(bucket: Column, zone: str = "UTC") -> Column:
    """Hour 0-23 of the bucket instant's wall clock in ``zone``."""
    local = instant_to_wall(bucket, zone)
    return F.floor(F.pmod(local, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def day_of_seconds(local: Column) -> Column:
    return F.date_from_unix_date(F.floor(local / SECONDS_PER_DAY).cast("int")).cast("string")


def event_day(bucket: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the bucket instant's wall clock in ``zone``."""
    return day_of_seconds(instant_to_wall(bucket, zone))


def time_label(bucket: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the bucket in ``zone``; '' for a bucket of 0."""
    local = instant_to_wall(bucket, zone)
    in_day = F.pmod(local, F.lit(SECONDS_PER_DAY))

    def two(value: Column) -> Column:
        return F.lpad(value.cast("int").cast("string"), 2, "0")

    label = F.concat(
        day_of_seconds(local),
        F.lit(" "),
        two(F.floor(in_day / SECONDS_PER_HOUR)),
        F.lit(":"),
        two(F.floor(F.pmod(in_day, F.lit(SECONDS_PER_HOUR)) / 60)),
        F.lit(":"),
        two(F.pmod(in_day, F.lit(60))),
    )
    return F.when(bucket == 0, F.lit("")).otherwise(label)


def event_seconds(text: Column) -> Column:
    """Epoch seconds of the wall time read in UTC, to the second (no bucketing)."""
    return instant_seconds(text, "UTC")

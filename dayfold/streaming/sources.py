"""The behaviour log as a stream, and stream-side cleaning.

The log is read with its declared schema from a folder (or glob) of Parquet
files; each new file is picked up once, and progress is kept in the query's
checkpoint.  ``dedup_stream`` drops copies of a record by ``log_id`` alone, so a
record is kept however late or out of order its file is delivered.  Its state holds
every ``log_id`` seen; the counting jobs look copies up in their store instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators import behavior_log
from dayfold.schemas import BEHAVIOR_LOG, LOG_COLUMNS


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BEHAVIOR_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """One row per ``log_id`` across the whole stream (see module notes)."""
    return stream.dropDuplicates(["log_id"])


def parsed_stream(stream: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored columns plus the parsed counters, the malformed flags and the
    hour bucket, computed once per record in one projection."""
    values = behavior_log.problem_values(zone)
    values.update(behavior_log.parsed_counter_values())
    renamed = {name: f"parsed_{name}" for name in behavior_log.TEXT_COUNTERS}
    return stream.select(
        *LOG_COLUMNS,
        *[expr.alias(renamed.get(name, name)) for name, expr in values.items()],
    )


def quarantine_stream(stream: DataFrame, zone: str = "UTC") -> DataFrame:
    """Records the hourly job cannot use, each ``log_id`` once, with reasons."""
    checked = dedup_stream(parsed_stream(stream, zone))
    tagged = checked.select(*LOG_COLUMNS, behavior_log.reasons_from_values().alias("reasons"))
    return tagged.where(F.size("reasons") > 0)

"""A keyed table kept current from changed rows.

Each micro-batch brings the new totals of the keys it changed.  ``merge_batch``
folds them into a Parquet table partitioned by ``day_time``: for the days the
batch touches, rows of the changed keys are replaced and all other rows kept;
every other day is left alone.  Dynamic partition overwrite puts the new days
in place only after all of them are written, so the write may read the days
that it replaces.

A replayed micro-batch (after a failure between the write and the commit)
carries the same totals, so merging it again leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.sinks.layout import rebalanced


@dataclass(frozen=True)
class KeyedTable:
    """A day-partitioned Parquet table with a key and a fixed schema."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def read(self, spark: SparkSession) -> DataFrame:
        stored = T.StructType([self.schema[c] for c in _storage_order(self)])
        return spark.read.schema(stored).parquet(self.path).select(*self.columns)


def _storage_order(table: KeyedTable) -> list[str]:
    return [c for c in table.columns if c != "day_time"] + ["day_time"]


def initialise(spark: SparkSession, table: KeyedTable, rows: DataFrame | None = None) -> None:
    """Create the table, empty or holding ``rows``."""
    seed = rows if rows is not None else spark.createDataFrame([], table.schema)
    seed.select(*_storage_order(table)).write.mode("overwrite").partitionBy("day_time").parquet(table.path)


def read(spark: SparkSession, table) -> DataFrame:
    """The rows of a keyed table, or of another one that can ``read`` itself."""
    return table.read(spark)


def read_days(table: KeyedTable, changed: DataFrame) -> DataFrame:
    """The stored rows of the days in ``changed``; only their partitions are read."""
    days = [row["day_time"] for row in changed.select("day_time").distinct().collect()]
    touched = F.col("day_time").isin([day for day in days if day is not None])
    return read(changed.sparkSession, table).where(touched | F.col("day_time").isNull() if None in days else touched)


def merge_batch(changed: DataFrame, table: KeyedTable) -> None:
    """Replace the changed keys' rows; keep every other row."""
    changed = changed.select(*table.columns)
    in_touched = read_days(table, changed)
    changed_keys = changed.select(*[F.col(k).alias(f"changed_{k}") for k in table.keys])
    condition = F.lit(True)
    for key in table.keys:
        condition = condition & in_touched[key].eqNullSafe(changed_keys[f"changed_{key}"])
    merged = changed
    if not in_touched.isEmpty():
        merged = in_touched.join(changed_keys, condition, "left_anti").unionByName(changed)
    (
        rebalanced(merged.select(*_storage_order(table)), "day_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day_time")
        .parquet(table.path)
    )

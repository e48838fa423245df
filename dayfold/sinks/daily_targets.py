"""Daily target tables: full refresh, append, day-level replace and counts.

A target holds one row per (id, day) as computed by a rollup, with no key.
Two kinds are supported:

* :class:`TableTarget`, a Parquet table in the catalog at a given location,
  partitioned by ``day_time`` so that single days can be replaced without
  rewriting the rest (dynamic partition overwrite), and a range of days can
  be emptied partition by partition.
* :class:`JdbcTarget`, a database table written through Spark's JDBC source
  with batched prepared statements from every partition.  It supports full
  refresh, append and counting; day-level replacement needs a database MERGE
  and is not offered.

Stored rows follow the database layout: ids and days as text, counters as
32-bit INT, and a NULL id or day stored as the text ``null``.  A counter
outside the INT range fails the load instead of wrapping.  Catalog tables
hold texts of any length; a database table's columns have the target's
``text_width``.  A catalog table has no partition for a day that is empty text,
which would come back as NULL, so such a day fails the load as well.
"""

from __future__ import annotations

import contextlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dayfold.schemas import DAILY_VALUES, daily_schema
from dayfold.sinks.layout import rebalanced

log = logging.getLogger(__name__)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
NULL_TEXT = "null"


@dataclass(frozen=True)
class TableTarget:
    """A catalog table at ``path``, partitioned by ``day_time``.

    ``layout`` is ``"database"`` for the stored target layout (INT counters,
    NULL as the text ``null``) or ``"rollup"`` for the rollup's own layout
    (BIGINT counters, NULL kept, NULL days in their own partition).
    """

    name: str
    path: str
    id_col: str = "uid"
    layout: str = "database"


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached through a JDBC URL; ``text_width`` is the longest id or day that it can hold."""

    url: str
    table: str
    id_col: str = "uid"
    properties: dict = field(default_factory=dict)
    batch_size: int = 10000
    max_connections: int = 32
    text_width: int = 255


def checked_int(value: Column, name: str) -> Column:
    """INT value, or a failed task when the value does not fit 32 bits."""
    message = F.concat(F.lit(f"{name} out of the INT range: "), value.cast("string"))
    return F.when(value.isNull(), F.lit(None).cast("int")).when(
        value.between(INT_MIN, INT_MAX), value.cast("int")
    ).otherwise(F.raise_error(message))


def storage_rows(daily: DataFrame, id_col: str, *more: Column) -> DataFrame:
    """Daily rows in stored form: NULL id or day as ``null``, counters as INT; ``more`` columns follow."""
    return daily.select(
        F.coalesce(F.col(id_col), F.lit(NULL_TEXT)).alias(id_col),
        *[checked_int(F.col(c), c).alias(c) for c in DAILY_VALUES],
        F.coalesce(F.col("day_time"), F.lit(NULL_TEXT)).alias("day_time"),
        *more,
    )


def _ddl(target: TableTarget) -> str:
    kind = "INT" if target.layout == "database" else "BIGINT"
    counters = ", ".join(f"{c} {kind}" for c in DAILY_VALUES)
    return f"{target.id_col} STRING, {counters}, day_time STRING"


def checked_day(day: Column) -> Column:
    """The day, or a failed task when it is empty text."""
    return F.when(day == "", F.raise_error(F.lit("day_time is empty text, which no partition can hold"))).otherwise(day)


def prepared_rows(target, daily: DataFrame) -> DataFrame:
    """Rows in the target's layout."""
    if isinstance(target, TableTarget):
        daily = daily.withColumn("day_time", checked_day(F.col("day_time")))
    if isinstance(target, TableTarget) and target.layout == "rollup":
        return daily.select(
            target.id_col, *[F.col(c).cast("bigint").alias(c) for c in DAILY_VALUES], "day_time"
        )
    return storage_rows(daily, target.id_col)


def _location_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("probe INT").parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, target: TableTarget) -> None:
    """Register the target in the catalog, creating it empty when new.

    A location that already holds data (from an earlier session) is
    registered as it is and its day partitions are recovered.
    """
    if spark.catalog.tableExists(target.name):
        return
    if _location_exists(spark, target.path):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {target.name} ({_ddl(target)}) "
            f"USING parquet PARTITIONED BY (day_time) LOCATION '{target.path}'"
        )
        spark.sql(f"ALTER TABLE {target.name} RECOVER PARTITIONS")
        return
    empty = spark.createDataFrame([], _ddl(target))
    (
        empty.write.mode("overwrite")
        .format("parquet")
        .partitionBy("day_time")
        .option("path", target.path)
        .saveAsTable(target.name)
    )


@contextlib.contextmanager
def _partition_overwrite(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_all(target, daily: DataFrame, spark: SparkSession | None = None, stored: bool = False) -> None:
    """Full refresh: the target afterwards holds exactly these rows.

    A catalog table keeps its entry and layout; only its contents are replaced.
    ``daily`` must not read the target.
    """
    rows = daily if stored else prepared_rows(target, daily)
    if isinstance(target, JdbcTarget):
        _jdbc_write(target, rows, "overwrite")
        return
    spark = spark or daily.sparkSession
    ensure_table(spark, target)
    with _partition_overwrite(spark, "static"):
        rebalanced(rows, "day_time").write.mode("overwrite").insertInto(target.name)


def append(target, daily: DataFrame, stored: bool = False) -> None:
    """Add rows without touching those already stored."""
    rows = daily if stored else prepared_rows(target, daily)
    if isinstance(target, JdbcTarget):
        _jdbc_write(target, rows, "append")
        return
    spark = daily.sparkSession
    ensure_table(spark, target)
    rebalanced(rows, "day_time").write.mode("append").insertInto(target.name)


def replace_days(target: TableTarget, daily: DataFrame, stored: bool = False) -> None:
    """Replace exactly the days present in ``daily``; other days stay as stored.

    Dynamic partition overwrite: each task writes its rows, and only the
    partitions that received rows are swapped at commit.
    """
    if isinstance(target, JdbcTarget):
        raise NotImplementedError("day-level replacement needs a table target")
    rows = daily if stored else prepared_rows(target, daily)
    spark = daily.sparkSession
    ensure_table(spark, target)
    with _partition_overwrite(spark, "dynamic"):
        rebalanced(rows, "day_time").write.mode("overwrite").insertInto(target.name)


def empty_days(target: TableTarget, days: list[str], template: DataFrame) -> None:
    """Remove every row of the given day partitions.

    Each day gets a static partition overwrite with no rows, fed from an empty
    frame that does not read the target.  ``days`` is a list of partition
    values, as small as the number of days being replaced.
    """
    spark = template.sparkSession
    empty = template.select(target.id_col, *DAILY_VALUES).where(F.lit(False))
    view = f"empty_{target.name.replace('.', '_')}"
    empty.createOrReplaceTempView(view)
    with _partition_overwrite(spark, "static"):
        for day in days:
            quoted = day.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {target.name} PARTITION (day_time = '{quoted}') "
                f"SELECT * FROM {view}"
            )
    spark.catalog.dropTempView(view)


def read(spark: SparkSession, target) -> DataFrame:
    """Stored rows of a target, as stored (INT counters, ``null`` texts)."""
    if isinstance(target, JdbcTarget):
        return spark.read.jdbc(target.url, target.table, properties=dict(target.properties))
    spark.catalog.refreshTable(target.name)
    return spark.table(target.name).select(target.id_col, *DAILY_VALUES, "day_time")


def row_count(spark: SparkSession, target, label: str | None = None) -> DataFrame:
    """``table_name, row_count``; a JDBC target counts inside the database."""
    name = label or (target.table if isinstance(target, JdbcTarget) else target.name)
    if isinstance(target, JdbcTarget):
        counted = spark.read.jdbc(
            target.url,
            f"(SELECT COUNT(*) AS row_count FROM {target.table}) counted",
            properties=dict(target.properties),
        )
        return counted.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
    return read(spark, target).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def _jdbc_write(target: JdbcTarget, rows: DataFrame, mode: str) -> None:
    text = f"VARCHAR({target.text_width})"
    ddl = f"{target.id_col} {text}, " + ", ".join(f"{c} INT" for c in DAILY_VALUES) + f", day_time {text}"
    props = {
        **target.properties,
        "batchsize": str(target.batch_size),
        "numPartitions": str(target.max_connections),
        "createTableColumnTypes": ddl,
        "isolationLevel": "READ_COMMITTED",
    }
    rows.write.mode(mode).jdbc(target.url, target.table, properties=props)


def typed_rows(stored: DataFrame, id_col: str) -> DataFrame:
    """Stored rows with BIGINT counters, texts as stored."""
    return stored.select(
        id_col, *[F.col(c).cast("bigint").alias(c) for c in DAILY_VALUES], "day_time"
    )


__all__ = [
    "TableTarget",
    "JdbcTarget",
    "storage_rows",
    "replace_all",
    "append",
    "replace_days",
    "empty_days",
    "read",
    "row_count",
    "typed_rows",
    "daily_schema",
]

"""Daily target tables that are replaced whole, by a complete new version.

A load writes all rows of the new version into a folder of its own and then points the
catalog table at it.  Readers find the old rows until then and the new ones after, and
a load that fails leaves the table as it was.  Several targets are switched together,
once all their versions are written.  Older versions stay on disk for readers that are
still busy with them; remove them when none is.

Rows have the layout of :mod:`dayfold.sinks.daily_targets`.  The files also mark which
ids and days were NULL before they were stored as the text ``null``, so the computed
rows can be read from them without a second copy; the table does not show the marks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.schemas import DAILY_VALUES
from dayfold.sinks.daily_targets import storage_rows


@dataclass(frozen=True)
class SwitchedTarget:
    """A catalog table, also with its database as ``database.table``, whose versions lie under ``path``."""

    name: str
    path: str
    id_col: str = "uid"

    @property
    def ddl(self) -> str:
        return f"{self.id_col} STRING, {', '.join(f'{c} INT' for c in DAILY_VALUES)}, day_time STRING"


def write_version(target: SwitchedTarget, daily: DataFrame) -> str:
    """Write the rows of a new version in one pass and return its folder; a counter beyond 32 bits fails."""
    folder = f"{target.path.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    marks = F.col(target.id_col).isNull().alias("id_missing"), F.col("day_time").isNull().alias("day_missing")
    storage_rows(daily, target.id_col, *marks).write.parquet(folder)
    return folder


def computed_rows(spark: SparkSession, target: SwitchedTarget, folder: str) -> DataFrame:
    """A version's rows as they were computed: BIGINT counters, NULL ids and days."""
    stored = spark.read.schema(f"{target.ddl}, id_missing BOOLEAN, day_missing BOOLEAN").parquet(folder)
    return stored.select(
        F.when(~F.col("id_missing"), F.col(target.id_col)).alias(target.id_col),
        *[F.col(c).cast("bigint").alias(c) for c in DAILY_VALUES],
        F.when(~F.col("day_missing"), F.col("day_time")).alias("day_time"),
    )


def _point(spark: SparkSession, target: SwitchedTarget, folder: str) -> None:
    if spark.catalog.tableExists(target.name):
        spark.sql(f"ALTER TABLE {target.name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {target.name} ({target.ddl}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(target.name)


def _location(spark: SparkSession, target: SwitchedTarget) -> str | None:
    """Where the table's rows lie now; None for a table that does not exist yet."""
    if not spark.catalog.tableExists(target.name):
        return None
    if any(column.isPartition for column in spark.catalog.listColumns(target.name)):
        raise ValueError(f"{target.name} has partitions of its own and cannot be switched as a whole")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {target.name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def switch(spark: SparkSession, versions: list[tuple[SwitchedTarget, str]]) -> None:
    """Point every target at its new version; if one cannot be, those before it go back to their old rows."""
    before = [(target, _location(spark, target)) for target, _ in versions]
    for done, (target, folder) in enumerate(versions):
        try:
            _point(spark, target, folder)
        except Exception:
            for earlier, old in before[:done]:
                if old is None:
                    spark.sql(f"DROP TABLE {earlier.name}")
                else:
                    _point(spark, earlier, old)
            raise

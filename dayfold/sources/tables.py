"""Readers for the stored behaviour tables.

Tables live as ``<folder>/<name>.parquet`` or are registered in the catalog.
The behaviour log is always read with its declared schema (no inference), so a
collector that starts writing a different type fails the read instead of
silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold import schemas

HOURLY_USER = "userbehaviorhour_uid"
HOURLY_ARTICLE = "userbehaviorhour_aid"
LOADED_USER = "loaded_day_uid"
LOADED_ARTICLE = "loaded_day_aid"
LOG = "behavior_log"

_DECLARED = {
    LOG: schemas.BEHAVIOR_LOG,
    HOURLY_USER: schemas.hourly_schema("uid"),
    HOURLY_ARTICLE: schemas.hourly_schema("aid"),
    LOADED_USER: schemas.daily_schema("uid", schemas.T.IntegerType()),
    LOADED_ARTICLE: schemas.daily_schema("aid", schemas.T.IntegerType()),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one stored table from a folder of Parquet tables.

    Known tables are read with their declared schema; others as stored.
    """
    reader = spark.read
    if declared and name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG)


def read_hourly(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    return read_table(spark, folder, HOURLY_USER if grain == "uid" else HOURLY_ARTICLE)


def read_loaded(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    return read_table(spark, folder, LOADED_USER if grain == "uid" else LOADED_ARTICLE)


def catalog_table_scan(spark: SparkSession, table_name: str) -> DataFrame:
    """Every row and column of a catalog table, as stored.

    The job's source: column names and types come from the catalog, repeated
    rows and NULLs are kept.  Filters and projections applied later still reach
    the scan through Catalyst.
    """
    return spark.table(table_name)


def register_folder_table(spark: SparkSession, folder: str, name: str) -> str:
    """Expose a stored Parquet table under its own name as a temporary view."""
    read_table(spark, folder, name, declared=False).createOrReplaceTempView(name)
    return name

"""Checks of what the daily targets hold against what the hourly tables say.

Daily targets have no key, so reruns and appends can leave rows twice.  These
operators find such rows and compare a target with a fresh rollup key by key.
Keys compare with NULL equal to NULL (``eqNullSafe``) and exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.schemas import COUNTERS, DAILY_VALUES


def duplicate_rows(loaded: DataFrame, id_col: str, grain: str) -> DataFrame:
    """Distinct full rows stored more than once, with their number of copies."""
    counted = loaded.groupBy(*loaded.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        F.lit(grain).alias("grain"),
        F.col(id_col).alias("id"),
        *DAILY_VALUES,
        "day_time",
        "copies",
    )


def reconcile(expected: DataFrame, loaded: DataFrame, id_col: str) -> DataFrame:
    """Status per (id, day_time) found on either side.

    ``missing``: expected, not loaded; ``extra``: loaded, not expected;
    ``duplicated``: expected and loaded more than once; ``changed``: loaded
    once with a different counter; otherwise ``same``.

    Both sides are tagged and unioned, then folded with one ``groupBy`` on
    (id, day_time), which already treats NULL as equal to NULL: one shuffle
    of partially aggregated rows and no join.
    """
    values = list(DAILY_VALUES)
    tagged_expected = expected.select(
        id_col, "day_time", F.lit(1).alias("expected_row"), F.lit(0).alias("loaded_row"),
        *[F.col(c).cast("bigint").alias(f"e_{c}") for c in values],
        *[F.lit(None).cast("bigint").alias(f"l_{c}") for c in values],
    )
    tagged_loaded = loaded.select(
        id_col, "day_time", F.lit(0).alias("expected_row"), F.lit(1).alias("loaded_row"),
        *[F.lit(None).cast("bigint").alias(f"e_{c}") for c in values],
        *[F.col(c).cast("bigint").alias(f"l_{c}") for c in values],
    )
    folded = tagged_expected.unionByName(tagged_loaded).groupBy(id_col, "day_time").agg(
        F.sum("expected_row").alias("expected_rows"),
        F.sum("loaded_row").cast("bigint").alias("loaded_rows"),
        *[F.max(f"e_{c}").alias(f"e_{c}") for c in values],
        # Read only when the key was loaded exactly once, so max is that row.
        *[F.max(f"l_{c}").alias(f"l_{c}") for c in values],
        *[
            F.max(F.when(F.col("loaded_row") == 1, F.col(f"l_{c}").isNull().cast("int"))).alias(f"l_null_{c}")
            for c in values
        ],
    )
    differs = F.lit(False)
    for c in values:
        loaded_value = F.when(F.col(f"l_null_{c}") == 1, F.lit(None).cast("bigint")).otherwise(F.col(f"l_{c}"))
        differs = differs | ~F.col(f"e_{c}").eqNullSafe(loaded_value)
    is_expected = F.col("expected_rows") > 0
    status = (
        F.when(is_expected & (F.col("loaded_rows") == 0), "missing")
        .when(~is_expected, "extra")
        .when(F.col("loaded_rows") > 1, "duplicated")
        .when(differs, "changed")
        .otherwise("same")
    )
    return folded.select(id_col, "day_time", status.alias("status"), "loaded_rows")


def row_count(table: DataFrame, table_name: str) -> DataFrame:
    """``table_name, row_count`` of a table, repeated rows included."""
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count"
    )


__all__ = ["duplicate_rows", "reconcile", "row_count", "COUNTERS"]

"""File layout for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalanced(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows regrouped by the partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a large partition
    value (a busy day) over several tasks of the advisory size and merge small
    ones, so each day gets a few well-sized files instead of one file per
    upstream task.
    """
    return rows.hint("rebalance", *columns)

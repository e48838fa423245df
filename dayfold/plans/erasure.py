"""Removing users from every stored table that names them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold import session
from dayfold.functions.ids import normal_id_column
from dayfold.sources import tables

USER_TABLES = (tables.LOG, tables.HOURLY_USER, tables.LOADED_USER)
#: Up to so many written forms of the erased ids are sent to every task; more are joined by a shuffle.
BROADCAST_FORMS = 100_000


def without_users(rows: DataFrame, users: Sequence[str]) -> DataFrame:
    """The rows of other users, as often as stored; an id counts in all its forms of case, width and outer white space.

    Rows without a user stay.
    """
    wanted = rows.sparkSession.createDataFrame([(user,) for user in users], "wanted string").select(normal_id_column(F.col("wanted")).alias("form")).distinct()
    forms = rows.select("uid").where("uid is not null").distinct().withColumn("form", normal_id_column(F.col("uid")))
    forms = forms.join(F.broadcast(wanted), "form", "left_semi").select("uid").checkpoint()
    return rows.join(F.broadcast(forms) if forms.count() <= BROADCAST_FORMS else forms, "uid", "left_anti").select(*rows.columns)


def erase_users(spark: SparkSession, folder: str, users: Sequence[str] = ("1000000001", "1000000002"), out: str | None = None) -> DataFrame:
    """Write the log, the hourly user table and the daily user target anew without the given users.

    The new tables are complete in the folder ``out``, under their own names, before
    anything refers to them, and the stored ones are only read, so a failed run loses
    nothing.  Returns ``table_name, rows_before, rows_erased, rows_left``.
    """
    session.ensure_checkpointing(spark)
    out, counts = out or session.fresh_folder(spark, "without-users"), []
    for name in USER_TABLES:
        stored = tables.read_table(spark, folder, name)
        without_users(stored, users).write.parquet(tables.table_path(out, name))
        before, left = stored.count(), tables.read_table(spark, out, name).count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


# Reference SQL (DuckDB dialect): ids normalised by NFKC only where that changes ASCII letters and digits.

_FORM = "lower(trim(translate(uid, '０１２３４５６７８９', '0123456789'), ' \t\n　'))"
ERASE_USERS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER ({_FORM} IN ('1000000001', '1000000002')) AS rows_erased,
       COUNT(*) FILTER (({_FORM} IN ('1000000001', '1000000002')) IS NOT TRUE) AS rows_left FROM {name}"""
    for name in USER_TABLES
)

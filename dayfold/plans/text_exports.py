"""Text export jobs: daily rollups as folders of 0x01-separated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold import session
from dayfold.operators import rollup
from dayfold.plans.daily_queries import ARTICLE_DAILY_ROLLUP_SQL, USER_DAILY_ROLLUP_SQL
from dayfold.sinks import text_export
from dayfold.sources import tables


def export_daily(daily: DataFrame, id_col: str, folder: str, mode: str) -> DataFrame:
    """Write the rows to ``folder`` and return the folder read back; lines that do not parse are set aside."""
    text_export.write_lines(daily, id_col, folder, mode)
    bad_lines = session.fresh_folder(daily.sparkSession, f"bad-lines-{id_col}")
    return text_export.read_export(daily.sparkSession, folder, id_col, bad_lines)


def export_user_daily_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the daily user rollup to a text export folder; returns it read back."""
    out = out or session.fresh_folder(spark, "export-uid")
    daily = rollup.user_daily_rollup(tables.read_hourly(spark, folder, "uid"))
    return export_daily(daily, "uid", out, "append")


def export_article_daily_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the daily article rollup to a text export folder; returns it read back."""
    out = out or session.fresh_folder(spark, "export-aid")
    daily = rollup.article_daily_rollup(tables.read_hourly(spark, folder, "aid"))
    return export_daily(daily, "aid", out, "append")


def daily_text_export(
    spark: SparkSession, folder: str, user_out: str | None = None, article_out: str | None = None
) -> DataFrame:
    """Export both rollups, replacing earlier exports; returns both read back with grain."""
    user_out = user_out or session.fresh_folder(spark, "export-uid")
    article_out = article_out or session.fresh_folder(spark, "export-aid")
    user = export_daily(rollup.user_daily_rollup(tables.read_hourly(spark, folder, "uid")), "uid", user_out, "overwrite")
    article = export_daily(
        rollup.article_daily_rollup(tables.read_hourly(spark, folder, "aid")), "aid", article_out, "overwrite"
    )
    return rollup.both_grains(user, article)


def _shown(sql: str, id_col: str) -> str:
    return f"""
SELECT COALESCE({id_col}, 'null') AS {id_col}, behavior_total, behavior_publish, behavior_view,
       behavior_comment, COALESCE(day_time, 'null') AS day_time
FROM ({sql}) r
"""


# Reference SQL (DuckDB dialect): the rollups as they read back from an export.
EXPORT_USER_DAILY_TEXT_SQL = _shown(USER_DAILY_ROLLUP_SQL, "uid")
EXPORT_ARTICLE_DAILY_TEXT_SQL = _shown(ARTICLE_DAILY_ROLLUP_SQL, "aid")
DAILY_TEXT_EXPORT_SQL = f"""
SELECT 'uid' AS grain, uid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({EXPORT_USER_DAILY_TEXT_SQL}) u
UNION ALL
SELECT 'aid' AS grain, aid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({EXPORT_ARTICLE_DAILY_TEXT_SQL}) a
"""

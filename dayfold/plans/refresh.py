"""The daily refresh: rebuild the daily targets from the hourly tables.

One plan per grain: scan the hourly table (five of seven columns), partial and
final aggregation on (id, day_time) with one shuffle, then executors write the
target.  Both inputs are resolved before any target changes, so a missing
input leaves the old targets in place.  Targets that are replaced whole
(:mod:`dayfold.sinks.switched_targets`, the default) get their rows written once,
as a new version, and are switched to it together when both are complete; the
returned rows are read from these versions.  For other targets the computed rows
are checkpointed first, and both the load and the returned rows read that copy.

A rerun after a stop at any point (before the reset, between the two loads,
or during a load) starts from the beginning and ends with the same targets,
because every load is a full replacement.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayfold import session
from dayfold.operators import rollup, targets as target_ops
from dayfold.plans.daily_queries import ARTICLE_DAILY_ROLLUP_SQL, USER_DAILY_ROLLUP_SQL
from dayfold.sinks import daily_targets, switched_targets
from dayfold.sinks.daily_targets import TableTarget
from dayfold.sinks.switched_targets import SwitchedTarget
from dayfold.sources import tables

log = logging.getLogger(__name__)

USER_TARGET = "userbehaviorday_uid"
ARTICLE_TARGET = "userbehaviorday_aid"


@dataclass
class RefreshReport:
    """What a refresh wrote: computed rows per grain and stored row counts."""

    user_rows: DataFrame | None
    article_rows: DataFrame | None
    row_counts: dict

    def rows(self) -> DataFrame:
        parts = []
        if self.user_rows is not None:
            parts.append(rollup.with_grain(self.user_rows, "uid"))
        if self.article_rows is not None:
            parts.append(rollup.with_grain(self.article_rows, "aid"))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def default_target(spark: SparkSession, name: str, id_col: str) -> SwitchedTarget:
    """A target named ``name`` with its versions in the session's warehouse, where tables outlive the session."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return SwitchedTarget(name, f"{warehouse}/versions/{name.replace('.', '/')}", id_col)


def refresh_targets(
    spark: SparkSession,
    user_hourly: DataFrame | None,
    article_hourly: DataFrame | None,
    user_target=None,
    article_target=None,
) -> RefreshReport:
    """Replace the targets with fresh rollups of the given hourly frames.

    Either grain may be skipped by passing ``None``.  Rows of both grains are
    computed and checked before either target is touched, so bad input leaves
    both as they were.
    """
    computed, targets = {}, {"uid": user_target, "aid": article_target}
    for grain, hourly in (("uid", user_hourly), ("aid", article_hourly)):
        if hourly is not None:
            _resolve(hourly)
            computed[grain] = rollup.rollup_for_grain(hourly, grain)
    if all(isinstance(targets[grain], SwitchedTarget) for grain in computed):
        return _switch_all(spark, {grain: (targets[grain], rows) for grain, rows in computed.items()})
    session.ensure_checkpointing(spark)
    report = RefreshReport(None, None, {})
    ready = []
    for grain, target in (("uid", user_target), ("aid", article_target)):
        if grain in computed:
            rows = computed[grain].checkpoint(eager=True)
            ready.append((grain, target, rows, daily_targets.prepared_rows(target, rows).checkpoint(eager=True)))
    for grain, target, rows, checked in ready:
        daily_targets.replace_all(target, checked, stored=True)
        name = target.table if isinstance(target, daily_targets.JdbcTarget) else target.name
        count = daily_targets.row_count(spark, target).collect()[0]["row_count"]
        report.row_counts[name] = count
        log.info("loaded %s rows into %s", count, name)
        if grain == "uid":
            report.user_rows = rows
        else:
            report.article_rows = rows
    return report


def _switch_all(spark: SparkSession, loads: dict[str, tuple[SwitchedTarget, DataFrame]]) -> RefreshReport:
    """Write a new version of every target, then switch them together."""
    versions = {grain: switched_targets.write_version(target, rows) for grain, (target, rows) in loads.items()}
    switched_targets.switch(spark, [(target, versions[grain]) for grain, (target, _) in loads.items()])
    rows = {grain: switched_targets.computed_rows(spark, target, versions[grain]) for grain, (target, _) in loads.items()}
    counts = {target.name: daily_targets.row_count(spark, target).first()["row_count"] for target, _ in loads.values()}
    log.info("loaded %s", counts)
    return RefreshReport(rows.get("uid"), rows.get("aid"), counts)


def reset_targets(spark: SparkSession, *targets) -> DataFrame:
    """Empty every target, keeping it in place, and report their row counts.

    The reset is a full replacement with no rows: the table (or database
    table) exists afterwards with its layout and nothing in it.
    """
    counts = []
    for target in targets:
        empty = spark.createDataFrame([], daily_targets.daily_schema(target.id_col))
        daily_targets.replace_all(target, empty)
        counts.append(daily_targets.row_count(spark, target))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def _resolve(frame: DataFrame) -> None:
    """Analyse a frame now, so a missing table fails before any write."""
    frame.schema.fieldNames()


def daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both daily rollups under ``grain, id, ...``, without writing anything."""
    user = rollup.user_daily_rollup(tables.read_hourly(spark, folder, "uid"))
    article = rollup.article_daily_rollup(tables.read_hourly(spark, folder, "aid"))
    return rollup.both_grains(user, article)


def daily_refresh(spark: SparkSession, folder: str, user_target=None, article_target=None) -> DataFrame:
    """Rebuild both daily targets from both hourly tables in a folder; returns the rows written."""
    user_hourly, article_hourly = (tables.read_hourly(spark, folder, grain) for grain in ("uid", "aid"))
    return _refresh_both(spark, user_hourly, article_hourly, user_target, article_target)


def refresh_from_catalog(spark: SparkSession, user_table: str, article_table: str, user_target=None, article_target=None) -> DataFrame:
    """Rebuild both daily targets from two hourly tables of the catalog, given by name; returns the rows written."""
    user_hourly, article_hourly = (tables.catalog_table_scan(spark, name) for name in (user_table, article_table))
    return _refresh_both(spark, user_hourly, article_hourly, user_target, article_target)


def catalog_daily_refresh(
    spark: SparkSession, folder: str, user_name: str = USER_TARGET, article_name: str = ARTICLE_TARGET
) -> DataFrame:
    """The whole job by names: the stored hourly tables are put into the catalog and rolled up into two named targets.

    Returns both targets as stored, read back by their names.
    """
    hourly = [tables.register_folder_table(spark, folder, name) for name in (tables.HOURLY_USER, tables.HOURLY_ARTICLE)]
    targets = default_target(spark, user_name, "uid"), default_target(spark, article_name, "aid")
    refresh_from_catalog(spark, *hourly, *targets)
    return rollup.both_grains(*[daily_targets.typed_rows(daily_targets.read(spark, t), t.id_col) for t in targets])


def _refresh_both(spark: SparkSession, user_hourly: DataFrame, article_hourly: DataFrame, user_target, article_target) -> DataFrame:
    user_target = user_target or default_target(spark, USER_TARGET, "uid")
    article_target = article_target or default_target(spark, ARTICLE_TARGET, "aid")
    return refresh_targets(spark, user_hourly, article_hourly, user_target, article_target).rows()


def user_daily_refresh(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Rebuild the daily user target alone; returns the rows written."""
    target = target or default_target(spark, USER_TARGET, "uid")
    report = refresh_targets(spark, tables.read_hourly(spark, folder, "uid"), None, target, None)
    return report.user_rows


def article_daily_refresh(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Rebuild the daily article target alone (publish rule applied)."""
    target = target or default_target(spark, ARTICLE_TARGET, "aid")
    report = refresh_targets(spark, None, tables.read_hourly(spark, folder, "aid"), None, target)
    return report.article_rows


def target_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two loaded daily tables, repeated rows included."""
    user = target_ops.row_count(tables.read_loaded(spark, folder, "uid"), tables.LOADED_USER)
    article = target_ops.row_count(tables.read_loaded(spark, folder, "aid"), tables.LOADED_ARTICLE)
    return user.unionByName(article)


def write_partitioned(spark: SparkSession, user_rows: DataFrame, article_rows: DataFrame,
                      user_target: TableTarget, article_target: TableTarget) -> DataFrame:
    """Write both rollups as day-partitioned tables, replacing only their days."""
    daily_targets.replace_days(user_target, user_rows)
    daily_targets.replace_days(article_target, article_rows)
    user = daily_targets.read(spark, user_target)
    article = daily_targets.read(spark, article_target)
    return rollup.both_grains(user, article)


def partitioned_daily_write(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Both rollups written as tables partitioned by ``day_time``, read back."""
    location = location or session.fresh_folder(spark, "partitioned-daily")
    suffix = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:12]
    user_target = TableTarget(f"daily_uid_{suffix}", f"{location}/daily_uid", "uid", "rollup")
    article_target = TableTarget(f"daily_aid_{suffix}", f"{location}/daily_aid", "aid", "rollup")
    user = rollup.user_daily_rollup(tables.read_hourly(spark, folder, "uid"))
    article = rollup.article_daily_rollup(tables.read_hourly(spark, folder, "aid"))
    return write_partitioned(spark, user, article, user_target, article_target)


# Reference SQL (DuckDB dialect) for the rows of the full refresh.

DAILY_ROWS_SQL = f"""
SELECT 'uid' AS grain, uid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({USER_DAILY_ROLLUP_SQL}) u
UNION ALL
SELECT 'aid' AS grain, aid AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       day_time FROM ({ARTICLE_DAILY_ROLLUP_SQL}) a
"""

STORED_ROWS_SQL = f"""
SELECT grain, COALESCE(id, 'null') AS id, behavior_total, behavior_publish, behavior_view, behavior_comment,
       COALESCE(day_time, 'null') AS day_time FROM ({DAILY_ROWS_SQL}) r
"""

TARGET_ROW_COUNT_SQL = """
SELECT 'loaded_day_uid' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM loaded_day_uid
UNION ALL
SELECT 'loaded_day_aid' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM loaded_day_aid
"""

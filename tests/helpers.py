"""Comparison helpers: Spark rows against DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "behavior_log",
    "userbehaviorhour_uid",
    "userbehaviorhour_aid",
    "loaded_day_uid",
    "loaded_day_aid",
)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, expected_rows) -> None:
    a, b = normalise(spark_rows), normalise(expected_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {sorted(sa - sb, key=repr)[:5]}; "
            f"only expected: {sorted(sb - sa, key=repr)[:5]}"
        )

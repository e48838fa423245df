"""Targets that are replaced whole: readers keep the old rows until a load is complete."""

import uuid

import pytest

from dayfold.plans import refresh
from dayfold.schemas import hourly_schema
from dayfold.sinks import daily_targets, switched_targets
from dayfold.sinks.switched_targets import SwitchedTarget


def hourly(spark, id_col, *rows):
    """Made-up hourly rows: (id, view, day)."""
    return spark.createDataFrame([(i, 0, 0, v, 0, d, 1) for i, v, d in rows], hourly_schema(id_col))


def stored(spark, targets):
    return [sorted((tuple(r) for r in daily_targets.read(spark, target).collect()), key=repr) for target in targets]


def test_both_targets_change_together_or_not_at_all(spark, scratch, monkeypatch):
    name = uuid.uuid4().hex[:8]
    targets = [SwitchedTarget(f"switched_{grain}_{name}", f"{scratch}/{grain}", grain) for grain in ("uid", "aid")]
    report = refresh.refresh_targets(spark, hourly(spark, "uid", (None, 2, None), ("null", 3, "d")), hourly(spark, "aid", ("a", 1, "d")), *targets)
    before = stored(spark, targets)
    assert before == [[("null", 2, 0, 2, 0, "null"), ("null", 3, 0, 3, 0, "d")], [("a", 1, 0, 1, 0, "d")]]
    assert {(r.uid, r.behavior_view, r.day_time) for r in report.user_rows.collect()} == {(None, 2, None), ("null", 3, "d")}
    open_reader = daily_targets.read(spark, targets[0])
    with pytest.raises(Exception, match="INT range"):
        refresh.refresh_targets(spark, hourly(spark, "uid", ("new", 1, "d")), hourly(spark, "aid", ("a", 2147483647, "d"), ("a", 1, "d")), *targets)
    assert stored(spark, targets) == before

    point = switched_targets._point

    def fail_once(session, target, folder):
        if target is targets[1]:
            raise RuntimeError("stopped by the test")
        point(session, target, folder)

    with monkeypatch.context() as patch:
        patch.setattr(switched_targets, "_point", fail_once)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            refresh.refresh_targets(spark, hourly(spark, "uid", ("new", 1, "d")), hourly(spark, "aid", ("new", 1, "d")), *targets)
    assert stored(spark, targets) == before
    refresh.refresh_targets(spark, hourly(spark, "uid", ("new", 1, "d")), hourly(spark, "aid"), *targets)
    assert stored(spark, targets) == [[("new", 1, 0, 1, 0, "d")], []]
    assert open_reader.count() == 2

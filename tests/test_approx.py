"""Approximate reports against exact answers, and id variants against a
brute-force pass over the same records."""

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from dayfold.plans import daily_queries as dq
from dayfold.plans import log_queries as lq

from .helpers import duckdb_rows


def test_approx_unique_viewers_within_five_percent(spark, odd_folder):
    exact = {(r.aid, r.day_time): r.viewers for r in lq.article_unique_viewers(spark, odd_folder).collect()}
    approx = {
        (r.aid, r.day_time): r.viewers_estimate for r in lq.approx_article_unique_viewers(spark, odd_folder).collect()
    }
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_daily_active_users_within_five_percent(spark, odd_folder):
    usable = lq.hourly_counts_by_user(spark, odd_folder)
    assert usable.count() > 0
    exact_sql = f"""
        SELECT day_time, COUNT(DISTINCT uid) FROM ({lq.USABLE_LOG_SQL}) u
        WHERE uid IS NOT NULL GROUP BY day_time
    """
    exact = dict(duckdb_rows(odd_folder, exact_sql))
    approx = {r.day_time: r.users_estimate for r in lq.approx_daily_active_users(spark, odd_folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_view_quantiles_meet_the_rank_bound(spark, odd_folder):
    daily = dq.article_daily_rollup(spark, odd_folder).where(F.col("day_time").isNotNull())
    views = defaultdict(list)
    for r in daily.select("day_time", "behavior_view").collect():
        views[r.day_time].append(r.behavior_view)
    for r in dq.approx_view_quantiles(spark, odd_folder).collect():
        values = sorted(views[r.day_time])
        n = len(values)
        for q, v in ((0.5, r.p50_view), (0.9, r.p90_view), (0.99, r.p99_view)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n)


def test_heavy_hitters_cover_every_article_over_one_percent(spark, odd_folder):
    sql = f"SELECT day_time, aid, SUM(view) FROM ({lq.USABLE_LOG_SQL}) u GROUP BY day_time, aid"
    per_day = defaultdict(dict)
    for day, aid, views in duckdb_rows(odd_folder, sql):
        per_day[day][aid] = views
    got = {(r.day_time, r.aid): r.views_estimate for r in lq.heavy_hitter_articles(spark, odd_folder).collect()}
    for day, articles in per_day.items():
        total = sum(articles.values())
        for aid, views in articles.items():
            if views >= 0.01 * total:
                assert abs(got[(day, aid)] - views) <= 0.001 * total
            if views < 0.009 * total:
                assert (day, aid) not in got


def test_id_variants_match_a_brute_force_pass(spark, odd_folder):
    records = duckdb_rows(odd_folder, "SELECT DISTINCT log_id, uid, aid FROM behavior_log")
    expected = {}
    for position, grain in ((1, "uid"), (2, "aid")):
        groups = defaultdict(lambda: [set(), 0])
        for row in records:
            raw = row[position]
            if raw is None:
                continue
            key = unicodedata.normalize("NFKC", raw).strip().lower()
            groups[key][0].add(raw)
            groups[key][1] += 1
        for key, (raws, count) in groups.items():
            if len(raws) >= 2:
                expected[(grain, key)] = (tuple(sorted(raws)), count)
    got = {(r.grain, r.normal_id): (tuple(r.variants), r.records) for r in lq.id_variant_report(spark, odd_folder).collect()}
    assert got == expected

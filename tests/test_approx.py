"""Sketched answers stay within their bounds of the exact ones."""

import math

from pyspark.sql import functions as F
from vidpulse.plans import metrics


def _within(est, exact):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= round(0.2 * exact) or abs(est - exact) <= 0.2 * exact


def test_window_uniques_within_bound(spark, sf001):
    approx = {(r.window, r.video_id): r.uniq_users_est for r in metrics.sliding_window_uniques_approx(spark, sf001).collect()}
    exact = {(r.window, r.video_id): r.uniq_users for r in metrics.sliding_window_uniques_exact(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_bronze_uniques_within_bound(spark, odd):
    approx = {r.video_id: r.uniq_authors_est for r in metrics.uniques_approx_bronze(spark, odd).collect()}
    exact = {r.video_id: r.uniq_authors for r in metrics.uniques_exact_bronze(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_quantile_cut_rank_bound(spark, sf001):
    cut = metrics.engagement_quantile_cut_approx(spark, sf001).first()["cut"]
    values = sorted(r[0] for r in spark.read.parquet(f"{sf001}/video_features.parquet").select("engagement_24h").collect() if r[0] is not None)
    n = len(values)
    target = math.ceil(0.9 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == cut]
    assert any(abs(r - target) <= max(1, math.floor(0.001 * n)) for r in ranks)

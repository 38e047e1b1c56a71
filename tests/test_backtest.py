"""Backtest of scoring runs against SQL, plain running sums and a small case worked by hand."""

import datetime as dt

import pytest
from vidpulse.operators import backtest

UTC = dt.timezone.utc


def test_running_sums_over_many_ranges(spark):
    rows = [(g, float(v * v % 101), v) for g in "ab" for v in range(50 if g == "a" else 3)]
    rows = list({(g, v): (g, v, n) for g, v, n in rows}.values())
    got = backtest.running_sums(spark.createDataFrame(rows, "g string, v double, n long"), "g", "v", {"upto": "n"}, ranges=7)
    want = {(g, v, n, sum(m for h, w, m in rows if h == g and w <= v)) for g, v, n in rows}
    assert {tuple(r) for r in got.collect()} == want


def test_small_runs(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour, tzinfo=UTC)
    scores = [(f"v{i}", i / 10, at(5)) for i in range(10)] + [("v1", 0.9, at(5)), ("v1", None, at(9)), (None, 1.0, at(9))]
    predictions = spark.createDataFrame(scores, "video_id string, score double, event_time timestamp")
    # v8 and v1 tie for the most discussion; what began before the run or ended too late does not count.
    windows = [("v8", at(5), at(6), 3), ("v1", at(10), at(11), 3), ("v2", at(4), at(5), 9), ("v3", at(11), at(12), 9)]
    metrics = spark.createDataFrame(
        [((start, end), v, n) for v, start, end, n in windows],
        "window struct<start: timestamp, end: timestamp>, video_id string, count long",
    )
    run, empty = backtest.backtest(predictions, metrics).orderBy("event_time").collect()
    # At 0.9 stand v9 and v1 (precision 1/2), at 0.8 comes v8 (2/3).
    assert tuple(run)[1:3] == (10, 2) and run.aucpr == pytest.approx((1 / 2 + (1 / 2 + 2 / 3) / 2) / 2)
    assert tuple(empty)[1:] == (0, 0, None)
    assert backtest.backtest(predictions.limit(0), metrics).isEmpty()

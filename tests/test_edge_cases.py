"""Small hand-built inputs with known answers, including nulls, ties and empty input."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from vidpulse.functions.time import epoch_ms_to_second
from vidpulse.operators import models, reports, skyline, windows


def test_event_time_drops_milliseconds(spark):
    df = spark.createDataFrame([(1704067200999,), (0,), (None,), (-1,)], "ts bigint")
    got = [r[0] for r in df.select(epoch_ms_to_second("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(1970, 1, 1), None, dt.datetime(1969, 12, 31, 23, 59, 59)]


def test_search_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("v1",), ("v10",), ("V1",), ("v2",), (None,), ("v%",)], "video_id string")
    assert sorted(r[0] for r in reports.search(df, "v1").collect()) == ["v1", "v10"]
    assert [r[0] for r in reports.search(df, "v%").collect()] == ["v%"]
    assert reports.search(df, "").count() == 6


def test_pareto_example_keeps_equal_points(spark):
    # (aucpr, latency, features)
    rows = [("a", 0.9, 10.0, 2), ("b", 0.8, 5.0, 2), ("c", 0.7, 20.0, 2), ("d", 0.9, 10.0, 2), ("e", 0.9, 11.0, 2)]
    df = spark.createDataFrame(rows, "name string, aucpr double, latency_ms double, feat_count int")
    got = skyline.pareto_rows(df, maximize=["aucpr"], minimize=["latency_ms", "feat_count"])
    assert sorted(r["name"] for r in got.collect()) == ["a", "b", "d"]


def test_label_index_orders_by_frequency_then_text(spark):
    for labels, zero in (([0, 0, 1], 0), ([1, 1, 0], 1), ([1, 0], 0)):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "id int, label int")
        idx = {r["label"]: r["label_idx"] for r in models.label_index(df).collect()}
        assert idx[zero] == 0.0


def test_auc_pr_trapezoids(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.9, 0.0), (0.7, 1.0), (0.2, 0.0)], "p1 double, _y double")
    assert math.isclose(models.auc_pr(df), 0.541667, abs_tol=1e-6)
    assert models.auc_pr(spark.createDataFrame([(0.5, 0.0)], "p1 double, _y double")) is None


@pytest.mark.parametrize("slide,expected", [("5 minutes", {12}), ("7 minutes", {8, 9})])
def test_windows_per_row(spark, slide, expected):
    rows = [(f"p{i}", "v", "u", 1704067200000 + i * 61_001) for i in range(40)] + [("n", "v", "u", None)]
    df = spark.createDataFrame(rows, "post_id string, video_id string, author_id string, ts bigint")
    df = df.withColumn("event_time", epoch_ms_to_second("ts"))
    exploded = df.select("post_id", F.window("event_time", "1 hour", slide).alias("w"))
    per_row = {r["n"] for r in exploded.groupBy("post_id").agg(F.count("w").alias("n")).collect() if r["post_id"] != "n"}
    assert per_row <= expected
    counts = windows.window_metrics(df, slide=slide, uniques="exact")
    assert counts.where(F.col("window").isNull()).count() == 0


def test_sliding_counts_spread_over_partitions(spark):
    rows = [(v, t) for i in range(400) for v, t in ((f"v{i % 7}", 1704067200 + i * 61), (None, -i * 299))] + [("v1", None)]
    df = spark.createDataFrame(rows, "video_id string, t bigint").withColumn("event_time", F.timestamp_seconds("t"))
    got = windows.sliding_counts(df, partition_rows=50)
    want = windows.window_metrics(df, uniques=None)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.rdd.getNumPartitions() == 17


def test_event_time_at_the_ends_of_the_range(spark):
    from vidpulse.functions.time import epoch_ms_to_second

    values = [-(2**63), 2**63 - 1, -1, -1000, 1999, None]
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    got = [r[0] for r in df.select(epoch_ms_to_second("ts").cast("long")).collect()]
    assert got == [None, None, -1, -1, 1, None]


def test_sketch_counts_empty_strings(spark):
    from vidpulse.operators.windows import distinct_sketch

    df = spark.createDataFrame([("a", ""), ("a", None), ("b", ""), ("b", "x"), ("c", None)], "v string, u string")
    got = dict(df.groupBy("v").agg(distinct_sketch("u")).collect())
    assert got == {"a": 1, "b": 2, "c": 0}


def test_scoring_stream_reads_a_table_folder(spark, sf0001, scratch):
    from vidpulse.streaming.scoring import predict_stream

    spark.read.parquet(f"{sf0001}/video_features.parquet").repartition(3).write.parquet(f"{scratch}/video_features.parquet")
    rows = lambda df: sorted(map(str, df.drop("event_time").collect()))
    assert rows(predict_stream(spark, scratch)) == rows(predict_stream(spark, sf0001))

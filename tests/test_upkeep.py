"""Upkeep of stored tables, recent gold features, sharded filters and the choice of a model."""

import pytest

from tests.oracle import assert_matches, spark_rows
from vidpulse.operators import models
from vidpulse.plans import  training, upkeep


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_backfill_matches_sql_and_adds_nothing_twice(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    silver = f"{scratch}/silver"
    spark.read.parquet(f"{folder}/window_metrics.parquet").write.parquet(silver)
    args = (spark, f"{folder}/bronze_history.parquet", silver)
    assert_matches(upkeep.backfill_windows(*args), upkeep.SILVER_BACKFILL_SQL, folder)
    assert upkeep.backfill_windows(*args).isEmpty()


def test_repair_keeps_first_whole_rows_and_all_without_id(spark, odd, scratch):
    before = spark_rows(spark.read.parquet(f"{odd}/bronze_history.parquet"))
    table = f"{scratch}/bronze"
    spark.read.parquet(f"{odd}/bronze_history.parquet").write.partitionBy("ingest_date", "source").parquet(table)
    repaired = upkeep.repair_bronze(spark, table)
    after = spark_rows(repaired)
    assert not after - before
    first = {}
    for row in before:
        first[row[0]] = min(first.get(row[0], row[6]), row[6])
    kept = {row[0]: row[6] for row in after if row[0] is not None}
    assert kept == {k: day for k, day in first.items() if k is not None}
    assert sum(n for row, n in after.items() if row[0] is not None) == len(kept)
    assert {r: n for r, n in after.items() if r[0] is None} == {r: n for r, n in before.items() if r[0] is None}
    assert spark_rows(upkeep.repair_bronze(spark, table)).keys() == after.keys()
    assert spark.read.parquet(table).count() == sum(after.values())


def test_best_model_scores_every_video(spark, sf0001, scratch):
    small = models.Candidate("rf", "rf", {"numTrees": 5, "maxDepth": 3})
    features = f"{sf0001}/video_features.parquet"
    run = training.score_with_best_model(
        spark, features, f"{scratch}/history", f"{scratch}/model", "2024-03-15", (models.LOGISTIC, small)
    )
    rows = run.collect()
    assert len(rows) == spark.read.parquet(features).count() == spark.read.parquet(f"{scratch}/history").count()
    assert all(0 <= r.score <= 1 for r in rows) and len({r.model for r in rows}) == 1


def test_best_model_with_one_positive_label(spark, scratch):
    rows = [(f"v{i}", 10 * i, i, int(i == 39)) for i in range(40)]
    videos = spark.createDataFrame(rows, "video_id string, engagement_24h long, uniq_authors_est long, label int")
    videos.write.parquet(f"{scratch}/features")
    run = training.score_with_best_model(
        spark, f"{scratch}/features", f"{scratch}/history", f"{scratch}/model", "2024-03-15 00:00:00", (models.LOGISTIC,)
    )
    scores = {r.video_id: r.score for r in run.collect()}
    assert len(scores) == 40 and max(scores, key=scores.get) == "v39"

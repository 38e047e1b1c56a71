"""Model training, comparison and selection, and the Pareto fronts.

Three classifiers predict the video label from engagement and unique
authors. Each is scored by AUC-PR, scoring latency and feature count, and
the models no other model beats on all three at once form the front.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.time import instant_lit
from vidpulse.operators import models, skyline
from vidpulse.sources.tables import history_append, read_named, read_table

log = logging.getLogger(__name__)

PARETO_SELECT_MODELS_SQL = """
WITH c AS (SELECT trial_id, name, aucpr, latency_ms, feat_count FROM model_trials
           WHERE aucpr IS NOT NULL AND NOT isnan(aucpr)
             AND latency_ms IS NOT NULL AND NOT isnan(latency_ms))
SELECT * FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b
  WHERE b.aucpr >= a.aucpr AND b.latency_ms <= a.latency_ms AND b.feat_count <= a.feat_count
    AND (b.aucpr > a.aucpr OR b.latency_ms < a.latency_ms OR b.feat_count < a.feat_count))
"""

LINEITEM_SKYLINE_SQL = """
WITH p AS (SELECT DISTINCT l_quantity, l_discount, l_extendedprice FROM lineitem
           WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_extendedprice IS NOT NULL
             AND NOT isnan(l_quantity) AND NOT isnan(l_discount) AND NOT isnan(l_extendedprice)),
m AS (SELECT l_quantity, l_discount, min(l_extendedprice) AS l_extendedprice FROM p GROUP BY 1, 2)
SELECT * FROM m a WHERE NOT EXISTS (
  SELECT 1 FROM m b
  WHERE b.l_quantity >= a.l_quantity AND b.l_discount >= a.l_discount
    AND b.l_extendedprice <= a.l_extendedprice
    AND (b.l_quantity > a.l_quantity OR b.l_discount > a.l_discount
         OR b.l_extendedprice < a.l_extendedprice))
"""

PREDICTION_AUC_PR_SQL = """
WITH latest AS (SELECT DISTINCT video_id, score, event_time FROM predictions
                WHERE event_time = (SELECT max(event_time) FROM predictions)),
j AS (SELECT l.score AS s, CAST(f.label AS DOUBLE) AS y FROM latest l
      JOIN video_features f ON l.video_id = f.video_id
      WHERE l.score IS NOT NULL AND f.label IS NOT NULL),
t AS (SELECT s, sum(y) AS pos, count(*) AS cnt FROM j GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(cnt) OVER (ORDER BY s DESC) AS n FROM t),
tot AS (SELECT count(*) AS n_rows, coalesce(sum(y), 0) AS n_pos FROM j),
pts AS (SELECT c.s, c.tp / tot.n_pos AS recall, c.tp / c.n AS precision FROM c, tot WHERE tot.n_pos > 0),
seq AS (SELECT recall, precision,
               lag(recall, 1, 0) OVER (ORDER BY s DESC) AS r0,
               lag(precision) OVER (ORDER BY s DESC) AS p0 FROM pts)
SELECT CAST((SELECT n_rows FROM tot) AS BIGINT) AS n_rows,
       CAST((SELECT n_pos FROM tot) AS BIGINT) AS n_positive,
       (SELECT sum((recall - r0) * (precision + coalesce(p0, precision)) / 2) FROM seq) AS aucpr
"""


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "video_features")


def _train_and_score(spark: SparkSession, tables: str, candidate: models.Candidate) -> DataFrame:
    rows = models.training_rows(_features(spark, tables))
    model = models.fit(candidate, rows)
    return models.scored_labels(model, rows)


def train_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression (50 iterations) for the video label; every video scored."""
    return _train_and_score(spark, tables, models.LOGISTIC)


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest (200 trees, depth 10) for the video label; every video scored."""
    return _train_and_score(spark, tables, models.RANDOM_FOREST)


def train_gbt(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted trees (80 rounds, depth 6) for the video label; every video scored."""
    return _train_and_score(spark, tables, models.GBT)


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """AUC-PR, scoring latency and feature count of each candidate classifier."""
    return models.compare_models(_features(spark, tables))


def select_models(results: DataFrame) -> DataFrame:
    """Mark the results no other result beats on AUC-PR, latency and feature count."""
    return skyline.on_front(results, maximize=["aucpr"], minimize=["latency_ms", "feat_count"])


def model_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Train the candidates, measure them and mark the Pareto-optimal ones."""
    return select_models(model_comparison(spark, tables))


def score_with_best_model(
    spark: SparkSession,
    features_path: str,
    history_path: str,
    model_path: str,
    as_of: str | dt.datetime,
    candidates: tuple[models.Candidate, ...] = models.CANDIDATES,
) -> DataFrame:
    """Score every video with the classifier that does best on videos it has not seen.

    Half of the videos, picked by a hash of their id, train the candidates and
    the other half compares them by AUC-PR. The best is trained again on all
    videos and saved to the new folder ``model_path``; the saved copy scores.
    Appends ``video_id, score, event_time`` to the history and returns these
    with the ``model``'s name. A single label class is rejected. Where a class is
    so rare that one half has none of it, all videos train and compare.
    """
    videos = models.training_rows(read_table(spark, features_path))
    unseen = F.pmod(F.xxhash64("video_id"), F.lit(2)) == 1
    halves = videos.groupBy("_y").agg(F.count_if(unseen).alias("unseen"), F.count_if(~unseen).alias("seen")).collect()
    seen, compared = videos, videos
    if all(c["unseen"] and c["seen"] for c in halves):
        seen, compared = videos.where(~unseen), videos.where(unseen)
    results = models.compare_models(seen, candidates, evaluation=compared).collect()
    for r in results:
        log.info("%s: AUC-PR %.4f on unseen videos", r["name"], r["aucpr"])
    best = max(results, key=lambda r: r["aucpr"])["name"]
    candidate = next(c for c in candidates if c.name == best)
    models.fit(candidate, videos).save(model_path)
    scored = models.score(PipelineModel.load(model_path), videos).select(
        "video_id", F.col("p1").alias("score"), F.lit(best).alias("model"), instant_lit(as_of).alias("event_time")
    )
    history_append(scored.drop("model"), history_path)
    return scored


def pareto_select_models(spark: SparkSession, tables: str) -> DataFrame:
    """Whole trial rows that no other trial beats on quality, latency and feature count."""
    trials = read_named(spark, tables, "model_trials").select(
        "trial_id", "name", "aucpr", "latency_ms", "feat_count"
    )
    return skyline.pareto_rows(trials, maximize=["aucpr"], minimize=["latency_ms", "feat_count"])


def lineitem_skyline(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines with the most quantity and discount for the least extended price."""
    return skyline.skyline(
        read_named(spark, tables, "lineitem"),
        maximize=["l_quantity", "l_discount"],
        minimize=["l_extendedprice"],
    )


def prediction_auc_pr(spark: SparkSession, tables: str) -> DataFrame:
    """How well the newest scoring run ranks the labelled videos, as AUC-PR."""
    preds = read_named(spark, tables, "predictions")
    newest = preds.agg(F.max("event_time")).first()[0]
    latest = preds.where(F.col("event_time") == F.lit(newest)).distinct()
    vf = _features(spark, tables).select("video_id", "label")
    pairs = (
        latest.join(vf, "video_id")
        .where(F.col("score").isNotNull() & F.col("label").isNotNull())
        .select(F.col("score").alias("p1"), F.col("label").cast("double").alias("_y"))
        .persist()
    )
    counts = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos")).first()
    area = models.auc_pr(pairs)
    pairs.unpersist()
    return spark.createDataFrame(
        [(int(counts["n"]), int(counts["pos"] or 0), area)], "n_rows bigint, n_positive bigint, aucpr double"
    )

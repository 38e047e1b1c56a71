"""Training, scoring and evaluation of the per-video classifiers (Spark MLlib)."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs of every candidate model.
FEATURE_COLS = ("engagement_24h", "uniq_authors_est")
# Seed of the tree ensembles, so repeated fits agree.
MODEL_SEED = 7


def label_index(df: DataFrame, label: str = "label", out: str = "label_idx") -> DataFrame:
    """Number label values by descending frequency, ties in ascending text order."""
    text = f"_{label}_text"
    indexed = (
        StringIndexer(inputCol=text, outputCol=out, stringOrderType="frequencyDesc")
        .fit(df.withColumn(text, F.col(label).cast("string")))
        .transform(df.withColumn(text, F.col(label).cast("string")))
    )
    return indexed.drop(text)


def assemble_features(df: DataFrame, cols=FEATURE_COLS, out: str = "features") -> DataFrame:
    """Pack numeric columns into one feature vector (nulls must be filled first)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(
        df.withColumns({c: F.col(c).cast("double") for c in cols})
    )


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """The feature vector as ``array<double>``, for plain outputs."""
    return df.withColumn(col, vector_to_array(F.col(col)))


@dataclass(frozen=True)
class Candidate:
    """A model family and its settings."""

    name: str
    estimator_kind: str
    params: dict = field(default_factory=dict)

    def estimator(self, features: str = "features", label: str = "_y"):
        if self.estimator_kind == "lr":
            return LogisticRegression(featuresCol=features, labelCol=label, **self.params)
        if self.estimator_kind == "rf":
            return RandomForestClassifier(featuresCol=features, labelCol=label, seed=MODEL_SEED, **self.params)
        if self.estimator_kind == "gbt":
            return GBTClassifier(featuresCol=features, labelCol=label, seed=MODEL_SEED, **self.params)
        raise ValueError(f"unknown model kind {self.estimator_kind!r}")


# The three candidates compared for the video label.
LOGISTIC = Candidate("lr", "lr", {"maxIter": 50})
RANDOM_FOREST = Candidate("rf", "rf", {"numTrees": 200, "maxDepth": 10})
GBT = Candidate("gbt", "gbt", {"maxIter": 80, "maxDepth": 6})
CANDIDATES = (LOGISTIC, RANDOM_FOREST, GBT)


def training_rows(df: DataFrame, label: str = "label", cols=FEATURE_COLS) -> DataFrame:
    """Rows ready to fit: numeric nulls as 0 and a double target ``_y``.

    Rejects input whose label has fewer than two classes.
    """
    filled = df.fillna(0, subset=[*cols, label])
    classes = filled.select(label).distinct().count()
    if classes < 2:
        raise ValueError(f"training needs two label classes, found {classes}")
    return filled.withColumn("_y", F.col(label).cast("double"))


def fit(candidate: Candidate, train: DataFrame, cols=FEATURE_COLS) -> PipelineModel:
    """Fit assembler plus classifier on prepared training rows."""
    stages = [
        VectorAssembler(inputCols=list(cols), outputCol="features"),
        candidate.estimator(),
    ]
    return Pipeline(stages=stages).fit(train.withColumns({c: F.col(c).cast("double") for c in cols}))


def score(model: PipelineModel, rows: DataFrame, cols=FEATURE_COLS) -> DataFrame:
    """Apply a fitted pipeline; adds ``p1``, the probability of class 1."""
    out = model.transform(rows.withColumns({c: F.col(c).cast("double") for c in cols}))
    return out.withColumn("p1", vector_to_array(F.col("probability"))[1])


def scored_labels(model: PipelineModel, rows: DataFrame, key: str = "video_id") -> DataFrame:
    """``key, probability, prediction`` with prediction 1 when probability > 0.5."""
    s = score(model, rows)
    return s.select(
        key,
        F.col("p1").alias("probability"),
        (F.col("p1") > F.lit(0.5)).cast("int").alias("prediction"),
    )


def auc_pr(scored: DataFrame, score_col: str = "p1", label: str = "_y") -> float | None:
    """Area under the precision-recall curve, by trapezoids from (0, first precision).

    Every distinct score is a threshold (no binning). None when no row is positive.
    """
    rows = scored.select(F.col(score_col).cast("double").alias("_s"), F.col(label).cast("double").alias("_l"))
    rows = rows.where(F.col("_s").isNotNull() & F.col("_l").isNotNull())
    if rows.where(F.col("_l") == 1.0).isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_s", labelCol="_l", metricName="areaUnderPR", numBins=0
    )
    return float(evaluator.evaluate(rows))


def scoring_latency_ms(model: PipelineModel, rows: DataFrame) -> float:
    """Wall time, in ms, to score every row, forced through a no-op write."""
    start = time.perf_counter()
    score(model, rows).write.format("noop").mode("overwrite").save()
    return max((time.perf_counter() - start) * 1000.0, 1e-3)


def compare_models(
    df: DataFrame, candidates=CANDIDATES, label: str = "label", cols=FEATURE_COLS,
    evaluation: DataFrame | None = None,
) -> DataFrame:
    """Fit, apply and evaluate each candidate; one row per candidate.

    Columns ``name, aucpr, latency_ms, feat_count``. Models are evaluated on
    their training rows unless ``evaluation`` rows are given.
    """
    train = training_rows(df, label, cols).persist()
    test = training_rows(evaluation, label, cols).persist() if evaluation is not None else train
    results = []
    try:
        for cand in candidates:
            model = fit(cand, train, cols)
            latency = scoring_latency_ms(model, test)
            quality = auc_pr(score(model, test))
            results.append((cand.name, quality, latency, len(cols)))
    finally:
        train.unpersist()
        if evaluation is not None:
            test.unpersist()
    return df.sparkSession.createDataFrame(
        results, "name string, aucpr double, latency_ms double, feat_count int"
    )

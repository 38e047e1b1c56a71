"""Continuous scoring: each batch of new feature rows is scored and appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions.scoring import engagement_score
from vidpulse.session import run_dir
from vidpulse.sources.schema import FEATURE_SCHEMA


def scoring_stream(features: DataFrame) -> DataFrame:
    """Score streamed feature rows; every row of a micro-batch shares its batch time."""
    return features.select(
        "video_id",
        engagement_score("engagement_24h", "uniq_authors_est").alias("score"),
        F.current_timestamp().alias("event_time"),
    )


def start_scoring_stream(
    spark: SparkSession,
    features_path: str,
    history_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Watch the folder ``features_path`` for new Parquet files and append their scores.

    ``file_glob`` limits the watch to matching file names.
    """
    reader = spark.readStream.schema(FEATURE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    src = reader.parquet(features_path)
    writer = (
        scoring_stream(src)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", history_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def predict_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Score the video features as a stream and return the appended scoring runs."""
    out = run_dir(spark, "predict_stream")
    # A pattern, unlike a plain path, may match a single file as well as a folder of parts.
    query = start_scoring_stream(
        spark, f"{tables}/{{video_features}}.parquet", f"{out}/history", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/history")

"""The dashboard's reports over stored windows, features and predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.time import instant_lit, lookback_start, parse_instant

# Rows the dashboard tables show.
TABLE_LIMIT = 200


def search(df: DataFrame, query: str, col: str = "video_id") -> DataFrame:
    """Rows whose ``col`` contains ``query`` as a literal, case-sensitive substring.

    No trimming and no pattern characters; an empty query keeps every row and
    a null value never matches.
    """
    if query == "":
        return df
    return df.where(F.col(col).contains(F.lit(query)))


def recent_windows(silver: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Windows whose end is at or after midnight of ``as_of``'s date minus ``days``."""
    return silver.where(F.col("window.end") >= instant_lit(lookback_start(as_of, days)))


def distinct_videos(windows: DataFrame, key: str = "video_id") -> DataFrame:
    """Distinct videos of a set of windows; null counts as a value."""
    return windows.select(key).distinct()


def top_by(
    df: DataFrame, n: int = TABLE_LIMIT, by: str = "engagement_24h", key: str = "video_id"
) -> DataFrame:
    """The first ``n`` rows by ``by`` descending, ties broken by ``key`` (nulls last)."""
    return df.orderBy(F.col(by).desc(), F.col(key).asc_nulls_last()).limit(n)


def latest_rows(
    predictions: DataFrame, n: int = TABLE_LIMIT, time_col: str = "event_time"
) -> DataFrame:
    """The ``n`` newest rows overall, ties broken by video id, then score (nulls last)."""
    return predictions.orderBy(
        F.col(time_col).desc(), F.col("video_id").asc_nulls_last(), F.col("score").desc_nulls_last()
    ).limit(n)


def latest_score_per_video(predictions: DataFrame, key: str = "video_id") -> DataFrame:
    """Each video's score from its newest run.

    Takes the largest ``(event_time, score)`` pair per video: the newest run
    wins, and within it the largest non-null score, null only when all of
    that run's scores are null. A partial aggregate, so hot videos are cheap.
    """
    return (
        predictions.groupBy(key)
        .agg(F.max(F.struct("event_time", "score")).alias("_latest"))
        .select(key, F.col("_latest.score").alias("score"), F.col("_latest.event_time").alias("event_time"))
    )


def growth_topk(
    posts: DataFrame,
    as_of: str | dt.datetime,
    n: int = 20,
    key: str = "video_id",
    time_col: str = "event_time",
) -> DataFrame:
    """Videos ranked by growth in distinct posts from the previous day to the last day.

    ``cur`` counts posts in ``[as_of - 24h, as_of)``, ``prev`` in the 24 hours
    before; videos with no previous posts are left out; ties go to the lower id.
    """
    end = parse_instant(as_of)
    mid = end - dt.timedelta(hours=24)
    start = end - dt.timedelta(hours=48)
    t = F.col(time_col)
    in_cur = (t >= instant_lit(mid)) & (t < instant_lit(end))
    in_prev = (t >= instant_lit(start)) & (t < instant_lit(mid))
    return (
        posts.where(F.col(key).isNotNull() & F.col("post_id").isNotNull())
        .where((t >= instant_lit(start)) & (t < instant_lit(end)))
        .groupBy(key)
        .agg(
            F.count_distinct(F.when(in_prev, F.col("post_id"))).alias("prev"),
            F.count_distinct(F.when(in_cur, F.col("post_id"))).alias("cur"),
        )
        .where(F.col("prev") > 0)
        .withColumn("growth", ((F.col("cur") - F.col("prev")) / F.col("prev")).cast("double"))
        .orderBy(F.col("growth").desc(), F.col(key).asc())
        .limit(n)
        .select(key, F.col("prev").cast("bigint"), F.col("cur").cast("bigint"), "growth")
    )

"""Metrics over landed posts, stored windows, bronze and video features.

Window counts and uniques over the landed posts as a batch, per-video sums,
peaks and distinct authors, quantile cuts and labels, scores and the
training inputs. Each function takes a session and the folder of stored
tables; the SQL constants state the exact ones in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.scoring import engagement_score as score_expr
from vidpulse.operators import distribution, events, features, models, windows
from vidpulse.plans.common import AS_OF
from vidpulse.sources.tables import read_named

ENGAGEMENT_SUM_SQL = """
SELECT video_id, CAST(sum("count") AS BIGINT) AS engagement_24h FROM window_metrics GROUP BY video_id
"""

UNIQUES_PEAK_WINDOW_SQL = """
SELECT video_id, CAST(max(uniq_users_est) AS BIGINT) AS uniq_authors_est
FROM window_metrics GROUP BY video_id
"""

UNIQUES_EXACT_BRONZE_SQL = """
SELECT video_id, CAST(count(DISTINCT author_id) AS BIGINT) AS uniq_authors
FROM bronze_history GROUP BY video_id
"""

ENGAGEMENT_QUANTILE_CUT_EXACT_SQL = """
WITH v AS (SELECT engagement_24h AS e FROM video_features WHERE engagement_24h IS NOT NULL),
r AS (SELECT e, row_number() OVER (ORDER BY e) AS rn, count(*) OVER () AS n FROM v)
SELECT CAST(0.9 AS DOUBLE) AS quantile,
       (SELECT CAST(min(e) AS DOUBLE) FROM r WHERE rn >= ceil(0.9 * n)) AS cut
"""

LABEL_TOP_PCT_SQL = """
WITH v AS (SELECT engagement_24h AS e FROM video_features WHERE engagement_24h IS NOT NULL),
r AS (SELECT e, row_number() OVER (ORDER BY e) AS rn, count(*) OVER () AS n FROM v),
c AS (SELECT min(e) AS cut FROM r WHERE rn >= ceil(0.9 * n))
SELECT f.video_id, f.engagement_24h,
       CAST(CASE WHEN f.engagement_24h IS NULL OR c.cut IS NULL THEN NULL
                 WHEN f.engagement_24h >= c.cut THEN 1 ELSE 0 END AS INTEGER) AS label_top
FROM video_features f, c
"""

ENGAGEMENT_LOOKBACK_24H_SQL = """
SELECT video_id, CAST(sum("count") AS BIGINT) AS engagement FROM window_metrics
WHERE "window"."end" > TIMESTAMPTZ '2024-03-14 00:00:00+00'
  AND "window"."end" <= TIMESTAMPTZ '2024-03-15 00:00:00+00'
GROUP BY video_id
"""

ENGAGEMENT_SCORE_SQL = """
SELECT video_id, CASE WHEN raw + 1 = 0 THEN NULL ELSE raw / (raw + 1) END AS score
FROM (SELECT video_id,
             CAST(engagement_24h AS DOUBLE) + 0.1 * CAST(uniq_authors_est AS DOUBLE) AS raw
      FROM video_features)
"""

CLEAN_POSTS_SQL = """
SELECT post_id, video_id, author_id, text, lang, ts, file_name FROM posts
WHERE post_id IS NOT NULL AND lang = 'en'
"""

POST_EVENT_TIME_SQL = """
SELECT post_id, ts, to_timestamp(CAST(floor(CAST(ts AS DOUBLE) / 1000) AS DOUBLE)) AS event_time
FROM posts
"""

SLIDING_WINDOW_COUNTS_SQL = """
SELECT {'start': to_timestamp(CAST(ws AS DOUBLE)), 'end': to_timestamp(CAST(ws + 3600 AS DOUBLE))} AS "window",
       video_id, count(*) AS count
FROM (SELECT video_id, (CAST(floor(CAST(ts AS DOUBLE) / 300000) AS BIGINT) - i) * 300 AS ws
      FROM posts, range(12) t(i) WHERE ts IS NOT NULL)
GROUP BY ws, video_id
"""

SLIDING_WINDOW_UNIQUES_EXACT_SQL = """
SELECT {'start': to_timestamp(CAST(ws AS DOUBLE)), 'end': to_timestamp(CAST(ws + 3600 AS DOUBLE))} AS "window",
       video_id, CAST(count(DISTINCT author_id) AS BIGINT) AS uniq_users
FROM (SELECT video_id, author_id, (CAST(floor(CAST(ts AS DOUBLE) / 300000) AS BIGINT) - i) * 300 AS ws
      FROM posts, range(12) t(i) WHERE ts IS NOT NULL)
GROUP BY ws, video_id
"""

TUMBLING_WINDOW_COUNTS_SQL = """
SELECT {'start': to_timestamp(CAST(ws AS DOUBLE)), 'end': to_timestamp(CAST(ws + 3600 AS DOUBLE))} AS "window",
       video_id, count(*) AS count
FROM (SELECT video_id, CAST(floor(CAST(ts AS DOUBLE) / 3600000) AS BIGINT) * 3600 AS ws
      FROM posts WHERE ts IS NOT NULL)
GROUP BY ws, video_id
"""

FILL_NULLS_SQL = """
SELECT video_id, coalesce(engagement_24h, 0) AS engagement_24h,
       coalesce(uniq_authors_est, 0) AS uniq_authors_est, CAST(coalesce(label, 0) AS INTEGER) AS label
FROM video_features
"""

LABEL_INDEX_SQL = """
WITH l AS (SELECT video_id, CAST(coalesce(label, 0) AS INTEGER) AS label FROM video_features),
f AS (SELECT CAST(label AS VARCHAR) AS t, count(*) AS c FROM l GROUP BY 1),
i AS (SELECT t, CAST(row_number() OVER (ORDER BY c DESC, t ASC) - 1 AS DOUBLE) AS idx FROM f)
SELECT l.video_id, l.label, i.idx AS label_idx FROM l JOIN i ON CAST(l.label AS VARCHAR) = i.t
"""

ASSEMBLE_FEATURES_SQL = """
SELECT video_id,
       [CAST(coalesce(engagement_24h, 0) AS DOUBLE), CAST(coalesce(uniq_authors_est, 0) AS DOUBLE)] AS features,
       CAST(coalesce(label, 0) AS INTEGER) AS label
FROM video_features
"""


def engagement_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of stored window counts per video, the gold engagement figure."""
    return features.engagement_sum(read_named(spark, tables, "window_metrics"))


def uniques_peak_window(spark: SparkSession, tables: str) -> DataFrame:
    """Each video's largest per-window unique-author estimate."""
    return features.uniques_peak_window(read_named(spark, tables, "window_metrics"))


def uniques_approx_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct authors per video over all of bronze (HLL sketch)."""
    return features.uniques_from_bronze(read_named(spark, tables, "bronze_history"))


def uniques_exact_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct authors per video over all of bronze."""
    return features.uniques_from_bronze(
        read_named(spark, tables, "bronze_history"), exact=True, out="uniq_authors"
    )


def engagement_quantile_cut_exact(spark: SparkSession, tables: str, q: float = 0.9) -> DataFrame:
    """The engagement value at quantile ``q``, with no interpolation."""
    return distribution.exact_quantile_cut(read_named(spark, tables, "video_features"), "engagement_24h", q)


def engagement_quantile_cut_approx(
    spark: SparkSession, tables: str, q: float = 0.9, rel_error: float = 0.001
) -> DataFrame:
    """The engagement quantile ``q`` from a sketch of rank error ``rel_error``."""
    return distribution.approx_quantile_cut(
        read_named(spark, tables, "video_features"), "engagement_24h", q, rel_error
    )


def label_top_pct(spark: SparkSession, tables: str, q: float = 0.9) -> DataFrame:
    """Label 1 for videos whose engagement reaches the exact ``q`` quantile cut."""
    vf = read_named(spark, tables, "video_features").select("video_id", "engagement_24h")
    labelled, _ = distribution.label_top_pct(vf, "engagement_24h", q, out="label_top", exact=True)
    return labelled


def engagement_lookback_24h(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Window counts per video over the windows that ended in the last 24 hours."""
    return features.engagement_lookback(read_named(spark, tables, "window_metrics"), as_of, 24)


def engagement_score(spark: SparkSession, tables: str) -> DataFrame:
    """The fixed-formula score of each video."""
    vf = read_named(spark, tables, "video_features")
    return vf.select("video_id", score_expr("engagement_24h", "uniq_authors_est").alias("score"))


def clean_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Landed posts with an id and an exact English tag, as the stream cleans them."""
    return events.clean_posts(read_named(spark, tables, "posts"))


def post_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each post's event time, its epoch milliseconds floored to whole seconds."""
    return events.with_event_time(read_named(spark, tables, "posts")).select("post_id", "ts", "event_time")


def _posts_with_time(spark: SparkSession, tables: str) -> DataFrame:
    return events.with_event_time(read_named(spark, tables, "posts"))


def sliding_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per video in 1-hour windows every 5 minutes, over all landed rows."""
    return windows.sliding_counts(_posts_with_time(spark, tables))


def sliding_window_uniques_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct authors per video in 1-hour windows every 5 minutes."""
    return windows.window_metrics(_posts_with_time(spark, tables), uniques="exact").drop("count")


def sliding_window_uniques_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct authors per video in 1-hour windows every 5 minutes."""
    return windows.window_metrics(_posts_with_time(spark, tables), uniques="approx").drop("count")


def tumbling_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per video in non-overlapping hourly windows."""
    return windows.window_metrics(_posts_with_time(spark, tables), slide=None, uniques=None)


def fill_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Video features with null numbers replaced by zero."""
    return events.fill_nulls(read_named(spark, tables, "video_features"))


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Label values numbered by descending frequency, as training indexes the target."""
    vf = read_named(spark, tables, "video_features").select(
        "video_id", F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label")
    )
    return models.label_index(vf).select("video_id", "label", "label_idx")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each video's engagement and unique authors packed into a feature vector."""
    vf = events.fill_nulls(read_named(spark, tables, "video_features"))
    packed = models.assemble_features(vf)
    return models.features_as_array(packed).select("video_id", "features", F.col("label").cast("int"))

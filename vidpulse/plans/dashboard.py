"""The dashboard's data work: searches, recent windows, presence, charts and tables.

Each function takes a session and the folder holding the stored tables and
returns the report as a DataFrame. The SQL constants state the same reports
in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import distribution, events, membership, reports
from vidpulse.plans.common import AS_OF, PRESENCE_QUERIES, SEARCH_QUERY
from vidpulse.sources.tables import read_named

SEARCH_VIDEOS_SQL = """
SELECT video_id, engagement_24h, uniq_authors_est, label
FROM video_features WHERE strpos(video_id, 'v7') > 0
"""

SEARCH_PREDICTIONS_SQL = """
SELECT video_id, score, event_time FROM predictions WHERE strpos(video_id, 'v7') > 0
"""

RECENT_WINDOWS_SQL = """
SELECT "window", video_id, "count", uniq_users_est FROM window_metrics
WHERE "window"."end" >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""

RECENT_DISTINCT_VIDEOS_SQL = """
SELECT DISTINCT video_id FROM window_metrics
WHERE "window"."end" >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""

PRESENCE_LOOKUP_SQL = """
WITH q(query) AS (VALUES ('v7'), ('V7'), ('v70'), ('v7 '), ('v999999999')),
rec AS (SELECT DISTINCT video_id FROM window_metrics
        WHERE "window"."end" >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND video_id IS NOT NULL),
feat AS (SELECT DISTINCT video_id FROM video_features WHERE video_id IS NOT NULL),
pick AS (SELECT CASE WHEN (SELECT count(*) FROM rec) > 0 THEN 'recent'
                     WHEN (SELECT count(*) FROM feat) > 0 THEN 'features' END AS source),
members AS (SELECT video_id FROM rec WHERE (SELECT source FROM pick) = 'recent'
            UNION ALL
            SELECT video_id FROM feat WHERE (SELECT source FROM pick) = 'features')
SELECT q.query,
       CASE WHEN (SELECT source FROM pick) IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM members m WHERE m.video_id = q.query) END AS "exists",
       (SELECT source FROM pick) AS source
FROM q
"""

EXACT_EXISTS_SQL = """
SELECT p.video_id,
       EXISTS (SELECT 1 FROM video_features f WHERE f.video_id = p.video_id) AS "exists"
FROM (SELECT DISTINCT video_id FROM posts WHERE video_id IS NOT NULL) p
"""

HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT CAST(engagement_24h AS DOUBLE) AS v FROM video_features
           WHERE engagement_24h IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
w AS (SELECT lo, hi, n, (hi - lo) / 20 AS width FROM s WHERE n > 0 AND hi > lo),
b AS (SELECT v.v, w.lo, w.hi, w.width,
             CAST(floor((v.v - w.lo) / w.width) AS INTEGER) AS b0 FROM v, w),
a AS (SELECT greatest(0, least(19,
        CASE WHEN v >= hi THEN 19
             WHEN v < lo + b0 * width THEN b0 - 1
             WHEN v >= lo + (b0 + 1) * width THEN b0 + 1
             ELSE b0 END)) AS bin FROM b),
c AS (SELECT bin, count(*) AS n FROM a GROUP BY bin),
edges AS (SELECT CAST(g.i AS INTEGER) AS bin, w.lo + g.i * w.width AS lower,
                 CASE WHEN g.i = 19 THEN w.hi ELSE w.lo + (g.i + 1) * w.width END AS upper
          FROM w, range(20) g(i))
SELECT e.bin, e.lower, e.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM edges e LEFT JOIN c ON e.bin = c.bin
UNION ALL
SELECT 0, lo, lo, CAST(n AS BIGINT) FROM s WHERE n > 0 AND hi = lo
"""

HISTOGRAM_FIXED_SQL = """
SELECT CAST(CASE WHEN engagement_24h IS NULL THEN NULL
                 WHEN engagement_24h < 0 THEN 0
                 WHEN engagement_24h >= 10000 THEN 31
                 ELSE floor(CAST(engagement_24h AS DOUBLE) * 30 / 10000) + 1 END AS BIGINT) AS bucket,
       count(*) AS count
FROM video_features GROUP BY 1
"""

TOP_ENGAGEMENT_SQL = """
SELECT video_id, engagement_24h, uniq_authors_est, label FROM video_features
ORDER BY engagement_24h DESC, video_id ASC NULLS LAST LIMIT 200
"""

LATEST_PREDICTIONS_SQL = """
SELECT video_id, score, event_time FROM predictions
ORDER BY event_time DESC, video_id ASC NULLS LAST, score DESC NULLS LAST LIMIT 200
"""

ENGAGEMENT_CDF_SQL = """
WITH c AS (SELECT engagement_24h AS value, count(*) AS n FROM video_features
           WHERE engagement_24h IS NOT NULL GROUP BY 1)
SELECT value, CAST(sum(n) OVER (ORDER BY value) AS BIGINT) AS n_le,
       CAST(sum(n) OVER (ORDER BY value) AS DOUBLE) / (SELECT sum(n) FROM c) AS cdf
FROM c
"""

LATEST_SCORE_PER_VIDEO_SQL = """
WITH m AS (SELECT video_id, max(event_time) AS et FROM predictions GROUP BY video_id)
SELECT m.video_id,
       (SELECT max(p.score) FROM predictions p
        WHERE p.video_id IS NOT DISTINCT FROM m.video_id AND p.event_time = m.et) AS score,
       m.et AS event_time
FROM m
"""

VIDEO_GROWTH_TOPK_SQL = """
WITH p AS (SELECT video_id, post_id, ts FROM posts
           WHERE video_id IS NOT NULL AND post_id IS NOT NULL
             AND ts >= 1710288000000 AND ts < 1710460800000),
g AS (SELECT video_id,
             count(DISTINCT post_id) FILTER (WHERE ts < 1710374400000) AS prev,
             count(DISTINCT post_id) FILTER (WHERE ts >= 1710374400000) AS cur
      FROM p GROUP BY video_id)
SELECT video_id, CAST(prev AS BIGINT) AS prev, CAST(cur AS BIGINT) AS cur,
       CAST(cur - prev AS DOUBLE) / prev AS growth
FROM g WHERE prev > 0 ORDER BY growth DESC, video_id ASC LIMIT 20
"""


def search_videos(spark: SparkSession, tables: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Video features whose id contains the search text literally."""
    return reports.search(read_named(spark, tables, "video_features"), query)


def search_predictions(spark: SparkSession, tables: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Prediction history rows whose video id contains the search text literally."""
    return reports.search(read_named(spark, tables, "predictions"), query)


def recent_windows(spark: SparkSession, tables: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Stored windows that ended within the last ``days`` days, counted from midnight."""
    return reports.recent_windows(read_named(spark, tables, "window_metrics"), as_of, days)


def recent_distinct_videos(spark: SparkSession, tables: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Distinct videos with a stored window that ended within the last ``days`` days."""
    return reports.distinct_videos(recent_windows(spark, tables, as_of, days))


def presence_lookup(
    spark: SparkSession, tables: str, as_of: str = AS_OF, queries=PRESENCE_QUERIES
) -> DataFrame:
    """Whether each searched id is a recent video, or a feature video when none is recent."""
    recent = recent_distinct_videos(spark, tables, as_of)
    features = read_named(spark, tables, "video_features")
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    return membership.presence_lookup(recent, features, q)


def exact_exists(spark: SparkSession, tables: str) -> DataFrame:
    """For every video the landed posts mention, whether it has a feature row."""
    return membership.exact_exists(
        read_named(spark, tables, "posts"), read_named(spark, tables, "video_features")
    )


def histogram_auto(spark: SparkSession, tables: str, bins: int = 20) -> DataFrame:
    """Video engagement in equal-width bins over its range."""
    return distribution.histogram_auto(read_named(spark, tables, "video_features"), "engagement_24h", bins)


def histogram_fixed(spark: SparkSession, tables: str) -> DataFrame:
    """Video engagement in the dashboard chart's 30 buckets over [0, 10000)."""
    return distribution.histogram_fixed(read_named(spark, tables, "video_features"), "engagement_24h")


def top_engagement(spark: SparkSession, tables: str, n: int = reports.TABLE_LIMIT) -> DataFrame:
    """The videos with the highest engagement, as the feature table shows them."""
    return reports.top_by(read_named(spark, tables, "video_features"), n)


def latest_predictions(spark: SparkSession, tables: str, n: int = reports.TABLE_LIMIT) -> DataFrame:
    """The newest prediction rows overall, as the prediction table shows them."""
    return reports.latest_rows(read_named(spark, tables, "predictions"), n)


def engagement_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """Empirical CDF of video engagement, the data of the CDF view."""
    return distribution.empirical_cdf(read_named(spark, tables, "video_features"), "engagement_24h")


def latest_score_per_video(spark: SparkSession, tables: str) -> DataFrame:
    """Each video's score from its newest scoring run."""
    return reports.latest_score_per_video(read_named(spark, tables, "predictions"))


def video_growth_topk(spark: SparkSession, tables: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """The videos whose post count grew most from the previous day to the last day."""
    posts = events.with_event_time(read_named(spark, tables, "posts"))
    return reports.growth_topk(posts, as_of, n)

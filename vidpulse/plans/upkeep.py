"""Upkeep of the stored tables: repeated posts in bronze, windows from before the stream."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import events, windows
from vidpulse.session import shared_dir
from vidpulse.sources.schema import BRONZE_SCHEMA
from vidpulse.sources.tables import history_append, read_table, replace_table

log = logging.getLogger(__name__)

SILVER_BACKFILL_SQL = """
WITH p AS (SELECT post_id, video_id, author_id, CAST(floor(CAST(ts AS DOUBLE) / 1000) AS BIGINT) AS es
           FROM bronze_history WHERE post_id IS NOT NULL AND lang = 'en'),
k AS (SELECT * FROM p QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY es NULLS LAST, video_id NULLS LAST, author_id NULLS LAST) = 1),
w AS (SELECT video_id, author_id, (CAST(floor(CAST(es AS DOUBLE) / 300) AS BIGINT) - i) * 300 AS ws
      FROM k, range(12) t(i) WHERE es IS NOT NULL)
SELECT {'start': to_timestamp(CAST(ws AS DOUBLE)), 'end': to_timestamp(CAST(ws + 3600 AS DOUBLE))} AS "window",
       video_id, count(*) AS count, count(DISTINCT author_id) AS uniq_users_est
FROM w WHERE ws < (SELECT min(epoch("window"."start")) FROM window_metrics) GROUP BY ws, video_id
"""


def without_repeats(bronze: DataFrame) -> DataFrame:
    """Bronze with one row per post id, from the day it was first stored; rows without an id all stay."""
    return events.first_per_key(bronze, "post_id", "ingest_date").unionByName(
        bronze.where(F.col("post_id").isNull())
    )


def repair_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Replace the bronze table by its rows without the posts that repeated ingest runs appended again.

    The old table is kept beside it, and the number of removed rows is logged.
    Returns the repaired table.
    """
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    before = bronze.count()
    old = replace_table(without_repeats(bronze), bronze_path, ("ingest_date", "source"))
    repaired = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    log.info("bronze repair removed %d rows; the table before it is in %s", before - repaired.count(), old)
    return repaired


def backfill_windows(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Append to the window metrics those windows that start before the earliest stored one.

    They are computed from bronze: English posts, each id once, at its earliest
    event time. All windows are filled when none is stored. Returns the new rows;
    a second run adds none.
    """
    begin = read_table(spark, silver_path).agg(F.unix_micros(F.min("window.start"))).first()[0]
    posts = events.with_event_time(events.clean_posts(read_table(spark, bronze_path)))
    first = events.first_per_key(posts, "post_id", "event_time", "video_id", "author_id")
    filled = windows.window_metrics(first)
    if begin is not None:
        filled = filled.where(F.col("window.start") < F.timestamp_micros(F.lit(begin)))
    shared_dir(spark)
    filled = filled.checkpoint()
    history_append(filled, silver_path)
    return filled

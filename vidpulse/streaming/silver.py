"""The silver stream: landed posts into closed-window metrics per video.

Posts are cleaned (a post id and an exact English tag), given an event time
floored to seconds, and held to a watermark of the latest event time minus
10 minutes: rows at or before the watermark are late and dropped. The first
arrival of each post id wins. Counts and unique-author estimates per video
over 1-hour windows sliding every 5 minutes are appended once each window
has closed, with a checkpoint so the query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vidpulse.operators import events, windows
from vidpulse.sources.ndjson import read_landing_stream
from vidpulse.streaming import checkpoints
from vidpulse.streaming.dedup import FIRST_ON_TIME_CONF, first_on_time

# How far behind the latest event time a row may arrive and still count.
WATERMARK_DELAY = "10 minutes"


def on_time_posts(posts: DataFrame, delay: str = WATERMARK_DELAY, lang: str = events.DEFAULT_LANG) -> DataFrame:
    """Cleaned posts with their event time and a watermark ``delay`` behind it."""
    timed = events.with_event_time(events.clean_posts(posts, lang))
    return timed.withWatermark("event_time", delay)


def first_arrivals(posts: DataFrame, delay: str = WATERMARK_DELAY, lang: str = events.DEFAULT_LANG) -> DataFrame:
    """On-time posts with repeats of a post id removed.

    An id, once kept, is a repeat forever, so its state is never evicted.
    """
    return first_on_time(on_time_posts(posts, delay, lang))


def silver_metrics(
    posts: DataFrame,
    delay: str = WATERMARK_DELAY,
    size: str = windows.WINDOW_SIZE,
    slide: str = windows.WINDOW_SLIDE,
    uniques: str = "approx",
    lang: str = events.DEFAULT_LANG,
) -> DataFrame:
    """Window metrics of the first arrivals: ``window, video_id, count, uniq_users_est``."""
    kept = first_arrivals(posts, delay, lang)
    return windows.window_metrics(kept, size=size, slide=slide, uniques=uniques)


# State store for large state (every post id ever kept): RocksDB keeps it on
# local disk, off the JVM heap. A micro-batch checkpoints only what it changed; every
# 100th also takes a snapshot, so a restart replays the changes of 100 at most.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "100",
}


def _start(
    frame: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").outputMode("append").option("path", output)
    conf = FIRST_ON_TIME_CONF | STATE_CONF
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    return checkpoints.start(frame.sparkSession, writer, checkpoint, available_now, processing_time, conf)


def start_silver_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    **options,
) -> StreamingQuery:
    """Start the silver stream from ``landing`` into the Parquet table ``output``.

    Each window is appended once, after the watermark passes its end. With
    ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running, triggered every ``processing_time``.
    Restarting with the same ``checkpoint`` and ``output`` resumes exactly.
    Lateness is judged per micro-batch: ``files_per_batch`` limits the landing
    files that one takes (all that are there by default).
    ``state_partitions`` sets how many partitions the state is spread over
    (the session's shuffle partitions by default); a checkpoint keeps the
    number it was started with.
    """
    posts = read_landing_stream(spark, landing, files_per_batch=files_per_batch)
    metrics = silver_metrics(posts, **options)
    return _start(metrics, output, checkpoint, available_now, processing_time, state_partitions)


def start_first_arrivals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends the first on-time arrival of each post id."""
    posts = read_landing_stream(spark, landing, files_per_batch=files_per_batch)
    kept = first_arrivals(posts, delay).drop("event_time")
    return _start(kept, output, checkpoint, available_now, processing_time, state_partitions)

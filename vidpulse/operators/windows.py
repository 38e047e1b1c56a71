"""Event-time window metrics per video, for batch and streaming inputs alike."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window length and slide of the silver metrics.
WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
# Relative standard error the unique-author sketch must meet at most.
UNIQUES_RSD = 0.05
# Smallest sketch size used: 2^12 buckets, about 1.6% standard error. Below
# a few hundred distinct values the sketch keeps its hashed values and is
# exact but for 1-in-millions hash collisions, so small windows stay exact.
_MIN_LG_K = 12
# Rows of one partition of the sliding counts: each may give a dozen windows, all held until counted.
_COUNTED_ROWS = 250_000


def distinct_sketch(col: str, rsd: float = UNIQUES_RSD) -> Column:
    """Estimated distinct non-null values of ``col`` (an HLL sketch), as a bigint.

    The sketch's buckets are sized for ``rsd`` but never fewer than 2^12; the
    sketches merge map-side, so a hot group costs one sketch per task. Values
    are sketched with a prefix, since a sketch passes over empty strings.
    """
    lg_k = max(_MIN_LG_K, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k)).cast("bigint")


def window_metrics(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    key: str = "video_id",
    time_col: str = "event_time",
    uniques: str | None = "approx",
    author: str = "author_id",
    rsd: float = UNIQUES_RSD,
) -> DataFrame:
    """Rows per key in epoch-aligned ``[start, end)`` windows, with optional uniques.

    Each row falls in ``size / slide`` windows; a null time falls in none. With
    ``slide`` equal to ``size`` (or None) the windows tumble. ``uniques`` adds
    distinct non-null authors: ``"approx"`` as ``uniq_users_est`` from an
    HLL sketch, ``"exact"`` as ``uniq_users``. Both aggregate map-side
    first, so a hot video costs one partial row per task before the shuffle.
    """
    win = F.window(time_col, size, slide or size)
    aggs = [F.count(F.lit(1)).alias("count")]
    if uniques == "approx":
        aggs.append(distinct_sketch(author, rsd).alias("uniq_users_est"))
    elif uniques == "exact":
        aggs.append(F.count_distinct(F.col(author)).alias("uniq_users"))
    elif uniques is not None:
        raise ValueError(f"uniques must be 'approx', 'exact' or None, not {uniques!r}")
    return df.groupBy(win.alias("window"), F.col(key)).agg(*aggs)


def sliding_counts(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    key: str = "video_id",
    time_col: str = "event_time",
    partition_rows: int = _COUNTED_ROWS,
) -> DataFrame:
    """``window_metrics`` without uniques for a large batch; ``size`` must be a multiple of ``slide``.

    Rows are counted per slide first, and these counts are then added up per window,
    so a row is not copied into each of its windows. The number of partitions grows
    with the rows, so that the windows which one task holds do not.
    """
    slides = df.groupBy(F.window(time_col, slide).start.alias("_slide"), F.col(key)).agg(F.count(F.lit(1)).alias("_n"))
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // partition_rows))
    length, step = F.expr(f"interval {size}"), F.expr(f"interval {slide}")
    starts = F.sequence(F.col("_slide") - length + step, F.col("_slide"), step)
    # Partitions by key hold whole windows, so the sum needs no further shuffle.
    counted = slides.repartition(partitions, key).select(F.explode(starts).alias("start"), key, "_n")
    summed = counted.groupBy("start", key).agg(F.sum("_n").alias("count"))
    return summed.select(F.struct("start", (F.col("start") + length).alias("end")).alias("window"), key, "count")

"""Row-level steps on posts: stamping, recent keys, cleaning, event time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.time import day_of, epoch_ms_to_second, lookback_start_date
from vidpulse.sources.schema import POST_FIELDS

# Source tag the ingest stamps on rows fetched from the posts API.
DEFAULT_SOURCE = "mock_api"
# Days of bronze history the ingest deduplicates against.
DEFAULT_LOOKBACK_DAYS = 7
# Language tag the streaming job keeps; compared exactly.
DEFAULT_LANG = "en"


def ingest_stamp(
    df: DataFrame, as_of: str | dt.datetime, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """The six post columns plus the ingest day (the UTC date of ``as_of``) and source."""
    return df.select(*POST_FIELDS).withColumns(
        {"ingest_date": F.lit(day_of(as_of)), "source": F.lit(source)}
    )


def recent_keys(
    bronze: DataFrame,
    as_of: str | dt.datetime,
    days: int = DEFAULT_LOOKBACK_DAYS,
    key: str = "post_id",
) -> DataFrame:
    """Distinct non-null keys stored on or after ``as_of``'s date minus ``days``.

    The bound is inclusive with no upper limit, so a 7-day lookback spans
    8 calendar dates. On a table partitioned by ``ingest_date`` the filter
    prunes partitions.
    """
    start = lookback_start_date(as_of, days)
    return (
        bronze.where(F.col("ingest_date") >= F.lit(start))
        .select(key)
        .where(F.col(key).isNotNull())
        .distinct()
    )


def clean_posts(df: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Rows with a post id whose language tag equals ``lang`` exactly (no trim, case-sensitive)."""
    return df.where(F.col("post_id").isNotNull() & (F.col("lang") == F.lit(lang)))


def first_per_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """One whole row of each non-null ``key``: the first by ``order``, nulls last.

    Each task keeps one row a key before the shuffle, so a key with very many
    rows does not gather them in one place.
    """
    rank = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    keyed = df.where(F.col(key).isNotNull())
    return keyed.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank")


def with_event_time(df: DataFrame, ts: str = "ts", out: str = "event_time") -> DataFrame:
    """Add the event time: epoch milliseconds floored to whole seconds, as a timestamp."""
    return df.withColumn(out, epoch_ms_to_second(ts))


def fill_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls in numeric columns with ``value``; other columns are untouched."""
    numeric = [
        f.name
        for f in df.schema.fields
        if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")
    ]
    return df.fillna(value, subset=numeric) if numeric else df

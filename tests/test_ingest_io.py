"""Ingest runs, NDJSON round trips and the plans Spark picks for them."""

import datetime as dt
import os
import random

from vidpulse.operators import events

AS_OF = "2024-03-15 00:00:00"

# Made-up posts: awkward text, a null id repeated, an id also stored in bronze.
POSTS = [
    ("p1", "v1", "u1", "line one\nline two", "en", 1710400000000),
    ("p2", "v1", "u2", "  leading spaces 😀 한국어", "ko", 1710400001000),
    (None, "v2", "u3", "no id", "en", 1710400002000),
    (None, "v2", "u3", "no id", "en", 1710400002000),
    ("p3", None, None, "x" * 20000, None, None),
    ("old", "v3", "u4", "stored before", "en", 1710300000000),
]


def test_recent_keys_prune_partitions(spark, scratch):
    rows = [("p1", dt.date(2024, 3, 1)), ("p2", dt.date(2024, 3, 8)), (None, dt.date(2024, 3, 9))]
    spark.createDataFrame(rows, "post_id string, ingest_date date").write.partitionBy("ingest_date").parquet(
        f"{scratch}/bronze"
    )
    keys = events.recent_keys(spark.read.parquet(f"{scratch}/bronze"), AS_OF)
    assert [r[0] for r in keys.collect()] == ["p2"]
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "2024-03-08" in plan
    assert "PushedFilters: [IsNotNull(post_id)]" in plan

"""Schemas of the landed posts and of the tables later steps store."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a landed post, in the order the landing files carry them.
POST_FIELDS = ("post_id", "video_id", "author_id", "text", "lang", "ts")

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("engagement_24h", T.LongType()),
        T.StructField("uniq_authors_est", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    list(POST_SCHEMA.fields)
    + [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)

# The posts table: a landed post plus the landing file it came in.
POSTS_TABLE_SCHEMA = T.StructType(
    list(POST_SCHEMA.fields) + [T.StructField("file_name", T.StringType())]
)

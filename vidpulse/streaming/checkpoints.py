"""Starting stream queries whose many short micro-batches each write a checkpoint."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Spark's default writer of checkpoint files starts child processes for each file on a
# disk, and Hadoop's local file system one more for its checksum file; together they take
# longer than a small micro-batch. The plain writer and file system start fewest. State and
# table files carry checksums in their own formats.
DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def _query_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply ``conf`` while a query starts; the query keeps its own copy after that."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _disk_conf(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """``DISK_CONF`` for a checkpoint on a disk, unless the session chose a writer; nothing in other stores."""
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
    chosen = spark.conf.get(next(iter(DISK_CONF)), None)
    return DISK_CONF if scheme == "file" and chosen is None else {}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with its ``checkpoint`` and ``conf``.

    With ``available_now`` it takes what has landed and stops; else it runs on,
    triggered every ``processing_time``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _query_conf(spark, _disk_conf(spark, checkpoint) | (conf or {})):
        query = writer.start()
        # Sources open their logs a little later, still with the session's settings.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query

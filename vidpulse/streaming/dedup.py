"""First-arrival deduplication of a stream, with late rows dropped first.

Each micro-batch loses the rows whose event time is at or before its watermark
(a null time is never late), then keeps one row of each id not kept before. An
id is known forever; ``bounded`` has a stream that forgets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_on_time(stream: DataFrame, key: str = "post_id") -> DataFrame:
    """Keep the first on-time row of each ``key``; ``stream`` must carry a watermark.

    The first step drops late rows, which ``dropDuplicates`` on a key without its
    event time would let through; the second remembers each key for good. Start
    the query under ``FIRST_ON_TIME_CONF``.
    """
    return stream.dropDuplicatesWithinWatermark([key]).dropDuplicates([key])


# Late rows are those behind the watermark of their own micro-batch. With several
# stateful steps Spark would otherwise judge them by that of the batch before.
FIRST_ON_TIME_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

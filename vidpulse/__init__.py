"""vidpulse: engagement analytics for social posts about videos, on Spark.

Batch and streaming DataFrame operators that turn landed posts into windowed
metrics, per-video features and labels, model comparisons and scores, plus the
dashboard's reports over the stored tables.
"""

__version__ = "0.1.0"

"""Scoring runs against what happened after them.

A run's videos are ranked by score, and those with the most discussion in the
hours that followed count as trended. The area under the precision-recall curve
tells how far up the ranking put them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.distribution import TOP_QUANTILE

# Hours after a run whose discussion it is held against.
HORIZON_HOURS = 6
# Ranges that the values of one group are cut into for running sums.
VALUE_RANGES = 64


def running_sums(
    df: DataFrame, group: str, value: str, sums: dict[str, str], ranges: int = VALUE_RANGES
) -> DataFrame:
    """Add, for each ``out: col`` of ``sums``, the sum of ``col`` up to this row's ``value`` in its ``group``.

    ``df`` has one row per group and value. The values of a group are cut into ranges
    at approximate quantiles. Each range is summed by itself, so one large group is
    spread over many tasks, and starts from the totals of the ranges below it.
    """
    cuts = F.percentile_approx(value, F.array(*[F.lit(i / ranges) for i in range(1, ranges)]), F.lit(4 * ranges))
    cut = df.groupBy(group).agg(cuts.alias("_cuts"))
    placed = df.join(cut, group).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    ).drop("_cuts")
    totals = placed.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{out}") for out, c in sums.items()])
    below = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        group, "_range", *[F.coalesce(F.sum(f"_{out}").over(below), F.lit(0)).alias(f"_{out}") for out in sums]
    )
    upto = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.withColumns({out: F.sum(c).over(upto) for out, c in sums.items()})
    return inside.join(totals, [group, "_range"]).select(
        *df.columns, *[(F.col(out) + F.col(f"_{out}")).alias(out) for out in sums]
    )


def outcomes(scores: DataFrame, window_metrics: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """``scores`` (one row per ``event_time`` and ``video_id``) with the posts counted in the hours after.

    ``outcome`` sums the windows that lie wholly within ``hours`` after the run;
    repeated window rows each count.
    """
    span = hours * 3_600_000_000

    def slot(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / span)

    windows = (
        window_metrics.groupBy("video_id", "window").agg(F.sum("count").alias("count"))
        .withColumn("_slot", slot(F.col("window.start")))
    )
    # The hours after a run touch two slots of that length, so a run meets few windows of its video.
    runs = scores.select("event_time", "video_id", F.explode(F.array(*[slot(F.col("event_time")) + i for i in (0, 1)])).alias("_slot"))
    inside = (F.col("window.start") >= F.col("event_time")) & (
        F.col("window.end") <= F.col("event_time") + F.expr(f"interval {hours} hours")
    )
    after = runs.join(windows, ["video_id", "_slot"]).where(inside)
    after = after.groupBy("event_time", "video_id").agg(F.sum("count").alias("outcome"))
    return scores.join(after, ["event_time", "video_id"], "left").fillna(0, ["outcome"])


def backtest(
    predictions: DataFrame, window_metrics: DataFrame, hours: int = HORIZON_HOURS, q: float = TOP_QUANTILE
) -> DataFrame:
    """One row per scoring run: ``event_time, n_scored, n_trended, aucpr``.

    Of a video's several scores in a run the largest counts; scores that are null
    or NaN do not. A video trended if its outcome is above 0 and reaches the ``q``
    quantile of its run. The curve has a point for each different score and starts
    at recall 0 with the first precision. ``aucpr`` is null where nothing trended.
    """
    scored = predictions.where("video_id is not null and score is not null and not isnan(score)")
    scored = outcomes(scored.groupBy("event_time", "video_id").agg(F.max("score").alias("score")), window_metrics, hours)

    part = Fraction(str(q))
    counts = scored.groupBy("event_time", "outcome").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("event_time").agg(F.sum("n").alias("n_scored"))
    reached = F.col("n_le") * part.denominator >= F.col("n_scored") * part.numerator
    cuts = (
        running_sums(counts, "event_time", "outcome", {"n_le": "n"}).join(sizes, "event_time")
        .where(reached).groupBy("event_time", "n_scored").agg(F.min("outcome").alias("cut"))
    )

    trended = (F.col("outcome") >= F.col("cut")) & (F.col("outcome") > 0)
    # Best scores first: a threshold takes in all scores at or above it.
    steps = scored.join(cuts, "event_time").groupBy("event_time", (-F.col("score")).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(trended).alias("hits")
    )
    curve = running_sums(steps, "event_time", "step", {"n_upto": "n", "hits_upto": "hits"})
    precision = F.col("hits_upto") / F.col("n_upto")
    before = F.try_divide(F.col("hits_upto") - F.col("hits"), F.col("n_upto") - F.col("n"))
    area = F.col("hits") * (precision + F.coalesce(before, precision)) / 2
    quality = curve.groupBy("event_time").agg(
        F.sum("n").alias("n_scored"), F.sum("hits").alias("n_trended"), F.sum(area).alias("_area")
    )
    return predictions.select("event_time").distinct().join(quality, "event_time", "left").select(
        "event_time",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("n_trended", F.lit(0)).alias("n_trended"),
        F.try_divide("_area", "n_trended").alias("aucpr"),
    )

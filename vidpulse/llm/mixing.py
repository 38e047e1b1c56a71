"""Mix sources to target weights by weighted fair queueing.

Documents are shuffled, and each gets a virtual finish time: the words that its
source has sent up to and including it, divided by the source's target. Taking
documents in the order of finish times keeps all sources at their weights all
along; the mix ends where the total budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.storage import materialize, table

# Ranges of shuffled positions per source, and of finish times per unit: each is one task's sort.
_RANGE_BITS, _SLOTS = 10, 4096


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Split the total size over sources (``source``, ``source_size``) by weight.

    Sources take the ``weights`` in turn, by code point, null last. A target
    stops at ``repeats`` times its source's size; what that leaves goes to the
    others by weight, until no target is above its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    # In the order of limit per weight, sources are limited up to some point and share after it.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    upto, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("limited", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("level", F.max(F.when(~F.col("limited"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("limited"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).cast("double"),
        )
        .select("source", "source_size", "target")
    )


def mixing_plan(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document (``doc_id``, ``source``, ``text``).

    Returns one row per distinct input row, with ``n_rows`` (how often the row
    occurs), ``text_hash``, ``size`` in words, ``source_size``, ``target``
    (both of its source), ``copies`` (0 to ``repeats``), ``taken`` (words,
    copies counted) and ``finish``, the first copy's finish time. Each further
    copy finishes ``source_size / target`` later.

    Equal rows get equal results. Empty and null texts have size 0 and are
    never taken. Null is a source like any other. The result depends on the
    rows and the seed alone, not on their order or partitioning. An empty table
    gives an empty result.
    """
    units = materialize(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words(F.col("text")).alias("size")
        )
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("position", F.xxhash64("doc_id", "source", "text_hash", F.lit(seed)))
        .withColumn("range", F.shiftright("position", 64 - _RANGE_BITS)),
        "mix-sizes",
    )
    words = F.col("size") * F.col("n_rows")
    ranges = units.groupBy("source", "range").agg(F.sum(words).alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("s"),
        F.col("range").alias("r"),
        F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("start"),
    )
    targets = source_targets(sizes, weights, repeats).withColumnRenamed("source", "t")
    within = (
        Window.partitionBy("source", "range")
        .orderBy("position", "doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    queued = materialize(
        units.withColumn("sent", F.sum(words).over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .join(targets, F.col("source").eqNullSafe(F.col("t")))
        .withColumn("sent", F.col("sent") + F.col("start"))
        .drop("s", "r", "t", "start", "range"),
        "mix-queue",
    )
    finish = (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target")
    served = (
        queued.where("size > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"))
        .select(finish.alias("finish"), "position", words.alias("words"))
        .withColumn("slot", F.least(F.floor(F.col("finish") * _SLOTS), F.lit(2 * _SLOTS)))
    )
    # Slots are ranges of the global order; only the one where the budget ends needs sorting.
    total = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    budget = sizes.agg(F.sum("source_size")).first()[0] or 0
    last = (
        served.groupBy("slot")
        .agg(F.sum("words").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(total), F.lit(0)))
        .where(F.col("start") < budget)
        .agg(F.max(F.struct("slot", "start")).alias("last"))
        .first()["last"]
    )
    end = 0.0
    if last:
        order = Window.orderBy("finish", "position").rowsBetween(Window.unboundedPreceding, 0)
        end = (
            served.where(F.col("slot") == last["slot"])
            .withColumn("total", F.sum("words").over(order) + last["start"])
            .where(F.col("total") <= budget)
            .agg(F.max("finish"))
            .first()[0]
        )
        end = last["slot"] / _SLOTS if end is None else end
    turns = F.floor((F.lit(end) * F.col("target") - F.col("sent")) / F.col("source_size") + 1 + 1e-12)
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(turns, F.lit(repeats)))).otherwise(0)
    return queued.withColumn("copies", copies.cast("int")).select(
        "doc_id", "source", "text_hash", "n_rows", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), F.try_divide("sent", "target").alias("finish"),
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in the order of their finish times, each as often as the mix takes it.

    See ``mixing_plan``. Sources keep their weights from the first row to the last.
    """
    plan = mixing_plan(docs, **settings).where("copies > 0").select(
        F.col("doc_id").alias("d"),
        F.col("source").alias("s"),
        F.col("text_hash").alias("h"),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn"),
        "finish", "source_size", "target",
    )
    finish = plan["finish"] + plan["turn"] * plan["source_size"] / plan["target"]
    same = (
        docs["doc_id"].eqNullSafe(plan["d"])
        & docs["source"].eqNullSafe(plan["s"])
        & (F.xxhash64(docs["text"]) == plan["h"])
    )
    return docs.join(plan, same).orderBy(finish, plan["h"]).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents``: one row per document with the words that the mix takes of it."""
    plan = mixing_plan(table(spark, folder, "documents"))
    return plan.select("*", F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row")).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )

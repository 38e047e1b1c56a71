"""Nearest neighbours by greedy search of a neighbour graph.

NN-descent builds the graph: vectors that share a neighbour are compared, and
each keeps the nearest it has met, until few lists change. A query then walks
the graph from its own neighbours, always on from the nearest vectors so far.
Equal vectors are one node of the graph, and large groups meet in slices, so no
task holds all copies or near copies of a vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.groups import matrix, whole_groups
from vidpulse.llm.storage import materialize, table
from vidpulse.llm.vectors import cross_polytope, usable
from vidpulse.session import ship_package

_MET = "node long, other long, distance float"
# Vectors that one group holds at most, or about so many.
_PART = 4096


def _first_groups(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Compact copies of the vectors, and the buckets in which they first meet others."""
    for batch in batches:
        x = matrix(batch.column(1), "float64")
        step = np.abs(x).max(axis=1, keepdims=True) / 127
        small = np.rint(x / step).astype(np.int8)
        codes = cross_polytope(x / np.linalg.norm(x, axis=1, keepdims=True), tables, 1, 1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([v.tobytes() for v in small], pa.binary()),
                pa.array(step.ravel().astype(np.float32)),
                pa.array([c.tolist() for c in codes[:, :, 0]], pa.list_(pa.int64())),
                pa.array([c.tolist() for c in codes[:, :, 1]], pa.list_(pa.int64())),
            ],
            names=["node", "small", "step", "bucket", "next"],
        )


def _meet(batches: Iterator[pa.RecordBatch], window: int, nearest: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each group in even runs of at most ``window``; each keeps its ``nearest``."""
    for rows, bounds in whole_groups(batches, ["center", "slice"]):
        node, step = rows.column("node").to_numpy(), rows.column("step").to_numpy()
        small = np.frombuffer(b"".join(rows.column("small").to_pylist()), dtype=np.int8).reshape(len(node), -1)
        x = small.astype(np.float32) * step[:, None]
        size = (x**2).sum(axis=1)
        worst = rows.column("worst").to_numpy()
        made = []
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo < 2:
                continue
            runs = -((lo - hi) // window)
            cuts = lo + np.arange(runs + 1) * (hi - lo) // runs
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                # Distances too large for a float still count as met.
                d = np.fmin(size[a:b, None] + size[None, a:b] - 2 * x[a:b] @ x[a:b].T, np.finfo(np.float32).max)
                d[node[a:b, None] == node[None, a:b]] = np.inf
                top = min(nearest, b - a - 1)
                at = np.argpartition(d, top - 1, axis=1)[:, :top]
                near = np.take_along_axis(d, at, axis=1)
                i, j = np.nonzero(near < worst[a:b, None])
                made.append((node[a + i], node[a + at[i, j]], near[i, j]))
        if made:
            columns = [np.concatenate(c) for c in zip(*made, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1]), pa.array(np.maximum(columns[2], 0).astype(np.float32))],
                names=["node", "other", "distance"],
            )


def _sliced(members: DataFrame, salt: int) -> DataFrame:
    """Add ``slice``: members (``node``) of a large ``center`` are dealt out at random."""
    slices = F.ceil(F.count("*") / _PART).alias("slices")
    large = materialize(members.groupBy("center").agg(slices).where("slices > 1"), "large-groups")
    at = F.pmod(F.xxhash64("node", F.lit(salt)), F.col("slices"))
    return members.join(large, "center", "left").withColumn("slice", F.coalesce(at, F.lit(0))).drop("slices")


def _nearest(met: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """The ``k`` nearest of each key, ties to the smaller."""
    order = Window.partitionBy(key).orderBy("distance", other)
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def neighbour_graph(
    nodes: DataFrame, neighbours: int = 20, tables: int = 8, changed: float = 0.3, max_rounds: int = 12
) -> DataFrame:
    """NN-descent over ``nodes`` (``node``, ``embedding``): rows (``node``, ``other``, ``distance``).

    Lists start from vectors in the same bucket of a cross-polytope hash, and
    from a random part of all vectors, so that every list is full from the
    start: it holds ``neighbours`` others, or all if there are fewer. Rounds end when fewer than the share ``changed`` of all list entries are
    new. Distances here are squared and between vectors rounded to a byte a
    number.
    """
    ship_package(nodes.sparkSession)
    compact = materialize(
        nodes.mapInArrow(
            lambda b: _first_groups(b, tables),
            "node long, small binary, step float, bucket array<long>, next array<long>",
        ),
        "compact-vectors",
    )
    # Buckets are numbered from 0, random parts downwards from -1.
    parts = max(math.ceil(compact.count() / _PART), 1)
    part = -1 - F.pmod(F.xxhash64("node", F.lit(0)), F.lit(parts))
    groups = F.arrays_zip(
        F.concat("bucket", F.array(part)).alias("center"), F.concat("next", F.array(F.xxhash64("node"))).alias("near")
    )
    members = _sliced(
        compact.select(F.inline(groups), "node", "small", "step", F.lit(float("inf")).cast("float").alias("worst")), 1
    )
    graph, rounds = None, 0
    while True:
        top = neighbours if graph is None else 5
        met = (
            members.repartition("center", "slice")
            .sortWithinPartitions("center", "slice", "near", "node")
            .mapInArrow(lambda b, top=top: _meet(b, 96, top), _MET)
        )
        if graph is not None:
            met = met.withColumn("new", F.lit(1)).union(graph.withColumn("new", F.lit(0)))
        else:
            met = met.withColumn("new", F.lit(1))
        met = met.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
        after = materialize(_nearest(met, "node", "other", neighbours), "neighbours")
        fresh = after.agg(F.avg("new")).first()[0] or 0.0
        graph, rounds = after.drop("new"), rounds + 1
        if fresh < changed or rounds > max_rounds:
            return graph
        worst = graph.groupBy("node").agg(
            F.when(F.count("*") < neighbours, float("inf")).otherwise(F.max("distance")).cast("float").alias("worst")
        )
        both = graph.select(F.col("node").alias("center"), F.col("other").alias("node")).union(
            graph.select(F.col("other").alias("center"), "node")
        )
        members = (
            _sliced(both, rounds)
            .distinct()
            .join(compact.select("node", "small", "step").join(worst, "node"), "node")
            .select("center", "slice", F.xxhash64("node", F.lit(rounds)).alias("near"), "node", "small", "step", "worst")
        )


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, k: int = 10, beam: int = 150) -> DataFrame:
    """The ``k`` nearest nodes of each query (a subset of ``nodes``), and those as near as the last.

    Returns ``query``, ``node`` and ``distance``.

    Each round goes on from the ``beam`` nearest nodes so far that were not yet
    visited, and ends when there is none. Distances are Euclidean, in double
    precision, between the original vectors.
    """
    asked = queries.select(F.col("node").alias("query"), F.col("embedding").alias("asked"))
    edges = graph.select(F.col("node").alias("at"), "other")
    both = F.zip_with("asked", "embedding", lambda a, b: F.pow(a.cast("double") - b.cast("double"), F.lit(2.0)))
    distance = F.sqrt(F.aggregate(both, F.lit(0.0), lambda total, x: total + x))

    def measured(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(nodes.select("node", "embedding"), "node")
            .join(asked, "query")
            .select("query", "node", distance.alias("distance"), F.lit(False).alias("visited"))
        )

    start = edges.join(asked.select("query"), F.col("at") == F.col("query")).select("query", F.col("other").alias("node"))
    best = materialize(measured(start), "search")
    while True:
        open_ = best.where("not visited").select("query", F.col("node").alias("at"))
        reached = (
            open_.join(edges, "at")
            .select("query", F.col("other").alias("node"))
            .where("query <> node")
            .distinct()
            .join(best.select("query", "node"), ["query", "node"], "left_anti")
        )
        seen = best.withColumn("visited", F.lit(True))
        best = materialize(_nearest(seen.union(measured(reached).select(*seen.columns)), "query", "node", beam), "search")
        if best.where("not visited").isEmpty():
            place = F.rank().over(Window.partitionBy("query").orderBy("distance"))
            return best.drop("visited").withColumn("place", place).where(F.col("place") <= k).drop("place")


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, k: int = 10, neighbours: int = 20, beam: int = 150
) -> DataFrame:
    """Search all ``vectors`` (``vec_id``, ``embedding``) for those whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance, nearest first and ties to the smaller vec_id. A query
    never finds itself. Vectors that are null, zero or hold null or non-finite
    numbers take no part, nor do null ids. Rows that repeat an id and its vector
    count once. All vectors have one length. An empty table gives an empty result.
    """
    rows = materialize(
        usable(vectors)
        .where("vec_id is not null")
        .dropDuplicates(["vec_id"])
        .withColumn("node", F.xxhash64("embedding")),
        "search-vectors",
    )
    nodes = materialize(rows.groupBy("node").agg(F.first("embedding").alias("embedding")), "distinct-vectors")
    asked = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    queries = nodes.join(asked.select(F.col("query").alias("node")).distinct(), "node", "left_semi")
    found = search(nodes, neighbour_graph(nodes, neighbours), queries, k, beam)
    itself = queries.select(F.col("node").alias("query"), "node", F.lit(0.0).alias("distance"))
    # Of equal vectors, a query can need the k smallest ids besides its own.
    copies = Window.partitionBy("node").orderBy("vec_id")
    ids = rows.select("node", "vec_id").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        asked.join(found.union(itself), "query")
        .join(ids, "node")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every hundredth."""
    return nearest_neighbours(table(spark, folder, "embeddings"))

"""Near-duplicate vectors by cross-polytope hashing.

Vectors that share a bucket of any table are compared exactly. Equal vectors
count as one with a weight. A task returns what each vector gained, never the
pairs: the number of its links, and the smallest vector that its links reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.arrays import lists
from vidpulse.llm.groups import block_pairs, components, matrix, smallest_reached, whole_groups
from vidpulse.llm.storage import materialize, table
from vidpulse.llm.vectors import cross_polytope, usable
from vidpulse.session import ship_package


def _buckets(nodes: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """Add ``codes``, the buckets of each vector in all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            lengths = np.asarray(column.value_lengths())
            codes: list = [None] * len(lengths)
            for d in np.unique(lengths):  # vectors of other lengths get other buckets
                rows = np.flatnonzero(lengths == d)
                x = matrix(column.take(pa.array(rows)), "float64")
                x /= np.abs(x).max(axis=1, keepdims=True)
                made = cross_polytope(x / np.linalg.norm(x, axis=1, keepdims=True), tables, hashes, probes)
                for row, code in zip(rows, made.reshape(len(rows), -1) * 1009 + d, strict=True):
                    codes[row] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(codes)], names=[*batch.schema.names, "codes"])

    element = nodes.schema["embedding"].dataType.simpleString()
    return nodes.mapInArrow(run, f"node long, embedding {element}, weight long, codes array<long>")


def _links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per bucket and vector: links not counted in an earlier bucket, and the smallest one reached."""
    for rows, bounds in whole_groups(batches, ["bucket", "block_a", "block_b"]):
        node, bucket, home, weight, a, b = (
            rows.column(c).to_numpy() for c in ("node", "bucket", "block", "weight", "block_a", "block_b")
        )
        codes, vectors = matrix(rows.column("codes"), "int64"), rows.column("embedding").combine_chunks()
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            x = matrix(vectors[lo:hi], "float64")
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if a[lo] != b[lo]:
                near &= home[lo:hi, None] != home[None, lo:hi]
            i, j = np.nonzero(near)
            if not len(i):
                continue
            links = np.zeros(hi - lo)
            for k in range(0, len(i), 20_000):
                u, v = i[k : k + 20_000], j[k : k + 20_000]
                shared = (codes[lo + u][:, :, None] == codes[lo + v][:, None, :]).any(axis=2)
                first = np.where(shared, codes[lo + u], np.iinfo(np.int64).max).min(axis=1) == bucket[lo]
                links += np.bincount(u[first], weight[lo + v[first]], hi - lo)
            reached = smallest_reached(node[lo:hi], i, j)
            some = np.flatnonzero(near.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[lo + some]), pa.array(links[some].astype(np.int64)), pa.array(reached[some])],
                names=["node", "links", "reached"],
            )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, tables: int = 12, hashes: int = 2, probes: int = 1
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine reaches the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest vec_id that links reach, itself
    included) and ``kept`` (whether that is its own). No link is below the
    threshold; more ``tables`` and ``probes`` find more of those above it.
    Large tables need more ``hashes`` (a bucket holds about one in
    (2 * length) ** hashes of unrelated vectors).

    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing; vectors of different lengths neither. Repeated rows link with each
    other. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    members = materialize(usable(vectors).withColumn("node", F.xxhash64("embedding")), "vectors")
    nodes = members.groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("weight"))
    nodes = materialize(_buckets(nodes, tables, hashes, probes), "vector-buckets")
    listed = nodes.select("node", F.explode(F.array_distinct("codes")).alias("bucket"))
    keys = ["bucket", "block_a", "block_b"]
    found = materialize(
        block_pairs(listed, ["bucket"], "node", 1024)
        .join(nodes, "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _links(batches, cosine), "node long, links long, reached long"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    placed = (
        members.select("vec_id", "node")
        .join(nodes.select("node", "weight"), "node")
        .join(links, "node", "left")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
    )
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = placed.join(smallest, "component").select("vec_id", "n_links", "component_id")
    good = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    own = F.col("vec_id").cast("long")
    alone = vectors.where(~good).select(
        own.alias("vec_id"), F.lit(0).cast("long").alias("n_links"), own.alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))

"""Groups of rows of any size, compared in blocks, and the components of their links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.storage import materialize


def block_pairs(members: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Deal the members of each key out to pairs of blocks, so that no task holds a whole key.

    Returns the rows of keys with two members or more, once for each pair of
    blocks (``block_a`` <= ``block_b``) that their own ``block`` is in. Two
    members of a key meet in exactly one pair of blocks, the pair of their own.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("n_members")).where("n_members > 1")
    blocks = F.ceil(F.col("n_members") / block_rows).cast("int")
    return (
        members.join(sizes, keys)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("n_members", "blocks", "other")
    )


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the bounds of the groups, from batches sorted by ``keys``."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool):
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.zeros(max(len(table) - 1, 0), dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)] if last else []])
        return table.slice(0, int(bounds[-1])), bounds.astype(np.int64), int(bounds[-1])

    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        table = pa.Table.from_batches(rest).combine_chunks()
        done, bounds, end = cut(table, last=False)
        if end:
            yield done, bounds
            rest = table.slice(end).to_batches()
    if rest:
        done, bounds, _ = cut(pa.Table.from_batches(rest).combine_chunks(), last=True)
        yield done, bounds


def matrix(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1)


def smallest_reached(node: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node that each one's links reach; ``i`` and ``j`` hold each link in both directions."""
    reached, before = node.copy(), None
    while before is None or (reached != before).any():
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
    return reached


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): one row (node, component) a node.

    ``component`` is the component's smallest node. Alternates two steps until
    nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the longest path, and a node with very many neighbours is only
    ever a join key, never one task's list.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u <> v")
        .distinct(),
        "edges",
    )

    def state():
        hashes = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        return edges.agg(F.count("*"), hashes).first()

    after = state()
    while True:
        before = after
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(least, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = materialize(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct(),
            "edges",
        )
        after = state()
        if after == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

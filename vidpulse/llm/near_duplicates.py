"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document keeps the ``k`` smallest hashes of its shingle set. Inverted
lists of these retained values bring documents together, the sketch of a pair's
union estimates its similarity, and the full sets confirm it.

Two documents over the threshold share most retained values. So they share one
of their *rarest* few, and only those are listed: a passage or line that very
many documents hold leads to no candidates unless it makes up most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.arrays import lists, mix, shingle_sets, text_slices, word_hashes
from vidpulse.llm.groups import block_pairs, components, smallest_reached, whole_groups
from vidpulse.llm.storage import materialize, table
from vidpulse.session import ship_package

# Chance that a pair right at the threshold shares fewer retained values than assumed.
_MISS = 1e-5
_FILL = np.iinfo(np.int64).max


def least_overlap(k: int, similarity: float) -> int:
    """Retained values that two sets of the given similarity share, but for a chance of 1e-5."""
    chance, shared = 0.0, 0
    while True:
        chance += comb(k, shared) * similarity**shared * (1 - similarity) ** (k - shared)
        if chance > _MISS:
            return max(shared, 1)
        shared += 1


def shingle_table(docs: DataFrame, words: int, k: int | None) -> DataFrame:
    """Per document: id, ``text_hash``, ``set_id`` (a hash of its shingle set), set size, sorted shingle hashes.

    With ``k``, only the ``k`` smallest hashes are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = list(shingle_sets(*word_hashes(data, offsets), words))
                ids = [mix(mix(s).sum(dtype=np.uint64, keepdims=True))[0] for s in sets]
                kept = [s[:k].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end],
                        batch.column(2)[row:end],
                        pa.array(np.array(ids, dtype=np.uint64).view(np.int64)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        lists(kept),
                    ],
                    names=["doc_id", "text_hash", "set_id", "n_shingles", "shingles"],
                )

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_hash long, set_id long, n_shingles long, shingles array<long>"
    )


def _listed(nodes: DataFrame, k: int, similarity: float) -> DataFrame:
    """Inverted lists (value, node): of each node's sketch, the rarest values that must suffice.

    ``typical`` adds up how many documents hold each of the node's values. The
    text that a group's members were made from has the most in common with them.
    """
    values = nodes.select("node", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    size = F.size("sketch")
    # A short set is retained whole, and so is its match: their overlap is certain.
    overlap = F.when(size < int(similarity * k), F.ceil(size * similarity - 1e-9)).otherwise(
        least_overlap(k, similarity)
    )
    by_node = (
        values.join(shared, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
        .join(nodes.select("node", size.alias("size"), overlap.alias("overlap")), "node")
    )
    # The values that no other document has come first in the order and need no list.
    wanted = F.size("values") - F.col("overlap").cast("int") + 1
    rarest = F.explode(F.slice("values", F.lit(1), wanted)).alias("v")
    typical = F.aggregate("values", F.lit(0).cast("long"), lambda total, v: total + v["n"])
    return by_node.where(wanted > 0).select("node", typical.alias("typical"), rarest).select(
        "node", "typical", "v.value"
    )


def _among(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``docs`` whose id, which can be null, and text are among ``texts`` (``doc_id``, ``text_hash``)."""
    wanted = texts.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
    same = docs["doc_id"].eqNullSafe(wanted["d"]) & (F.xxhash64(docs["text"]) == wanted["h"])
    return docs.join(wanted, same, "left_semi")


def _full_sets(involved: DataFrame, nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """All shingles of the given nodes, from a document of each."""
    texts = nodes.join(involved, "node").select("text.*")
    full = (
        shingle_table(_among(docs, texts), words, None)
        .withColumnRenamed("set_id", "node")
        .join(involved, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    return materialize(full.select("node", "shingles"), "shingle-sets")


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, k: int, similarity: float
) -> DataFrame:
    """Of candidate ``pairs`` (a, b), those whose full shingle sets reach the similarity."""
    side = lambda c: nodes.select(
        F.col("node").alias(c), F.col("sketch").alias(f"{c}_sketch"), F.col("n").alias(f"{c}_n")
    )
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, k)
    both = F.size(F.array_intersect(union, F.array_intersect("a_sketch", "b_sketch")))
    least = F.when(F.size(union) < k, F.size(union) * similarity - 1e-9).otherwise(
        least_overlap(k, similarity)
    )
    sizes = F.least("a_n", "b_n") >= F.greatest("a_n", "b_n") * similarity - 1e-9
    likely = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b").where(sizes & (both >= least)).select("a", "b"),
        "likely-pairs",
    )
    involved = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = _full_sets(involved, nodes, docs, words)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    percent = round(similarity * 100)
    return (
        likely.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
        .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared))
        .select("a", "b")
    )


def _union_share(a: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each pair's union sketch (at most ``k``) and how many of it both sides hold.

    Rows of ``a`` and ``b`` are sorted sketches, filled up with the largest number.
    """
    values = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = values[:, 1:] != _FILL
    twice = (values[:, 1:] == values[:, :-1]) & real
    rank = np.cumsum(real & ~twice, axis=1) + 1
    return np.minimum(rank[:, -1], k), (twice & (rank <= k)).sum(axis=1)


def _overlaps(flat: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, given one after the other."""
    values, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    use = count > 1  # only values that two sets hold can add to an overlap
    at = np.cumsum(use) - 1
    row, inside = np.repeat(np.arange(len(n)), n), use[column]
    row, column, shared = row[inside], at[column[inside]], np.zeros((len(n), len(n)), dtype=np.float32)
    for low in range(0, int(use.sum()), 8192):
        part = (column >= low) & (column < low + 8192)
        held = np.zeros((len(n), 8192), dtype=np.float32)
        held[row[part], column[part] - low] = 1
        shared += held @ held.T
    return shared


def _spanning(rows: pa.Table, spans: list, near) -> pa.RecordBatch:
    """For groups of rows, the smallest node that each one reaches by the links ``near`` finds."""
    node, left, right = rows.column("node").to_numpy(), [], []
    for lo, hi in spans:
        i, j = near(lo, hi)
        reached = smallest_reached(node[lo:hi], i, j)
        some = np.unique(i)
        left.append(node[lo + some])
        right.append(reached[some])
    join = lambda arrays: pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int64))
    return pa.RecordBatch.from_arrays([join(left), join(right)], names=["a", "b"])


def _likely_groups(lists_: DataFrame, nodes: DataFrame, k: int, similarity: float) -> DataFrame:
    """Edges (a, b) that hold together what may be linked but is in different components so far.

    Members of an inverted list are compared by their union sketches. Long
    lists are compared block by block, each pair of blocks in one task.
    """
    overlap = least_overlap(k, similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["value", "block_a", "block_b"]):
            part, n = rows.column("component").to_numpy(), rows.column("n").to_numpy()
            flat, ends = rows.column("sketch").combine_chunks().flatten().to_numpy(), np.append(0, np.cumsum(n))
            sketches = np.full((len(n), k), _FILL)
            sketches[np.arange(k) < n[:, None]] = flat

            def near(lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
                m = n[lo:hi]
                least = np.minimum(np.minimum.outer(m, m) * similarity - 1e-3, overlap)
                likely = _overlaps(flat[ends[lo] : ends[hi]], m) >= least
                x, y = np.nonzero(np.triu(likely & (part[lo:hi, None] != part[None, lo:hi]), 1))
                keep = np.zeros(len(x), dtype=bool)
                for i in range(0, len(x), 20_000):
                    cut = slice(i, i + 20_000)
                    size, both = _union_share(sketches[lo + x[cut]], sketches[lo + y[cut]], k)
                    keep[cut] = both >= np.where(size < k, size * similarity - 1e-9, overlap)
                x, y = x[keep], y[keep]
                return np.append(x, y), np.append(y, x)

            spans = [
                (lo, hi)
                for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)
                if hi - lo > 1 and (part[lo:hi] != part[lo]).any()
            ]
            yield _spanning(rows, spans, near)

    # Only lists that still hold more than one component have links left to find.
    mixed = (
        lists_.groupBy("value")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo <> hi")
        .select("value")
    )
    keys = ["value", "block_a", "block_b"]
    return (
        block_pairs(lists_.join(mixed, "value"), ["value"], "node", 1024)
        .join(nodes.select("node", "sketch", F.size("sketch").alias("n")), "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def _exact_links(
    groups: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: float
) -> DataFrame:
    """Edges (a, b) that connect what links connect in each group (``node``, ``component``).

    Full sets are compared block by block. No pair leaves its task.
    """
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["component", "block_a", "block_b"]):
            n = rows.column("n").to_numpy()
            flat, ends = rows.column("shingles").combine_chunks().flatten().to_numpy(), np.append(0, np.cumsum(n))

            def near(lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
                shared = _overlaps(flat[ends[lo] : ends[hi]], n[lo:hi]).astype(np.int64)
                linked = 100 * shared >= percent * (np.add.outer(n[lo:hi], n[lo:hi]) - shared)
                np.fill_diagonal(linked, False)
                return np.nonzero(linked)

            yield _spanning(rows, list(zip(bounds[:-1], bounds[1:], strict=True)), near)

    full = _full_sets(groups.select("node"), nodes, docs, words)
    keys = ["component", "block_a", "block_b"]
    return (
        block_pairs(groups, ["component"], "node", 512)
        .join(full.select("node", "shingles", F.size("shingles").alias("n")), "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def _grouped(docs: DataFrame, words: int, similarity: float, k: int) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component``, the node that stands for its group."""
    docs = docs.select("doc_id", "text")
    sketches = materialize(shingle_table(docs, words, k), "sketches")
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy(F.col("set_id").alias("node"))
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("text"),
            F.first("shingles").alias("sketch"),
            F.first("n_shingles").alias("n"),
        ),
        "shingle-nodes",
    )
    index = materialize(_listed(nodes, k, similarity), "inverted-lists")

    pivots = index.groupBy("value").agg(
        F.max(F.struct("typical", "node")).alias("p"), F.count("*").alias("m")
    )
    stars = (
        index.join(pivots.where("m > 1").select("value", F.col("p.node").alias("pivot")), "value")
        .where("node <> pivot")
        .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
        .distinct()
    )
    links = materialize(_confirmed(stars, nodes, docs, words, k, similarity), "links")
    found = materialize(components(links), "components")

    placed = index.join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    likely = materialize(components(_likely_groups(placed, nodes, k, similarity)), "likely-groups")
    more = _exact_links(likely, nodes, docs, words, similarity)
    found = components(links.union(more))

    return sketches.join(found, sketches.set_id == found.node, "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, k: int = 64
) -> DataFrame:
    """Group near-duplicate documents (``doc_id``, ``text``).

    A document's set holds its distinct runs of ``words`` words (the whole
    sequence if it has fewer), with A-Z in lower case. Documents whose sets
    reach the Jaccard ``similarity`` are linked; a group is all that links
    reach. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest doc_id), ``kept`` (whether the
    document is that one).

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat get a result each. Where different texts share one doc_id,
    each text is compared on its own. Other columns are ignored. An empty table
    gives an empty result.

    Copies are one node, so a group of copies costs no pairs. Near copies are
    first linked to the most typical member of each list that they are in.
    Where members of a list are still apart and may be linked, they are compared
    with each other in blocks, which return what is connected and no pairs.
    """
    grouped = _grouped(docs, words, similarity, k)
    smallest = (
        grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return (
        grouped.join(smallest, "component", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, k: int = 64) -> DataFrame:
    """One of the ``docs`` of each near-duplicate group, the one with the smallest doc_id.

    Groups are those of ``near_duplicates``. A null doc_id comes after all
    others. Documents without words are in no group. Of rows that repeat a
    doc_id and its text, one is left.
    """
    texts = (
        _grouped(docs, words, similarity, k)
        .groupBy("doc_id", "text_hash", "n_shingles", "component")
        .agg(F.count("*").alias("n_rows"))
    )
    texts = materialize(texts, "near-duplicate-texts")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "n_rows")).alias("first")
    of_groups = texts.where("n_shingles > 0").groupBy("component").agg(first)
    kept = of_groups.select("first.doc_id", "first.text_hash", "first.n_rows").union(
        texts.where("n_shingles = 0").select("doc_id", "text_hash", "n_rows")
    )
    kept = materialize(kept, "kept-texts")
    # Only texts that repeat need their rows brought together.
    repeated = materialize(kept.where("n_rows > 1"), "repeated-texts")
    once = _among(docs, repeated).withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    return _among(docs, kept.where("n_rows = 1")).union(once.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=4)

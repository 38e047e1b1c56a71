"""Pareto front (skyline) of a table, distributed and exact.

Objectives are flipped so that larger is better everywhere. Among points equal
on all objectives but the last, only the best on the last can survive, so a
grouped aggregate first keeps one point per prefix. Then:

1. Quantiles cut each objective but the last into ranges, which form a grid. For
   each cell one number is enough: the best last objective among points that are
   ahead of the cell on all other objectives. A point below that number is
   dominated. The grid has at most ``GRID_CELLS`` cells, whatever the input.
2. A point that is left can only be dominated by one in the same range of some
   objective. So each point is sent once per objective to the others of its range,
   and compared with those alone. Ranges of more than ``BLOCK_ROWS`` points are
   split into blocks, each pair of which is compared in its own task.

No task holds more than two blocks, and no pair of points becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.session import ship_package, shared_dir

# Points per block; a task compares two blocks.
BLOCK_ROWS = 4096
# Cells of the grid, all objectives but the last together.
GRID_CELLS = 1 << 18
# Ranges of one objective at most.
_MAX_RANGES = 1024
# Candidate rows compared at once against a set of dominators.
_CHUNK = 256


def dominated_mask(cand: np.ndarray, dom: np.ndarray) -> np.ndarray:
    """For each row of ``cand``, whether some row of ``dom`` dominates it.

    Larger is better in every column; dominating means at least as good in
    all columns and better in one. Equal rows do not dominate each other.
    """
    out = np.zeros(len(cand), dtype=bool)
    if len(cand) == 0 or len(dom) == 0:
        return out
    for s in range(0, len(cand), _CHUNK):
        c = cand[s : s + _CHUNK]
        hit = np.zeros(len(c), dtype=bool)
        for t in range(0, len(dom), 4 * _CHUNK):
            d = dom[t : t + 4 * _CHUNK]
            as_good = np.ones((len(c), len(d)), dtype=bool)
            better = np.zeros((len(c), len(d)), dtype=bool)
            for k in range(cand.shape[1]):
                as_good &= d[:, k] >= c[:, k, None]
                better |= d[:, k] > c[:, k, None]
            hit |= (as_good & better).any(axis=1)
        out[s : s + _CHUNK] = hit
    return out


def _front_of_all(cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b[cols] for b in batches]
        if rows:
            points = pd.concat(rows)
            values = points.to_numpy(dtype=float)
            yield points[~dominated_mask(values, values)]

    return run


def range_ends(quantiles: Sequence[float]) -> np.ndarray:
    """Upper ends of ranges from ascending quantiles; a value that fills several gets a range of its own."""
    ends, times = np.unique(np.asarray(quantiles, dtype=float), return_counts=True)
    return np.unique(np.concatenate([ends, np.nextafter(ends[times > 1], -np.inf)]))


class Grid:
    """Ranges of all objectives but the last, and what is ahead of each cell.

    ``single[a][i]`` tells whether range ``i`` of objective ``a`` holds one value
    only. Points in such a range are equally good there, so they count as ahead.
    """

    def __init__(self, ends: list[np.ndarray], cells: pd.DataFrame):
        self.ends = ends
        places = [cells[f"_b{a}"].to_numpy() for a in range(len(ends))]
        # One more range at the end of each axis, in which there is nothing.
        best = np.full([len(e) + 2 for e in ends], -np.inf)
        filled = np.zeros(best.shape, dtype=bool)
        best[tuple(places)] = cells["_best"].to_numpy()
        filled[tuple(places)] = True
        self.single = []
        for a, place in enumerate(places):
            best = np.flip(np.maximum.accumulate(np.flip(best, a), a), a)
            filled = np.flip(np.logical_or.accumulate(np.flip(filled, a), a), a)
            low, high = np.full(best.shape[a], np.inf), np.full(best.shape[a], -np.inf)
            np.minimum.at(low, place, cells[f"_low{a}"].to_numpy())
            np.maximum.at(high, place, cells[f"_high{a}"].to_numpy())
            self.single.append(low == high)
        self.best, self.filled = best, filled

    def places(self, points: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, points[:, a]) for a, e in enumerate(self.ends)]

    def is_beaten(self, points: np.ndarray) -> np.ndarray:
        """Whether the grid alone shows that a point is dominated."""
        places, last = self.places(points), points[:, -1]
        single = [s[p] for s, p in zip(self.single, places)]
        ahead = [np.where(s, p, p + 1) for s, p in zip(single, places)]
        all_single = np.logical_and.reduce(single)
        at = tuple(ahead)
        beaten = self.filled[at] & np.where(all_single, self.best[at] > last, self.best[at] >= last)
        for a in range(len(places)):
            # Equal on the last objective, and better on this one.
            at = tuple(p + 1 if b == a else p for b, p in enumerate(places))
            beaten |= all_single & self.filled[at] & (self.best[at] >= last)
        return beaten


def _with_places(cols: list[str], ends: list[np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(**{f"_b{a}": np.searchsorted(e, b[cols[a]].to_numpy()) for a, e in enumerate(ends)})

    return run


def _left_by_grid(cols: list[str], grid: Grid):
    """Points that the grid does not rule out, with the ranges in which to compare them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            points = b[cols].to_numpy(dtype=float)
            keep = ~grid.is_beaten(points)
            left = b.loc[keep, cols]
            places = grid.places(points[keep])
            # Ranges of all objectives are numbered together; -1 where nothing is left to compare.
            codes = [
                np.where(grid.single[a][p], -1, a * (_MAX_RANGES * 2 + 2) + p) for a, p in enumerate(places)
            ]
            yield left.assign(_ranges=list(np.stack(codes, axis=1).astype(np.int32)))

    return run


def _dominated_in_block(cols: list[str]):
    def run(cand: pd.DataFrame, dom: pd.DataFrame) -> pd.DataFrame:
        c = cand[cols].to_numpy(dtype=float)
        d = dom[cols].to_numpy(dtype=float)
        return cand.loc[dominated_mask(c, d), cols]

    return run


def _grid_of(points: DataFrame, cols: list[str], schema: T.StructType, ranges: int) -> Grid:
    steps = [i / ranges for i in range(1, ranges)]
    ends = [range_ends(q) for q in points.approxQuantile(cols[:-1], steps, 1 / (4 * ranges))]
    placed = T.StructType(schema.fields + [T.StructField(f"_b{a}", T.LongType()) for a in range(len(ends))])
    extremes = [f(c).alias(f"{n}{a}") for a, c in enumerate(cols[:-1]) for f, n in ((F.min, "_low"), (F.max, "_high"))]
    cells = (
        points.mapInPandas(_with_places(cols, ends), placed)
        .groupBy(*[f"_b{a}" for a in range(len(ends))])
        .agg(F.max(cols[-1]).alias("_best"), *extremes)
    )
    return Grid(ends, cells.toPandas())


def _front(points: DataFrame, cols: list[str], block_rows: int, grid_cells: int) -> DataFrame:
    """Rows of ``points`` (distinct, no two alike in all columns but the last) that no other dominates."""
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in cols])
    points = points.checkpoint()
    if points.count() <= block_rows:
        return points.coalesce(1).mapInPandas(_front_of_all(cols), schema)
    ranges = max(2, min(_MAX_RANGES, int(grid_cells ** (1 / (len(cols) - 1)))))
    grid = _grid_of(points, cols, schema, ranges)
    with_ranges = T.StructType(schema.fields + [T.StructField("_ranges", T.ArrayType(T.IntegerType()))])
    left = points.mapInPandas(_left_by_grid(cols, grid), with_ranges).checkpoint()
    members = left.select(*cols, F.explode("_ranges").alias("_range")).where("_range >= 0")
    sizes = members.groupBy("_range").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    # One row a range, so at most a few thousand.
    members = members.join(F.broadcast(sizes), "_range").withColumn("_b", F.pmod(F.xxhash64(*cols), "_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    cand = members.select(*cols, "_range", F.col("_b").alias("_i"), every.alias("_j"))
    # New names for the same columns, so that Spark can tell the two sides apart.
    renamed = [F.col(c).alias(c) for c in [*cols, "_range"]]
    dom = members.select(*renamed, every.alias("_i"), F.col("_b").alias("_j"))
    beaten = (
        cand.groupBy("_range", "_i", "_j")
        .cogroup(dom.groupBy("_range", "_i", "_j"))
        .applyInPandas(_dominated_in_block(cols), schema)
        .distinct()
    )
    return left.select(*cols).join(beaten, cols, "left_anti")


def skyline(
    df: DataFrame,
    maximize: Sequence[str] = (),
    minimize: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    grid_cells: int = GRID_CELLS,
) -> DataFrame:
    """Distinct objective points of ``df`` that no other point dominates.

    Rows with a null or NaN objective take no part. Output columns are the
    objectives, in the order maximize then minimize, with their input types.
    """
    objectives = [(c, 1.0) for c in maximize] + [(c, -1.0) for c in minimize]
    if not objectives:
        raise ValueError("skyline needs at least one objective")
    flipped = [f"_o{i}" for i in range(len(objectives))]
    ok = F.lit(True)
    for c, _ in objectives:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    pts = df.where(ok).select(
        *[(F.col(c).cast("double") * F.lit(sign)).alias(f) for (c, sign), f in zip(objectives, flipped)]
    )
    if len(flipped) > 1:
        shared_dir(df.sparkSession)
        ship_package(df.sparkSession)
        best = pts.groupBy(*flipped[:-1]).agg(F.max(flipped[-1]).alias(flipped[-1]))
        front = _front(best, flipped, block_rows, grid_cells)
    else:
        front = pts.agg(F.max(flipped[0]).alias(flipped[0])).where(F.col(flipped[0]).isNotNull())
    return front.select(
        *[
            (F.col(f) * F.lit(sign)).cast(df.schema[c].dataType).alias(c)
            for (c, sign), f in zip(objectives, flipped)
        ]
    )


def pareto_rows(
    df: DataFrame, maximize: Sequence[str] = (), minimize: Sequence[str] = ()
) -> DataFrame:
    """Whole rows of ``df`` whose objectives lie on the front; equal rows all stay."""
    front = skyline(df, maximize, minimize)
    keys = list(maximize) + list(minimize)
    return df.join(front, keys, "left_semi").select(*df.columns)


def on_front(df: DataFrame, maximize: Sequence[str] = (), minimize: Sequence[str] = (), out: str = "on_front") -> DataFrame:
    """Add ``out``: whether the row's objectives lie on the front."""
    keys = list(maximize) + list(minimize)
    front = skyline(df, maximize, minimize).withColumn(out, F.lit(True))
    return df.join(front, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False))).select(
        *df.columns, out
    )

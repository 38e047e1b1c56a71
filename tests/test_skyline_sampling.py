"""Skyline against brute force; samples against their laws and partitioning."""

import random

import numpy as np

from vidpulse.operators import skyline


def _brute(points):
    front = set()
    for a in points:
        beaten = any(
            b[0] >= a[0] and b[1] >= a[1] and b[2] <= a[2] and (b[0] > a[0] or b[1] > a[1] or b[2] < a[2])
            for b in points
        )
        if not beaten:
            front.add(a)
    return front


def test_skyline_equals_brute_force(spark):
    rng = random.Random(3)
    # Anti-correlated objectives give a large front; a few nulls and NaNs take no part.
    pts = []
    for _ in range(1500):
        x = rng.randint(0, 60)
        pts.append((float(x), float(rng.randint(0, 10)), float(x * 3 + rng.randint(0, 40))))
    rows = pts + [(None, 1.0, 1.0), (float("nan"), 1.0, 1.0)]
    df = spark.createDataFrame(rows, "q double, d double, p double").repartition(7)
    want = _brute(set(pts))
    # One block for all; a grid with a range a value; a coarse grid whose ranges are split into blocks.
    for blocks, cells in ((skyline.BLOCK_ROWS, skyline.GRID_CELLS), (64, skyline.GRID_CELLS), (8, 9)):
        got = skyline.skyline(df, maximize=["q", "d"], minimize=["p"], block_rows=blocks, grid_cells=cells)
        assert {tuple(r) for r in got.collect()} == want


def test_skyline_of_points_that_nearly_all_survive(spark):
    rng = np.random.default_rng(5)
    n = 12_000
    on_plane = rng.dirichlet([1, 1, 1], n)  # no point of a plane x + y + z = 1 dominates another
    beaten = on_plane[:2000] - [0.1, 0.0, 0.2]
    half = np.where(rng.random(n) < 0.5, 0.25, on_plane[:, 0])  # one value fills half of an objective
    rows = np.vstack([on_plane, beaten])
    df = spark.createDataFrame(rows.tolist(), "x double, y double, z double")
    assert skyline.skyline(df, maximize=["x", "y", "z"]).count() == n
    tied = np.column_stack([half, on_plane[:, 1], 1 - half - on_plane[:, 1]])
    df = spark.createDataFrame(np.vstack([tied, tied[:2000] - [0, 0, 0.5]]).tolist(), "x double, y double, z double")
    got = skyline.skyline(df, maximize=["x", "y", "z"], grid_cells=1024)
    tied = np.array(df.collect())
    want = tied[~skyline.dominated_mask(tied, tied)]
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.tolist()}


def test_dominated_mask_matches_definition():
    rng = np.random.default_rng(0)
    pts = rng.integers(0, 5, size=(200, 3)).astype(float)
    mask = skyline.dominated_mask(pts, pts)
    for i, a in enumerate(pts):
        beaten = any((b >= a).all() and (b > a).any() for b in pts)
        assert mask[i] == beaten

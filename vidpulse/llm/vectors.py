"""Usable vectors and cross-polytope hashes of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``embedding``) with a direction: not null, not zero, all numbers finite.

    Negative zeros become zeros, so that equal vectors have equal bytes.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    plain = F.transform("embedding", lambda x: F.when(x == 0, F.abs(x)).otherwise(x))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), plain.alias("embedding")
    )


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def cross_polytope(
    vectors: np.ndarray, tables: int, hashes: int, probes: int = 0, seed: int = 5
) -> np.ndarray:
    """Buckets of unit vectors: ``1 + probes`` a table, as a (rows, tables, 1 + probes) array.

    A hash rotates the vector pseudo-randomly (three rounds of random signs and
    a Hadamard transform) and takes the nearest signed axis; a bucket joins
    ``hashes`` of them. Probes are the buckets next in line: one hash takes its
    second-nearest axis, the hash with the narrowest lead first.
    """
    n, size = len(vectors), 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, size))
    padded = np.zeros((n, size))
    padded[:, : vectors.shape[1]] = vectors
    out, rows = np.empty((n, tables, 1 + probes), dtype=np.int64), np.arange(n)
    for t in range(tables):
        first, second, lead = np.empty((3, hashes, n))
        for k in range(hashes):
            x = padded
            for s in signs[t, k]:
                x = _hadamard(x * s)
            strength = np.abs(x)
            for axis in (first, second):
                at = strength.argmax(axis=1)
                axis[k] = 2 * at + (x[rows, at] < 0)
                lead[k] = strength[rows, at] if axis is first else lead[k] - strength[rows, at]
                strength[rows, at] = -1
        order = lead.argsort(axis=0)
        for p in range(1 + probes):
            code = np.full(n, t, dtype=np.int64)
            for k in range(hashes):
                swap = (order[p - 1] == k) if p else np.zeros(n, dtype=bool)
                code = code * 2 * size + np.where(swap, second[k], first[k]).astype(np.int64)
            out[:, t, p] = code
    return out

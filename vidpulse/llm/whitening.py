"""Project vectors on their main components and scale each to variance 1.

Spark sums the covariance of all vectors; only that matrix, whose size is the
square of a vector's length, reaches the driver. Its largest eigenvalues are
found in intervals. A contour integral around an interval, taken as a sum of
complex shifted solves, projects a few random vectors onto the eigenvectors
inside it, and a Rayleigh-Ritz step separates them. The signs of a shifted
matrix's pivots count the eigenvalues above the shift: that cuts the intervals
and proves that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.groups import matrix
from vidpulse.llm.storage import materialize, table
from vidpulse.session import ship_package

# Steps a unit, and the value of zero, of the whole numbers that stand for entries.
STEPS, ZERO = 1024, 100_000
# Larger entries count as this many steps, so that sums stay within 64 bits.
_MOST_STEPS = 2**31
# Shifted solves on the upper half of each contour; the lower half mirrors it.
_NODES = 8
# Eigenvalues that one interval may hold, unless they are too close to separate.
_PER_INTERVAL = 4


def n_above(m: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: its positive pivots."""
    a, above = m - shift * np.eye(len(m)), 0
    least = np.finfo(float).eps * max(np.abs(a).max(), np.finfo(float).tiny)
    while len(a):
        p = np.abs(np.diag(a)).argmax()
        a[[0, p]] = a[[p, 0]]
        a[:, [0, p]] = a[:, [p, 0]]
        pivot = a[0, 0] if abs(a[0, 0]) > least else least
        above += pivot > 0
        a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:]) / pivot
    return int(above)


def _in_interval(m: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``expected`` eigenvalues between ``low`` and ``high``."""
    size, center, radius = len(m), (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(_NODES) + 0.5) / _NODES
    steps = radius * np.exp(1j * angles)
    solves = [step * np.linalg.inv((center + step) * np.eye(size) - m) for step in steps]
    projector = np.real(sum(solves)) / _NODES
    found = np.random.default_rng(1).standard_normal((size, min(size, 2 * expected + 8)))
    before = np.inf
    for _ in range(100):
        basis, _ = np.linalg.qr(projector @ found)
        values, turn = np.linalg.eigh(basis.T @ m @ basis)
        found = basis @ turn
        inside = np.argsort(np.abs(values - center))[:expected]
        error = np.linalg.norm(m @ found[:, inside] - found[:, inside] * values[inside], axis=0).max()
        # Rounding stops the error from falling further.
        if error <= 1e-13 * np.abs(m).max() or (error < 1e-9 * np.abs(m).max() and error > before / 2):
            return found[:, inside]
        before = error
    raise ArithmeticError(f"the eigenvectors between {low} and {high} were not found")


def largest_eigenpairs(m: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` largest eigenvalues above 0 of a covariance matrix, falling, and their eigenvectors."""
    scale = float(np.trace(m))
    if not scale > 0:
        return np.empty(0), np.empty((len(m), 0))
    near = 1e-13 * scale
    low, high = 1e-12 * scale, scale * (1 + 1e-9)
    if n_above(m, low) > top:
        a, b = low, high
        while b - a > near and n_above(m, a) != top:
            middle = (a + b) / 2
            a, b = (middle, b) if n_above(m, middle) >= top else (a, middle)
        low = a
    vectors, todo = [], [(low, high)]
    while todo:
        a, b = todo.pop()
        inside = n_above(m, a) - n_above(m, b)
        if inside > _PER_INTERVAL and b - a > near:
            todo += [(a, (a + b) / 2), ((a + b) / 2, b)]
        elif inside:
            vectors.append(_in_interval(m, a, b, inside))
    basis, _ = np.linalg.qr(np.hstack(vectors))
    values, turn = np.linalg.eigh(basis.T @ m @ basis)
    if len(values) != n_above(m, low):
        raise ArithmeticError("eigenvalues are missing")
    order = np.argsort(-values)[:top]
    return values[order], (basis @ turn)[:, order]


def _summed(rows: DataFrame, column: str, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``terms`` gives for each batch of a column of equally long lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(matrix(batch.column(0), kind)).reshape(-1)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    sql_type = {"int64": "long", "float64": "double"}[kind]
    cells = rows.select(column).mapInArrow(run, f"cell long, value {sql_type}")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    return sums.column(1).to_numpy()


def _covariance(rows: DataFrame, column: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of a list column with divisor ``n``, centred before multiplying."""
    products = _summed(rows, column, lambda x: (x - mean).T @ (x - mean), "float64")
    return products.reshape(len(mean), len(mean)) / n


def whitened(vectors: DataFrame, top: int = 8) -> DataFrame:
    """Up to ``top`` rows for each row (``vec_id``, ``embedding``): its whitened components.

    Entries become whole numbers ``x = floor(1024 * entry) + 100000``. Columns:
    ``vec_id``; ``component``, from 1 by falling variance; ``n``, the number of
    vectors; ``deviation``, the sum of ``(n * x - S) ** 2`` over the entries with
    their totals ``S``, null beyond 64 bits; ``whitened``; ``explained``, the
    component's share of all variance; ``identity_error``, how far the whitened
    covariance is from the identity anywhere.

    Vectors that are null or hold null or non-finite entries are left out.
    Missing last entries of shorter vectors count as 0. Repeated rows and null
    ids count like any others. Components without variance are left out, so a
    table of equal vectors gives no rows, like an empty one.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(finite)
    n, size = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if not n or not size:
        return nothing
    entry = lambda i: F.coalesce(F.get("embedding", i).cast("double"), F.lit(0.0)) * STEPS
    whole = lambda i: F.floor(F.greatest(F.lit(-_MOST_STEPS), F.least(F.lit(_MOST_STEPS), entry(i)))).cast("long") + ZERO
    rows = usable.select("vec_id", F.transform(F.sequence(F.lit(0), F.lit(size - 1)), whole).alias("x"))

    totals = _summed(rows, "x", lambda x: x.sum(axis=0), "int64")
    covariance = _covariance(rows, "x", n, totals / n)
    values, components = largest_eigenpairs(covariance, top)
    if not len(values):
        return nothing

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), "int64")
            apart = n * x - totals
            if (np.square(apart.astype(float)).sum(axis=1) < 2.0**62).all():
                deviation = pa.array(np.square(apart).sum(axis=1))
            else:
                exact = [sum(int(a) ** 2 for a in row) for row in apart]
                deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
            scaled = (x - totals / n) @ components / np.sqrt(values)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(scaled.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], names=["vec_id", "deviation", "whitened"])

    out = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
    out = materialize(out, "whitened")
    mean = _summed(out, "whitened", lambda w: w.sum(axis=0), "float64") / n
    error = np.abs(_covariance(out, "whitened", n, mean) - np.eye(len(values))).max()
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings``."""
    return whitened(table(spark, folder, "embeddings"))

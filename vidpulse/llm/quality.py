"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few shares and averages. The model adds up one number
per feature, looked up by the feature's bin, and one per pair of interacting
features. These tables are learned by boosting small trees on one feature (or
one pair) at a time, in turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.llm.arrays import text_slices, word_hashes
from vidpulse.llm.storage import table
from vidpulse.session import ship_package

# Character classes that are counted; other bytes belong to letters outside ASCII.
_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789",
    "space": " \t", "line": "\n\r", "stop": ".,;:", "shout": "!?", "bar": "|", "symbol": "#$%&*@^~+=<>\\/_",
    "quote": "\"'`()[]{}-",
}
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _k, _chars in enumerate(_CLASSES.values()):
    _CLASS[list(_chars.encode())] = _k


N_FEATURES = 12


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each of the texts that ``text_slices`` gives; an empty one has zeros."""
    kinds, sizes = len(_CLASSES) + 1, np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)) * kinds, sizes)
    count = np.bincount(row + _CLASS[data], minlength=len(sizes) * kinds)
    count = count.reshape(-1, kinds).astype(float)
    hashes, bounds = word_hashes(data, offsets)
    words = np.diff(bounds).astype(float)
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    by_name = dict(zip([*_CLASSES, "other"], count.T, strict=True))
    some, letters = np.maximum(words, 1), np.maximum(by_name["upper"] + by_name["lower"], 1)
    return np.stack(
        [
            np.log1p(words),
            (sizes - by_name["space"] - by_name["line"]) / some,
            by_name["upper"] / letters,
            by_name["other"] / np.maximum(sizes, 1),
            np.array(distinct) / some,
            *(by_name[k] / some for k in ("digit", "line", "stop", "shout", "bar", "symbol", "quote")),
        ],
        axis=1,
    )


class AdditiveModel:
    """Lookup tables per feature and per pair of features, added up to a log-odds score."""

    def __init__(self, bins: int = 32, pairs: int = 6, rounds: int = 150, rate: float = 0.1) -> None:
        self.bins, self.n_pairs, self.rounds, self.rate = bins, pairs, rounds, rate

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T, strict=True)])

    @staticmethod
    def _halves(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
        """Best cut of a run of bins by the gain of a Newton step; 0 for none."""
        left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left**2 / (weight + 1) + (g.sum() - left) ** 2 / (h.sum() - weight + 1)
        gain[(weight < 0.5) | (h.sum() - weight < 0.5)] = -1
        if not len(gain) or gain.max() <= g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            return 0, 0.0
        return int(gain.argmax()) + 1, float(gain.max() - g.sum() ** 2 / (h.sum() + 1))

    def _tree(self, g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
        """Steps per bin of a tree of up to four leaves on one feature."""
        cut = self._halves(g, h)[0] if depth else 0
        if not cut:
            return np.full(len(g), g.sum() / (h.sum() + 1))
        return np.concatenate([self._tree(g[:cut], h[:cut], depth - 1), self._tree(g[cut:], h[cut:], depth - 1)])

    def _pair_tree(self, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
        """Steps per cell of a tree that cuts one feature, then the other on either side."""
        best, most = np.zeros_like(g), 0.0
        for a, b, flip in ((g, h, False), (g.T, h.T, True)):
            for cut in range(2, len(a), 3):
                step, gain = np.empty_like(a), 0.0
                for part in (slice(0, cut), slice(cut, None)):
                    gp, hp = a[part].sum(0), b[part].sum(0)
                    step[part] = self._tree(gp, hp, 1)
                    gain += float((step[part][0] * gp).sum())
                if gain > most:
                    best, most = (step.T if flip else step), gain
        return best, most

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features and 0/1 labels; with one label only, the score is constant."""
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, quantiles)) if len(c) else np.empty(0) for c in x.T]
        at, n = self._bin(x), self.bins + 1
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.single = np.zeros((len(at), n))
        self.pairs, self.double = [], np.zeros((0, n, n))
        if len(np.unique(y)) < 2:
            return self
        score = np.full(len(y), self.base)

        def slopes(cell, size):
            p = 1 / (1 + np.exp(-score))
            return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

        for _ in range(self.rounds):
            for k, cell in enumerate(at):
                step = self.rate * self._tree(*slopes(cell, n))
                self.single[k] += step
                score += step[cell]
        cells = {(a, b): at[a] * n + at[b] for a, b in combinations(range(len(at)), 2)}
        square = lambda cell: [s.reshape(n, n) for s in slopes(cell, n * n)]
        gains = {pair: self._pair_tree(*square(cell))[1] for pair, cell in cells.items()}
        self.pairs = sorted(gains, key=lambda p: -gains[p])[: self.n_pairs]
        self.double = np.zeros((len(self.pairs), n, n))
        for _ in range(self.rounds // 5):
            for k, pair in enumerate(self.pairs):
                step = self.rate * self._pair_tree(*square(cells[pair]))[0]
                self.double[k] += step
                score += step.ravel()[cells[pair]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at, total = self._bin(x), np.full(len(x), self.base)
        for steps, cell in zip(self.single, at, strict=True):
            total += steps[cell]
        for steps, (a, b) in zip(self.double, self.pairs, strict=True):
            total += steps[at[a], at[b]]
        return 1 / (1 + np.exp(-total))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id in decimal, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> AdditiveModel:
    """Fit a model to labelled documents that are not held out.

    Uses at most ``max_rows`` labels, drawn by a hash of doc_id. Null labels
    count for nothing; of several labels of one document the smallest counts.
    Without any labelled document every text scores 0.5.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                x = features(data, offsets)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], rows], names=["quality", "x"])

    ship_package(docs.sparkSession)
    # The labels are bounded by max_rows, so they fit a broadcast.
    rows = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("double"), "text")
        .mapInArrow(run, "quality double, x array<double>")
        .toArrow()
    )
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(rows), N_FEATURES)
    order = np.lexsort([*x.T, rows.column("quality").to_numpy()])  # the same model however rows arrive
    return AdditiveModel().fit(x[order], rows.column("quality").to_numpy()[order])


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good; a column of that name is replaced.

    Whole texts are scored. Null and empty texts get the score of a text without words.
    """
    kept = docs.drop("score")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(at)):
                score = pa.array(model.score(features(data, offsets)))
                columns = [c[row:end] for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, score], names=[*batch.schema.names, "score"])

    ship_package(docs.sparkSession)
    return kept.mapInArrow(run, StructType(list(kept.schema)).add("score", "double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` of those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, table(spark, folder, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the letters of its words, given up to three letters
before. All models share sorted arrays of hashed letter runs, with one column a
language. A text gets the language under which it has the lowest cross-entropy
per letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.arrays import mix
from vidpulse.llm.quality import held_out
from vidpulse.llm.storage import table
from vidpulse.session import ship_package

ORDER, END = 4, 1  # letters in a run; the sign after a word's last letter (0 stands before the first)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_letters = None


def _words(texts: list[str | None], max_chars: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words of slices of texts.

    Yields first row, end row, padded letter runs (one row a letter or word
    end), the bounds of each distinct word in them, the distinct word of every
    word in the texts, and the bounds of each text's words.
    """
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    row = 0
    while row < len(texts):
        end, chars = row, 0
        while end < len(texts) and (end == row or chars + len(texts[end] or "") <= max_chars):
            chars += len(texts[end] or "")
            end += 1
        joined = "\0".join((t or "").replace("\0", " ") for t in texts[row:end]).lower()
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _letters[code]
        edge = np.diff(np.concatenate([[0], letter.view(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        texts_at = np.concatenate([[0], np.flatnonzero(code == 0) + 1, [len(code) + 1]])
        bounds = np.searchsorted(first, texts_at)
        if len(first):
            size = last - first
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            spread = mix(code[np.repeat(first, size) + place].astype(np.uint64) + _BASE * (place + 1).astype(np.uint64))
            hashes = np.add.reduceat(spread, np.cumsum(size) - size)
            _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
            first, size = first[sample], size[sample]
            width = size + 1
            start = np.cumsum(width) - width
            place = np.arange(width.sum()) - np.repeat(start, width)
            at = np.repeat(first, width) + place
            runs = np.zeros((len(at), ORDER), dtype=np.uint32)
            for back in range(ORDER):
                inside = place >= back
                runs[inside, ORDER - 1 - back] = code[np.minimum(at[inside] - back, len(code) - 1)]
            runs[start + size, ORDER - 1] = END
            yield row, end, runs, np.append(start, len(at)), word.ravel(), bounds
        else:
            none = np.empty(0, dtype=np.int64)
            yield row, end, np.zeros((0, ORDER), np.uint32), np.zeros(1, np.int64), none, bounds
        row = end


def _hash(runs: np.ndarray) -> np.ndarray:
    h = np.full(len(runs), runs.shape[1], dtype=np.uint64)
    for column in runs.T:
        h = mix(h * _BASE + column.astype(np.uint64))
    return h


class LetterModels:
    """Smoothed letter probabilities of several languages."""

    def __init__(self, languages: list[str], language: np.ndarray, runs: np.ndarray, count: np.ndarray) -> None:
        """From how often each language has each run of ``ORDER`` letters."""
        self.languages, n = languages, len(languages)
        self.alphabet = len(np.unique(runs[:, -1])) + 1
        levels = [(language, runs, count.astype(float))]
        for _ in range(ORDER - 1):  # shorter runs count in how many longer ones they end
            language, runs, _ = levels[0]
            keys = np.unique(np.column_stack([language, runs[:, 1:]]), axis=0, return_counts=True)
            levels.insert(0, (keys[0][:, 0], keys[0][:, 1:], keys[1].astype(float)))
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.passed: list[tuple[np.ndarray, np.ndarray]] = []
        for language, runs, count in levels:
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
            keys, sample, cell = np.unique(_hash(runs), return_index=True, return_inverse=True)
            contexts, context = np.unique(_hash(runs[:, :-1]), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), n))
            np.add.at(total, (context, language), count)
            np.add.at(kinds, (context, language), 1)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.zeros((len(keys), n))
            own[cell, language] = count - discount
            at = context[sample]
            shorter = np.exp(self._log(runs[sample][:, 1:]))
            chance = own / np.maximum(total[at], 1) + left[at] * shorter
            self.passed.append((contexts, np.log(left)))
            self.found.append((keys, np.log(chance)))

    def _log(self, runs: np.ndarray) -> np.ndarray:
        """Log probability of each run's last letter after the others, one column a language."""
        if not runs.shape[1]:
            return np.full((len(runs), len(self.languages)), -np.log(self.alphabet))
        level = runs.shape[1] - 1
        (keys, logs), (contexts, left) = self.found[level], self.passed[level]
        h = _hash(runs)
        at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
        out, new = logs[at], np.flatnonzero(keys[at] != h)
        if len(new):
            h = _hash(runs[new, :-1])
            at = np.minimum(np.searchsorted(contexts, h), len(contexts) - 1)
            out[new] = self._log(runs[new, 1:]) + np.where((contexts[at] == h)[:, None], left[at], 0)
        return out

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per letter of each text in each language; NaN without letters."""
        made = []
        for _, _, runs, starts, word, bounds in _words(texts):
            total = np.zeros((len(bounds) - 1, len(self.languages) + 1))
            if len(word):
                logs = np.add.reduceat(self._log(runs), starts[:-1])
                logs = np.column_stack([logs, np.diff(starts)])
                some = np.flatnonzero(np.diff(bounds))
                total[some] = np.add.reduceat(logs[word], bounds[some])
            with np.errstate(invalid="ignore"):
                made.append(-total[:, :-1] / total[:, -1:])
        return np.concatenate(made) if made else np.empty((0, len(self.languages)))


def train(docs: DataFrame) -> LetterModels | None:
    """Learn the languages of ``docs`` (``doc_id``, ``lang``, ``text``); None if there is none.

    Each language learns from the whole texts of all its documents. Only the counts
    of distinct letter runs reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null")
    languages = [r["lang"] for r in labelled.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for k, name in enumerate(languages):
                for _, _, runs, starts, word, _ in _words(batch.column(1).filter(pa.array(names == name)).to_pylist()):
                    times = np.repeat(np.bincount(word, minlength=len(starts) - 1), np.diff(starts))
                    keys, cell = np.unique(runs, axis=0, return_inverse=True)
                    count = np.bincount(cell.ravel(), times, len(keys)).astype(np.int64)
                    columns = [np.full(len(keys), k), *keys.T, count]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c.astype(np.int64)) for c in columns], names=["k", "a", "b", "c", "d", "n"]
                    )

    ship_package(docs.sparkSession)
    counts = (
        labelled.select("lang", "text")
        .mapInArrow(run, "k long, a long, b long, c long, d long, n long")
        .groupBy("k", "a", "b", "c", "d")
        .agg(F.sum("n").alias("n"))
        .orderBy("k", "a", "b", "c", "d")
        .toArrow()
    )
    k, a, b, c, d, n = (column.to_numpy() for column in counts.columns)
    if not len(k):
        return None
    return LetterModels(languages, k, np.column_stack([a, b, c, d]).astype(np.uint32), n)


def identify(docs: DataFrame, models: LetterModels | None, reject_above: float | None = None) -> DataFrame:
    """Language of each document (``doc_id``, ``text``): ``lang_pred``, ``score``, ``entropy``.

    ``score`` is the best language's share of exp(-10 * entropy) over all
    languages. Every row gives one, repeated ones too, and other columns are
    left out; an empty table gives an empty result. Null texts and texts without letters are ``und`` with score 0, and
    so are texts whose entropy (nats a letter) exceeds ``reject_above``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(models.languages if models else []), "und"], dtype=object)
        for batch in batches:
            if models:
                entropy = models.entropies(batch.column(1).to_pylist())
            else:
                entropy = np.full((batch.num_rows, 1), np.nan)
            known = ~np.isnan(entropy[:, 0])
            entropy = np.where(known[:, None], entropy, np.inf)
            best, least = entropy.argmin(axis=1), entropy.min(axis=1)
            if reject_above is not None:
                known &= least <= reject_above
            score = np.zeros(len(best))
            score[known] = 1 / np.exp(-10 * (entropy[known] - least[known, None])).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    pa.array(score),
                    pa.array(least, mask=np.isinf(least)),
                ],
                names=["doc_id", "lang_pred", "score", "entropy"],
            )

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, entropy double"
    )


def calibrate(docs: DataFrame, models: LetterModels, share: float = 0.999) -> float:
    """The ``reject_above`` under which ``share`` of documents in known languages keep their language.

    Measured on all of ``docs``; 0 if none has a letter.
    """
    found = identify(docs, models).approxQuantile("entropy", [share], 0.0001)
    return found[0] if found else 0.0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from those not held out.

    ``rejected`` marks texts that fit no learned language well, and those without letters.
    """
    docs = table(spark, folder, "documents")
    models = train(docs.where(~held_out()))
    highest = calibrate(docs.where(~held_out()), models) if models else 0.0
    return identify(docs, models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score",
        F.coalesce(F.col("entropy") > highest, F.lit(True)).alias("rejected"),
    )

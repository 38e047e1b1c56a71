"""Delete passages of whole lines that an earlier document already has.

Every line becomes a number. Prefix doubling then ranks the suffixes of all
line sequences by their first 1, 2, 4, ... lines, which sorts them as a suffix
array does; suffixes whose rank nobody shares drop out. Suffixes that agree on
their next lines form an interval of the array with that common prefix. Of each
interval, the first copy in the order of documents stays and the others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.arrays import mix, text_slices, word_hashes
from vidpulse.llm.storage import materialize, table
from vidpulse.session import ship_package

_LINE = "doc_id long, text_hash long, line int, value long, forward int, backward int"


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row a line: its hash, and how many lines from it on (or up to it) hold ``min_words`` words.

    That number is 0 where the document has too few words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(2)):
                # Line feeds and document ends close a line.
                feeds = np.flatnonzero(data == 10)
                doc_of_feed = np.searchsorted(offsets, feeds, side="right") - 1
                n_lines = np.bincount(doc_of_feed, minlength=end - row) + 1
                starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
                first = np.cumsum(n_lines) - n_lines
                hashes, bounds = word_hashes(data, np.append(starts, len(data)))
                sizes, words = np.diff(np.append(starts, len(data))), np.diff(bounds)
                doc = np.repeat(np.arange(end - row), n_lines)
                place = np.arange(len(starts)) - first[doc]
                # A line's number covers its bytes, not only its words.
                byte = mix(data.astype(np.uint64) + np.uint64(1))
                at = np.arange(len(data)) - np.repeat(starts, sizes)
                spread = np.append(mix(byte + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0))
                spread[feeds] = 0  # the line feed is no part of its line
                value = np.where(sizes > 0, np.add.reduceat(spread, np.minimum(starts, len(data))), 0)
                value = mix(value.astype(np.uint64)) >> np.uint64(1)
                total = np.append(0, np.cumsum(words))
                stop = np.searchsorted(total, total[:-1] + min_words)  # first end with enough words
                forward = np.where(stop <= (first + n_lines)[doc], stop - np.arange(len(starts)), 0)
                begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
                enough = (total[1:] >= min_words) & (begin >= first[doc])
                backward = np.where(enough, np.arange(len(starts)) + 1 - begin, 0)
                ids, keys = batch.column(0)[row:end], batch.column(1)[row:end]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(doc)), keys.take(pa.array(doc)), pa.array(place.astype(np.int32)),
                        pa.array(value.astype(np.int64)), pa.array(forward.astype(np.int32)),
                        pa.array(backward.astype(np.int32)),
                    ],
                    names=[c.split()[0] for c in _LINE.split(", ")],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, _LINE)


def _ranked(pairs: DataFrame) -> DataFrame:
    """Replace (``a``, ``b``) by a ``rank`` of the same order, shared by two suffixes at least."""
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    ranks = materialize(shared.orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return pairs.join(ranks, ["a", "b"]).select("doc_id", "text_hash", "line", "rank")


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines (``doc_id``, ``text_hash``, ``lines``) that repeat an earlier passage.

    A passage is a run of lines of one document with ``min_words`` words or
    more. ``lines`` lists the numbers (from 0) of all lines in passages that
    occur earlier: in a smaller doc_id, or further up in the same document.
    """
    ship_package(docs.sparkSession)
    doc = ["doc_id", "text_hash"]
    lines = materialize(_lines(docs, min_words).where("doc_id is not null"), "lines")
    common = lines.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    lines = materialize(lines.join(common, "value").dropDuplicates([*doc, "line"]), "common-lines")
    wanted = (
        lines.select(*doc, F.col("line").alias("begin"), F.col("forward").alias("size"))
        .union(lines.select(*doc, (F.col("line") - F.col("backward") + 1).alias("begin"), F.col("backward").alias("size")))
        .where("size > 0")
        .distinct()
    )
    wanted = materialize(wanted.withColumn("level", F.floor(F.log2("size") + 1e-9).cast("int")), "passages")
    top = wanted.agg(F.max("level")).first()[0]
    rank = lines.select(*doc, "line", F.col("value").alias("rank"))
    later = None
    for level in range((-1 if top is None else top) + 1):
        span = 1 << level
        if level:
            ahead = rank.select(*doc, (F.col("line") - span // 2).alias("line"), F.col("rank").alias("b"))
            pairs = rank.withColumnRenamed("rank", "a").join(ahead, [*doc, "line"])
            rank = materialize(_ranked(pairs), "suffix-ranks")
        # Two ranks of 2**level lines cover any passage of up to twice as many.
        head = rank.select(*doc, F.col("line").alias("begin"), F.col("rank").alias("a"))
        tail = rank.select(*doc, F.col("line").alias("last"), F.col("rank").alias("b"))
        runs = (
            wanted.where(F.col("level") == level)
            .withColumn("last", F.col("begin") + F.col("size") - span)
            .join(head, [*doc, "begin"])
            .join(tail, [*doc, "last"])
            .select(*doc, "begin", "size", "a", "b")
        )
        first = runs.groupBy("a", "b", "size").agg(F.min(F.struct(*doc, "begin")).alias("first"))
        copy = F.struct(*doc, "begin") != F.col("first")
        # A copy that overlaps the first one goes only from where that ends.
        same = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
        begin = F.when(same, F.greatest("begin", F.col("first.begin") + F.col("size"))).otherwise(F.col("begin"))
        gone = runs.join(first, ["a", "b", "size"]).where(copy).select(
            *doc, F.explode(F.sequence(begin, F.col("begin") + F.col("size") - 1)).alias("line")
        )
        gone = materialize(gone.distinct(), "repeated-lines")
        later = gone if later is None else later.union(gone)
    if later is None:
        return lines.select(*doc, F.array("line").alias("lines")).limit(0)
    return later.groupBy(*doc).agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents (``doc_id``, ``text``, any others) without passages that came before.

    Adds ``n_removed``, the number of lines deleted; a column of that name is
    replaced. Passages are runs of whole lines with ``min_words`` words or more;
    see ``repeated_lines``. Their first copy stays, in the order of doc_id. A
    text can end up empty; none is dropped.

    Null and short texts stay as they are, and so do rows without a doc_id.
    Rows that repeat both doc_id and text are one document: each gets the same
    result. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, min_words).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "lines")
    removed = gone["lines"]
    left = F.filter(F.split(docs["text"], "\n", -1), lambda _, i: ~F.array_contains(removed, i))
    text = F.when(removed.isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    same = (docs["doc_id"] == gone["d"]) & (F.xxhash64(docs["text"]) == gone["h"])
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "n_removed"]
    n_removed = F.when(removed.isNull(), 0).otherwise(F.size(removed)).alias("n_removed")
    return docs.join(gone, same, "left").select(*columns, n_removed)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without repeated passages: ``doc_id``, ``text``, ``n_removed``."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))

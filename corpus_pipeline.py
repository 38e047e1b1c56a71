"""From raw documents to a tokenized training mix.

``run`` applies the stages one after the other to the ``documents`` table. Each
stage takes (spark, docs, folder of tables), and its result is written and read
again before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import byte_pairs, mixing, near_duplicates, quality, repeated_lines
from vidpulse.llm.storage import materialize, table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the ``labels`` table, does not reject."""
    model = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality.with_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left without any text go."""
    cut = repeated_lines.without_repeated_lines(docs)
    left = cut.where("n_removed = 0 or text rlike '[^\\\\s]'")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: sources at their target weights, documents repeated up to three times."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, confirmed by decoding them again: ``doc_id``, ``source``, ``ids``, ``n_tokens``."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_pairs.round_trip(docs.select("doc_id", "source", "text"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("text and tokens differ")))
    return tokens.select("doc_id", "source", checked.alias("ids"), "n_tokens")


STAGES = [
    ("quality", keep_good_text),
    ("repeated_lines", drop_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs

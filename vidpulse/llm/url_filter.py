"""Allow or block URLs: by rules where one fits, else by which URLs they resemble.

Two character models learn from the URLs that the rules decide, one from the
allowed and one from the blocked. Each gives a character's chance after the
longest context it has seen, up to three characters, mixed with the chances
after shorter ones. A URL's score is the difference of its two log-likelihoods
a character; the score that separates held-out URLs best is the threshold.

Both models become one table of ``SYMBOLS ** ORDER`` log ratios, however many
URLs they learn from: that bounds what is broadcast to the tasks that score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.storage import materialize, table

# Characters that the models tell apart; digits count as 0, and all others are one more symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-?"
SYMBOLS = len(ALPHABET) + 1
# Characters a table entry spans: one and the three before it.
ORDER = 4
# One in this many labelled URLs is kept from the models to find the threshold.
HELD_OUT = 5

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


@dataclass
class UrlModel:
    """The log ratio of every ``gram`` and the score from which a URL is allowed."""

    ratios: DataFrame
    threshold: float


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def by_rules(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule ``host/path`` fits that host and its subdomains where the path
    begins like the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row a character of each ``url``: the number (``gram``) that it and the three before it form."""
    plain = F.regexp_replace(F.translate(F.lower("url"), "123456789", "0" * 9), f"[^{re.escape(ALPHABET)}]", "_")
    # Bytes, unlike characters, are found at once by their place in a long text.
    letters = F.concat(F.lit("_" * (ORDER - 1)), plain).cast("binary")
    places = F.explode(F.sequence(F.lit(1), F.length("letters") - ORDER + 1))
    rows = urls.where("url <> ''").select(*keep, letters.alias("letters")).select(*keep, "letters", places.alias("place"))
    gram = F.lit(0)
    for k in range(ORDER):
        letter = F.substring("letters", F.col("place") + k, F.lit(1)).cast("string")
        gram = gram * SYMBOLS + F.instr(F.lit(ALPHABET), letter)
    return rows.select(*keep, gram.alias("gram"))


def _log_ratios(labelled: DataFrame) -> DataFrame:
    """The log ratio of both models for every gram, from rows with ``url`` and ``verdict``."""
    counts = materialize(
        _grams(labelled, "verdict")
        .groupBy("gram")
        .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")),
        "url-grams",
    )
    sides, known = ("allow", "block"), None
    for length in range(1, ORDER + 1):
        every = labelled.sparkSession.range(SYMBOLS**length).withColumnRenamed("id", "gram")
        ending = counts.groupBy((F.col("gram") % SYMBOLS**length).alias("gram")).agg(*[F.sum(s).alias(s) for s in sides])
        level = every.join(ending, "gram", "left").fillna(0)
        if known is None:
            level = level.withColumns({f"p_{s}": F.lit(1 / SYMBOLS) for s in sides})
        else:
            level = level.withColumn("shorter", F.col("gram") % SYMBOLS ** (length - 1)).join(known, "shorter")
        context = Window.partitionBy(F.floor(F.col("gram") / SYMBOLS))
        chances = []
        for s in sides:
            # The more kinds of characters follow a context, the more the shorter context counts.
            kinds, total = F.count_if(F.col(s) > 0).over(context), F.sum(s).over(context)
            mixed = (F.col(s) + kinds * F.col(f"p_{s}")) / (total + kinds)
            chances.append(F.when(total > 0, mixed).otherwise(F.col(f"p_{s}")).alias(f"p_{s}"))
        known = level.select(F.col("gram").alias("shorter"), *chances)
    return materialize(known.select(F.col("shorter").alias("gram"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")), "url-model")


def _url_keys(url: Column) -> list[Column]:
    """Two hashes that stand for a URL: keys as short for a very long one."""
    return [F.xxhash64(url).alias("key_a"), F.hash(url).alias("key_b")]


def _scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """The mean log ratio (``score``) of the characters of each distinct ``url``, by its keys."""
    grams = _grams(urls.select("url").distinct().select("url", *_url_keys(F.col("url"))), "key_a", "key_b")
    return grams.join(F.broadcast(ratios), "gram").groupBy("key_a", "key_b").agg(F.avg("ratio").alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the smallest sum of both error shares.

    It lies midway between the scores on both sides. Scores are counted in steps of 0.01 between -20 and 20. Without URLs of
    both kinds it is 0.
    """
    step = F.greatest(F.lit(-2000), F.least(F.lit(2000), F.floor(F.col("score") * 100)))
    steps = scored.groupBy(step.alias("step")).agg(
        *[F.sum(F.when(F.col("verdict") == s, F.col("n")).otherwise(0)).alias(s) for s in ("allow", "block")]
    )
    everything, below = Window.partitionBy(), Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    lost = F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(everything)
    caught = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(everything)
    both = steps.withColumns({"n_allow": F.sum("allow").over(everything), "n_block": F.sum("block").over(everything)})
    best = (
        both.where("n_allow > 0 and n_block > 0")
        .select(((F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step")) / 200).alias("cut"), (lost - caught).alias("loss"))
        .orderBy("loss", F.abs("cut"), "cut")
        .first()
    )
    return best["cut"] if best else 0.0


def train(urls: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> UrlModel:
    """Learn from all ``url`` values that a rule allows or blocks; repeated ones count each time."""
    _, verdict = by_rules(host_of(F.col("url")), path_of(F.col("url")), rules)
    labelled = urls.select("url", verdict.alias("verdict")).where("verdict is not null")
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    ratios = _log_ratios(labelled.where(~held_out))
    rest = labelled.where(held_out).groupBy("url", "verdict").agg(F.count("*").alias("n"))
    scored = rest.select("*", *_url_keys(F.col("url"))).join(_scores(rest, ratios), ["key_a", "key_b"])
    return UrlModel(ratios, _threshold(scored))


def judged(urls: DataFrame, model: UrlModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to rows with a ``url``.

    ``verdict`` is the rule's, or where none fits ``allow`` from the model's
    threshold on, else ``block``. Columns of these names are replaced; all
    others and every row stay, repeated ones too. A null url, or one without
    ``://``, has an empty host and path; a null or empty one scores 0.
    """
    scores = materialize(_scores(urls, model.ratios), "url-scores")
    host, path = host_of(urls["url"]), path_of(urls["url"])
    rule, verdict = by_rules(host, path, rules)
    score = F.coalesce(scores["score"], F.lit(0.0))
    own = F.when(score >= model.threshold, "allow").otherwise("block")
    added = {"host": host, "path": path, "rule": rule, "score": score, "verdict": F.coalesce(verdict, own)}
    kept = [urls[c] for c in urls.columns if c not in added]
    key_a, key_b = _url_keys(urls["url"])
    same = (key_a == scores["key_a"]) & (key_b == scores["key_b"])
    return urls.join(scores, same, "left").select(
        *kept, *[column.alias(name) for name, column in added.items()]
    )


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` with their URL's verdict: ``page_id, host, path, rule, verdict, score``."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judged(pages, train(pages)).select("page_id", "host", "path", "rule", "verdict", "score")

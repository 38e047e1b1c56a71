"""Rules against a plain reading of URLs, and what the models learn on made-up URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from vidpulse.llm import url_filter


def _plain(url):
    """Host, path and rule of a URL, read step by step."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for decision, rule in url_filter.RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule, decision))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "HTTP://A.ExAmple.ORG/es/1", "http://example.org", "http://example.org/",
        "http://example.org?x=/es/", "http://xexample.org/es/1", "http://example.org/en/12", "http://a.com/fr/#/de/",
        "http://com/de/", "http://a.com/de", "http://É.com/de/1?u=http://b.org/", "x\n://b.org/\n?", "http://a.net/fr/" + "long/" * 3000,
    ]
    rows = [(i, u, "extra") for i, u in enumerate(urls * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judged(pages, url_filter.train(pages)).collect()}
    assert len(got) == len(rows)
    for i, url, _ in rows:
        host, path, rule, decision = _plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ("allow", "block") and decision in (None, got[i].verdict)


def _chances(urls, symbol):
    """Chance of a character after a context, from plain counts."""
    after = defaultdict(Counter)
    for url in urls:
        text = [0] * 3 + [symbol(c) for c in url]
        for i in range(3, len(text)):
            for k in range(4):
                after[tuple(text[i - k : i])][text[i]] += 1

    def chance(context, c):
        shorter = chance(context[1:], c) if context else 1 / url_filter.SYMBOLS
        seen = after.get(context)
        return (seen[c] + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    return chance


def test_scores_equal_plain_models(spark):
    rng = random.Random(1)
    make = lambda kind: f"http://{kind}{rng.randrange(99)}.example.{rng.choice(['net', 'org'])}/{kind}-{rng.choice('abc')}?q"
    allowed, blocked = ([make(k) for _ in range(60)] for k in ("news", "bets"))
    rows = [(u, "allow") for u in allowed] + [(u, "block") for u in blocked]
    ratios = url_filter._log_ratios(spark.createDataFrame(rows, "url string, verdict string"))
    symbol = lambda c: url_filter.ALPHABET.find("0" if c.isdigit() else c.lower()) + 1
    allow, block = _chances(allowed, symbol), _chances(blocked, symbol)
    texts = ["http://news1.example.org/", "x", "bets_É", allowed[0]]
    frame = spark.createDataFrame([(t,) for t in texts], "url string")
    scores = url_filter._scores(frame, ratios)
    keyed = frame.select("url", *url_filter._url_keys(frame["url"]))
    for url, score in keyed.join(scores, ["key_a", "key_b"]).select("url", "score").collect():
        codes = [0] * 3 + [symbol(c) for c in url]
        each = [math.log(allow(tuple(codes[i - 3 : i]), codes[i]) / block(tuple(codes[i - 3 : i]), codes[i])) for i in range(3, len(codes))]
        assert score == pytest.approx(sum(each) / len(each), rel=1e-9)


def test_unruled_urls_follow_what_they_resemble(spark):
    rules = (("allow", "good.org/"), ("block", "bad.org/"))
    page = lambda host, kind, i: f"http://{host}/{kind}/{i}.html"
    known = [page("good.org", "library", i) for i in range(200)] + [page("bad.org", "casino", i) for i in range(200)]
    pages = spark.createDataFrame([(u,) for u in known], "url string")
    model = url_filter.train(pages, rules)
    new = spark.createDataFrame([(page("new.net", k, i), k) for i in range(50) for k in ("library", "casino")], "url string, kind string")
    counts = {(r.kind, r.verdict): r["count"] for r in url_filter.judged(new, model, rules).groupBy("kind", "verdict").count().collect()}
    assert counts == {("library", "allow"): 50, ("casino", "block"): 50}
    empty = pages.limit(0)
    assert url_filter.judged(empty, url_filter.train(empty)).count() == 0

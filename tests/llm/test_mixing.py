from collections import Counter, defaultdict

import pytest

from vidpulse.llm.mixing import mixed, mixing_plan


def targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share the total by weight, capping source after source until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_sources_come_near_their_targets(spark):
    # Texts made up for the test: one source with most words, some with very few.
    rows = [(i, "big" if i % 2 else f"s{i % 14}", "w " * (i % 50)) for i in range(3000)]
    rows += [(9000, None, "a b c"), (9001, None, None), (9002, "empty", ""), (5, "big", rows[5][2]), (5, "big", "other text")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, copies int")
    plan = mixing_plan(docs).collect()
    assert sum(r["n_rows"] for r in plan) == len(rows)
    sizes = defaultdict(int)
    for _, s, t in rows:
        sizes[s] += len((t or "").split())
    want, taken = targets(sizes), Counter()
    for r in plan:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] in {k * r["size"] for k in range(4)}
        taken[r["source"]] += r["taken"] * r["n_rows"]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 100, s
    again = mixing_plan(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    out = mixed(docs)
    assert out.columns == docs.columns
    got = Counter((r["doc_id"], r["source"], r["text"]) for r in out.collect())
    assert sum(len(k[2].split()) * n for k, n in got.items()) == sum(taken.values())


def test_the_mix_keeps_its_weights_all_along(spark):
    # Texts made up for the test: weights 5 and 2 for sources of equal size.
    rows = [(i, "ab"[i % 2], f"{i} b c d") for i in range(4000)]
    out = mixed(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for begin in range(0, len(out) - 500, 500):
        share = sum(r["source"] == "a" for r in out[begin : begin + 500]) / 500
        assert share == pytest.approx(5 / 7, abs=0.02)


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string")
    assert [r["taken"] for r in mixing_plan(empty).collect()] == [0]
    assert mixing_plan(empty.limit(0)).count() == 0

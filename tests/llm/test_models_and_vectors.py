import math
import random

import numpy as np
from pyspark.sql import functions as F

from vidpulse.llm import language, quality, vector_search
from vidpulse.llm.vector_duplicates import near_duplicate_vectors
from vidpulse.llm.vector_search import nearest_neighbours


def test_quality_is_learned_and_held_out(spark):
    # Texts made up for the test: shouted ones are bad.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(rng.randint(5, 60)))
        rows.append((i, text.upper() + "!!" if i % 5 == 0 else text, int(i % 5 != 0)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    out = quality.with_quality(docs, quality.train(docs, labels)).collect()
    assert len(out) == 602 and all(0 <= r["score"] <= 1 for r in out)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 != 0) for r in out if r["doc_id"] < 600)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (7, 1)], "doc_id long, quality int")
    for d, n in ((docs, 2), (docs.limit(0), 0)):
        out = quality.with_quality(d, quality.train(d, labels)).collect()
        assert len(out) == n and all(r["score"] == 0.5 for r in out)


def test_scores_equal_a_plain_sum_of_tables():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4))
    model = quality.AdditiveModel(rounds=100).fit(x, (x[:, 0] * x[:, 1] + x[:, 2] > 0).astype(float))
    for row, score in zip(x, model.score(x), strict=True):
        bins = [sum(v >= e for e in edges) for v, edges in zip(row, model.edges, strict=True)]
        total = model.base + sum(model.single[k][b] for k, b in enumerate(bins))
        total += sum(table[bins[a]][bins[b]] for table, (a, b) in zip(model.double, model.pairs, strict=True))
        assert score == 1 / (1 + np.exp(-total)) or abs(score - 1 / (1 + np.exp(-total))) < 1e-12
    assert ((model.score(x) > 0.5) == (x[:, 0] * x[:, 1] + x[:, 2] > 0)).mean() > 0.9


def test_language_and_texts_without_letters(spark):
    # Two languages made up for the test.
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(20))
    rows = [(i, text("abcde") if i % 2 else text("defgh"), "x" if i % 2 else "y") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(docs.where("doc_id < 150"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(docs.select("doc_id", "text").union(odd), models).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    limit = language.calibrate(docs, models)
    new = docs.select("doc_id", "text").union(spark.createDataFrame([(903, text("wxyz"))], "doc_id long, text string"))
    rejected = {r["doc_id"] for r in language.identify(new, models, limit).collect() if r["lang_pred"] == "und"}
    assert 903 in rejected and len(rejected) <= 2
    assert language.identify(docs.limit(0), models).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.05, base[:5]]).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows) + len(bad)
    assert [got[i]["n_links"] for i in range(len(x))] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in bad)
    found = nearest_neighbours(vectors, every=20).collect()
    hits = 0
    for q in range(0, len(x), 20):
        d = np.linalg.norm(x - x[q], axis=1)
        d[q] = np.inf
        mine = [r for r in found if r["query_id"] == q]
        assert [r["rank"] for r in sorted(mine, key=lambda r: r["score"])] == list(range(1, 11))
        hits += sum(r["vec_id"] in np.argsort(d)[:10] for r in mine)
    assert hits >= 0.9 * len(found)


def _nearest(x, q, k=10):
    d = np.linalg.norm(x - x[q], axis=1)
    d[q] = np.inf
    return np.argsort(d, kind="stable")[: min(k, len(x) - 1)].tolist()


def _found(spark, x, every=1):
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {q: [] for q in range(0, len(x), every)}
    for r in sorted(nearest_neighbours(vectors, every=every).collect(), key=lambda r: r["rank"]):
        found[r["query_id"]].append(r["vec_id"])
    return found


def test_small_tables_give_all_candidates(spark):
    x = np.random.default_rng(4).normal(size=(8, 64))
    assert _found(spark, x) == {q: _nearest(x, q) for q in range(8)}


def test_vectors_apart_from_large_groups_get_all_neighbours(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat(rng.normal(size=(3, 64)), 100, axis=0) + rng.normal(size=(300, 64)) * 0.01
    island = rng.normal(size=64) * 3 + rng.normal(size=(5, 64)) * 0.01
    x = np.concatenate([island, rng.normal(size=(1, 64)) * 5, groups])
    found = _found(spark, x)
    assert all(len(f) == 10 for f in found.values())
    assert all(set(found[q]) >= set(range(5)) - {q} for q in range(5))
    assert sum(len(set(found[q]) & set(_nearest(x, q))) for q in found) >= 0.95 * 10 * len(x)


def test_copies_and_popular_vectors_are_split_between_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = np.concatenate([np.repeat(rng.normal(size=(1, 16)), 300, axis=0), rng.normal(size=(300, 16))])
    sizes = []

    def seen(members, salt, sliced=vector_search._sliced):
        out = sliced(members, salt)
        sizes.append(out.distinct().groupBy("center", "slice").count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(vector_search, "_PART", 64)
    monkeypatch.setattr(vector_search, "_sliced", seen)
    found = _found(spark, x, every=10)
    assert max(sizes) <= 2 * 64
    assert all(found[q] == [i for i in range(11) if i != q][:10] for q in range(0, 300, 10))
    assert sum(len(set(found[q]) & set(_nearest(x, q))) for q in range(300, 600, 10)) >= 0.9 * 300


def test_languages_learn_from_every_document(spark):
    # Texts made up for the test; each of the last forty documents has a letter of its own.
    rare = [chr(0x4E00 + i) for i in range(40)]
    rows = [(i, "abab baba", "x") for i in range(12_000)] + [(12_000 + i, f"ab {c}", "x") for i, c in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(docs)
    assert models.alphabet == len({"a", "b", *rare, "end"}) + 1
    highest = language.identify(docs, models).agg(F.max("entropy")).first()[0]
    assert language.calibrate(docs, models, 1.0) == highest

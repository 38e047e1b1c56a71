import random
import re

import corpus_pipeline
from vidpulse.llm.near_duplicates import near_duplicates


def brute_force(rows, words, similarity=0.8):
    """Groups by comparing every pair of sets in Python."""
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)}
        sets.append(runs or ({tuple(w)} if w else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 100 * similarity * len(a | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted(
        (doc, len(s), smallest[root(i)], doc == smallest[root(i)])
        for i, ((doc, _), s) in enumerate(zip(rows, sets, strict=True))
    )


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_matches_brute_force_on_copies_edits_and_odd_rows(spark):
    # Texts made up for the test: random words, then copies with a few words changed.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    rows, passage = [], [word() for _ in range(40)]
    for doc in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 90, 300]))]
        rows.append((doc * 20, " ".join(base)))
        for copy in range(1, 12):
            text = list(base)
            for _ in range(copy // 3):
                text[rng.randrange(len(text))] = word()
            rows.append((doc * 20 + copy, " ".join(text).upper() if copy == 2 else "\n ".join(text)))
    rows += [(1000 + i, " ".join(passage + [word() for _ in range(30)])) for i in range(60)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (2003, "one"), (2004, "ONE"), (2005, "one two")]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, n string")
    for words in (4, 5):
        assert rows_of(near_duplicates(docs, words=words)) == brute_force(rows, words)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_near_duplicates_stays_with_null_and_repeated_ids(spark):
    # Texts made up for the test: random words, and near copies with one more word.
    rng = random.Random(8)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5))
    rows = [
        (None, a), (None, b), (None, b + " more"),  # without ids: a clean text, and two near copies
        (1, c), (1, c), (1, c + " more"), (1, d),  # one id: a repeated row, a near copy and another text
        (2, e), (None, e + " more"), (None, None), (3, ""), (3, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    texts = [(i, t and t.removesuffix(" more")) for i, t in out]
    assert sorted(texts, key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (None, None), (3, "")], key=str)

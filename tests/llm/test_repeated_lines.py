import random

from vidpulse.llm.repeated_lines import without_repeated_lines


def brute_force(rows, min_words):
    """Mark every window of whole lines with enough words that occurs at an earlier place."""
    docs = sorted({(d, t) for d, t in rows if d is not None and t is not None}, key=lambda r: r[0])
    first, gone = {}, {}
    for doc, text in docs:
        lines = text.split("\n")
        gone[doc, text] = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                window = tuple(lines[a:b])
                if len(" ".join(window).split()) < min_words:
                    continue
                seen = first.setdefault(window, (doc, a))
                if seen != (doc, a):
                    begin = max(a, seen[1] + b - a) if seen[0] == doc else a
                    gone[doc, text] |= set(range(begin, b))
    out = []
    for doc, text in rows:
        cut = gone.get((doc, text), set())
        kept = text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in cut)
        out.append((doc, kept, len(cut)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    # Lines made up for the test; a few of them occur all over.
    rng = random.Random(5)
    line = lambda: " ".join(rng.choices("abcdefghij", k=rng.choice([0, 1, 3, 7, 12])))
    pool = [line() for _ in range(60)]
    passages = [[line() for _ in range(rng.randint(1, 9))] for _ in range(6)]
    rows = []
    for doc in range(60):
        lines = [rng.choice(pool) if rng.random() < 0.3 else f"{line()} {doc}" for _ in range(rng.randint(0, 8))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(lines))
            lines[at:at] = rng.choice(passages)
        rows.append((doc, "\n".join(lines)))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (None, rows[3][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lines string")
    out = without_repeated_lines(docs, min_words=10)
    assert out.columns == ["doc_id", "text", "lines", "n_removed"]
    got = sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in out.collect()), key=str)
    assert got == brute_force(rows, 10)


def test_nothing_repeats(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id long, text string")
    assert {r["n_removed"] for r in without_repeated_lines(docs).collect()} == {0}
    assert without_repeated_lines(docs.limit(0)).count() == 0

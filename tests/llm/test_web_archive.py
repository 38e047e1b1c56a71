import base64
import hashlib

from vidpulse.llm.web_archive import archive_index, write_archive

# Pages made up for the test.
PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, "http://a.example/b c\r\nX: y", "<p>one</p>"),
    (3, None, None),
    (4, "http://é.example/", ""),
    (5, "u", "é\r\n\r\n日本 " * 50_000),
    (None, "v", "<p>one</p>"),
    (7, "w", "alone"),
    (7, "w", "alone"),
]


def expected(least_bytes):
    rows = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        latest = max((p for p, _, h in PAGES if (h or "").encode() == payload and p), default=None)
        revisit = len(payload) >= least_bytes and latest != page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page, len(payload), digest, "revisit" if revisit else "response", latest if revisit else None))
    return sorted(rows, key=str)


def test_round_trip_with_revisits(spark, scratch):
    pages = spark.createDataFrame(
        [(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string"
    )
    for least in (0, 5):
        rows = archive_index(write_archive(pages, f"{scratch}/{least}", least)).collect()
        assert sorted((tuple(r)[:5] for r in rows), key=str) == expected(least)


def test_shared_dictionary_and_empty_table(spark, scratch):
    pages = spark.createDataFrame(
        [(i, "u", f"<html><body><h1>Page {i}</h1><p>{i * 7919 % 1000} words of text</p></body></html>" * 3) for i in range(500)],
        "page_id long, url string, html string",
    )
    assert archive_index(write_archive(pages, f"{scratch}/a")).count() == 500
    assert archive_index(write_archive(pages.limit(0), f"{scratch}/b")).count() == 0

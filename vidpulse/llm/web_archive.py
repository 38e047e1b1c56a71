"""WARC files compressed record by record with one Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary (itself a
Zstandard frame), followed by one frame per record. A reader loads the
dictionary once and can then decompress any record on its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.storage import materialize, open_file, sample, table, write_file
from vidpulse.session import run_dir, ship_package

_SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")  # the frame type that holds a dictionary
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESULT = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, path string, offset long"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the response of page ``refers_to``.

    A revisit carries the response's HTTP headers, and so its length, but no payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if page_id is not None:
        fields.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        fields += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {name(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields (lower-case names), HTTP headers and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    read = lambda block: dict(
        (k.lower(), v.strip()) for k, _, v in (line.partition(":") for line in block.decode().split("\r\n")[1:])
    )
    fields = read(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, read(http), payload


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, the largest page_id, null on that page itself.

    Payloads of fewer than ``least_bytes`` bytes are never referred to. Rows
    that repeat the largest page_id are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    latest = keyed.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    shared = latest.where("n > 1").select("digest", "latest")
    other = (F.octet_length(payload) >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return keyed.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(other, F.col("latest")).alias("refers_to")
    )


def write_archive(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    dictionary_size: int = 100 << 10,
    dictionary_rows: int = 1000,
    level: int = 3,
) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to ``.warc.zst`` files in ``path``.

    A null html has an empty payload. Pages that repeat another's payload
    become revisits; see ``with_revisits``. The dictionary is trained on the
    records of about ``dictionary_rows`` pages of at most 50,000 characters, drawn
    by hash. Returns the manifest: ``path`` and ``n_records`` of
    each file. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    short = pages.select("page_id", "url", "html").where("coalesce(length(html), 0) <= 50000")
    raw = [record(r[0], r[1], (r[2] or "").encode(), None, date) for r in sample(short, dictionary_rows)]
    try:
        dictionary = zstandard.train_dictionary(dictionary_size, raw).as_bytes() if len(raw) > 7 else b""
    except zstandard.ZstdError:  # too little to learn from
        dictionary = b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        packer, written = zstandard.ZstdCompressor(level=level, **options), [0]

        def chunks() -> Iterator[bytes]:
            packed = zstandard.compress(dictionary)
            yield _SKIPPABLE + len(packed).to_bytes(4, "little") + packed
            for batch in chain([first], batches):
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    payload = (html.as_py() or "").encode()
                    yield packer.compress(
                        record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                    )
                    written[0] += 1

        first = next((b for b in batches if b.num_rows), None)
        if first is not None:
            name = f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
            write_file(name, chunks())
            yield pa.RecordBatch.from_pydict({"path": [name], "n_records": written})

    return materialize(
        with_revisits(pages, least_bytes).mapInArrow(run, "path string, n_records long"), "archive-manifest"
    )


def read_records(path: str) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of each record of a file, read frame by frame."""
    file = open_file(path)
    head = file.read(8)
    packed = file.read(int.from_bytes(head[4:], "little"))
    dictionary = zstandard.decompress(packed)
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    unpacker = zstandard.ZstdDecompressor(**options)
    at, rest = file.tell(), b""
    while True:
        reader, out = unpacker.decompressobj(), []
        while not reader.eof:
            rest = rest or file.read(1 << 20)
            if not rest:
                return
            out.append(reader.decompress(rest))
            used = len(rest) - len(reader.unused_data)
            at, rest = at + used, reader.unused_data
        data = b"".join(out)
        yield at, data


def archive_index(manifest: DataFrame) -> DataFrame:
    """Read archives back: one row per record.

    Holds the page's id, length and digest of its full payload, the record's
    type, the page that a revisit refers to, url, file, and the offset at which
    the record's frame ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _RESULT.split(", ")]
        types = [pa.string() if x.endswith("string") else pa.int64() for x in _RESULT.split(", ")]
        number = lambda x: None if x is None else int(x)

        def batch_of(rows):
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for offset, raw in read_records(path):
                    fields, http, payload = parse(raw)
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    size = int(http["content-length"])
                    if kind == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                        raise ValueError(f"damaged record before offset {offset} of {path}")
                    rows.append(
                        (number(fields.get("page-id")), size, digest, kind,
                         number(fields.get("refers-to-page-id")), fields["warc-target-uri"], path, offset)
                    )
                    if len(rows) == 5000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return manifest.select("path").repartition(max(manifest.count(), 1), "path").mapInArrow(run, _RESULT)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: one row per page."""
    return archive_index(write_archive(table(spark, folder, "pages"), run_dir(spark, "web-archive")))

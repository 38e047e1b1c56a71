"""Token-id files: one zstandard frame a document, a shared dictionary, an offset index.

A file holds, all numbers little-endian:

- ``TOKFILE1``, the width of an id in bytes (1 byte), the dictionary's SHA-256 (32 bytes);
- a frame per document: its ids, compressed on their own with the shared dictionary;
- the index, a frame of int64 columns: doc_id, whether it is null, frame offset, number of ids;
- the index's offset and the number of documents (int64 each), ``TOKFILE1``.

So one short document is read with the index and a single small frame.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.storage import materialize, open_file, sample, table, write_file
from vidpulse.llm.word_ids import WordIds
from vidpulse.session import run_dir, ship_package

_MAGIC = b"TOKFILE1"
_encoders: dict[str, WordIds] = {}


def _encoder(key: str, model) -> WordIds:
    """This worker's encoder of a broadcast model; its words stay known across tasks."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(model.value)
    return _encoders[key]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for ``samples``; empty where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:
        return b""


def _codec(kind, dictionary: bytes, **options):
    if dictionary:
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    return kind(**options)


def write_token_files(
    docs: DataFrame,
    model: str,
    end_id: int,
    path: str,
    dictionary_size: int = 64 << 10,
    dictionary_rows: int = 1000,
    level: int = 1,
) -> DataFrame:
    """Encode documents (``doc_id``, ``text``) and write them to ``path`` in ascending doc_id.

    ``model`` is the tokenizer's JSON. ``end_id`` follows each document; a null
    text counts as empty. The dictionary is trained on about
    ``dictionary_rows`` different texts of at most 20,000 characters, drawn by hash.
    Returns the manifest, one row a file: ``shard`` (its place in the order),
    ``path``, ``n_tokens``. Rows of one doc_id are ordered by text; null ids
    come first. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encode = WordIds(model)
    width = np.dtype(encode.dtype).itemsize
    samples = sample(docs.select("text").where("length(text) between 1 and 20000"), dictionary_rows)
    dictionary = train_dictionary([encode.encode(r[0]).tobytes() for r in samples], dictionary_size)
    digest = hashlib.sha256(dictionary).digest()
    write_file(f"{path}/dictionary-{digest.hex()}", [dictionary])
    shared, key = spark.sparkContext.broadcast(model), hashlib.sha256(model.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        packer = _codec(zstandard.ZstdCompressor, dictionary, level=level)
        end = np.array([end_id], dtype=encoder.dtype)
        rows: list[tuple[int, bool, int, int]] = []

        def chunks() -> Iterator[bytes]:
            at = len(_MAGIC) + 33
            yield _MAGIC + bytes([width]) + digest
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for doc_id, text in zip(ids, batch.column(1), strict=True):
                    tokens = np.append(encoder.encode(text.as_py()), end)
                    rows.append((doc_id or 0, doc_id is None, at, len(tokens)))
                    yield (frame := packer.compress(tokens.tobytes()))
                    at += len(frame)
            index = np.array(rows, dtype="<i8").T.tobytes()
            yield zstandard.compress(index)
            yield np.array([at, len(rows)], dtype="<i8").tobytes() + _MAGIC

        first = next(batches, None)
        if first is None:
            return
        batches = chain([first], batches)
        shard = TaskContext.get().partitionId()
        name = f"{path}/shard-{shard:06d}.tok"
        write_file(name, chunks())
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "path": [name], "n_tokens": [sum(r[3] for r in rows)]}
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return materialize(ordered.mapInArrow(run, "shard long, path string, n_tokens long"), "token-manifest")




class TokenFile:
    """Read access to one token file."""

    def __init__(self, path: str) -> None:
        self.file = open_file(path)
        size = self.file.size()
        tail = self.file.read_at(24, size - 24)
        head = self.file.read_at(len(_MAGIC) + 33, 0)
        if tail[16:] != _MAGIC or head[:8] != _MAGIC:
            raise ValueError(f"not a token file: {path}")
        at, n = np.frombuffer(tail[:16], dtype="<i8")
        index = zstandard.decompress(self.file.read_at(size - 24 - int(at), int(at)))
        self.doc_ids, self.null, self.offsets, self.lengths = np.frombuffer(index, "<i8").reshape(4, n)
        self.ends = np.append(self.offsets[1:], at)
        self.dtype = f"<u{head[8]}"
        folder = path.rpartition("/")[0]
        dictionary = open_file(f"{folder}/dictionary-{head[9:].hex()}").read()
        self.unpacker = _codec(zstandard.ZstdDecompressor, dictionary)

    def ids(self, row: int) -> np.ndarray:
        """Token ids of the ``row``-th document."""
        begin = int(self.offsets[row])
        frame = self.file.read_at(int(self.ends[row]) - begin, begin)
        return np.frombuffer(self.unpacker.decompress(frame), dtype=self.dtype)

    def document(self, doc_id: int) -> np.ndarray:
        """Token ids of a document by its id."""
        row = np.flatnonzero((self.doc_ids == doc_id) & (self.null == 0))
        if not len(row):
            raise KeyError(doc_id)
        return self.ids(int(row[0]))


def token_index(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: one row a document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as unsigned 32-bit little-endian integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, path in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                file = TokenFile(path)
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file.lengths))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=file.null.astype(bool)),
                        pa.array(start + np.cumsum(file.lengths) - file.lengths),
                        pa.array(file.lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select(F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "path")
    return starts.repartition(max(manifest.count(), 1), "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_files(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all ``documents`` as token files and read the files back.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        model = f.read()
    docs = table(spark, folder, "documents")
    return token_index(write_token_files(docs, model, 2, run_dir(spark, "token-files")))

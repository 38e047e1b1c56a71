"""Byte-level BPE encoding and decoding, merged by recursive SQL inside each task.

Texts are split into pieces by the vocabulary's pattern. A task puts the pieces
that it has not met yet into DuckDB, one row per token and position. A recursive
query joins neighbours with the merge table and contracts the leftmost pair of
lowest rank in every piece, until no piece has a pair left. Decoding joins ids
with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.llm.arrays import text_slices
from vidpulse.llm.storage import table
from vidpulse.session import ship_package

PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A merge is packed as new id, position and next position, so that the smallest
# number is the lowest rank, and the leftmost pair among equals.
ENCODE_SQL = """
WITH RECURSIVE tokens(piece, place, id, step) AS (
    SELECT piece, place, id, 0 FROM pieces
    UNION ALL
    SELECT t.piece, t.place,
           CASE WHEN t.place = ((best.merge >> 20) & 1048575) THEN (best.merge >> 40)::INT ELSE t.id END,
           t.step + 1
    FROM tokens t JOIN (
        SELECT p.piece, min((m.new_id::BIGINT << 40) | (p.place::BIGINT << 20) | p.next_place) AS merge
        FROM (SELECT piece, place, lead(place) OVER w AS next_place,
                     CASE WHEN lead(piece) OVER w = piece THEN (id::BIGINT << 32) | lead(id) OVER w END AS pair
              FROM tokens WINDOW w AS (ORDER BY piece, place)) p
        JOIN merges m ON m.pair = p.pair
        GROUP BY p.piece
    ) best ON t.piece = best.piece AND t.place <> (best.merge & 1048575)
)
SELECT piece, string_agg(id, ' ' ORDER BY place) AS ids
FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT run, string_agg(bytes, '' ORDER BY place) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class BytePairs:
    """A vocabulary in a DuckDB database of this process, with the pieces and runs met so far.

    At most ``limit`` pieces are remembered. A piece of more than ``longest``
    bytes takes a recursion step per merge over all its rows, which is quadratic;
    such pieces are merged by the tiktoken library instead, with equal results.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str, limit: int = 300_000, longest: int = 400):
        import duckdb
        import regex

        self.ranks, self.pattern, self.limit, self.longest = ranks, pattern, limit, longest
        self.split = regex.compile(pattern).findall
        self.words: dict[str, str] = {}
        self.pieces: dict[str, str] = {}
        self.runs: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], new)
            for token, new in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        pair, new = map(list, zip(*pairs, strict=True)) if pairs else ([], [])
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1; SET memory_limit = '400MB'")
        self._table("new_merges", pair=pa.array(pair, pa.int64()), new_id=pa.array(new, pa.int32()))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM new_merges")
        self._table(
            "new_vocabulary",
            id=pa.array(list(ranks.values()), pa.int32()),
            bytes=pa.array([token.decode("latin-1") for token in ranks]),
        )
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM new_vocabulary")

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register(name, pa.table(columns))

    def _merge(self, pieces: list[str]) -> None:
        """Learn the ids of new pieces."""
        rows = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.pieces[piece] = str(self.ranks[raw])
            elif len(raw) > self.longest:
                self.pieces[piece] = " ".join(map(str, self._library.encode_ordinary(piece)))
            else:
                rows.append((piece, raw))
        for at in range(0, len(rows), 20_000):
            part = rows[at : at + 20_000]
            size = np.array([len(raw) for _, raw in part])
            ends = np.cumsum(size)
            self._table(
                "pieces",
                piece=pa.array(np.repeat(np.arange(len(part), dtype=np.int32), size)),
                place=pa.array((np.arange(ends[-1]) - np.repeat(ends - size, size)).astype(np.int32)),
                id=pa.array(self.single[np.frombuffer(b"".join(raw for _, raw in part), np.uint8)]),
            )
            ids = self.db.sql(ENCODE_SQL).to_arrow_table().column("ids").to_pylist()
            self.pieces.update(zip((piece for piece, _ in part), ids, strict=True))

    @property
    def _library(self):
        import tiktoken

        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _split(self, word: str) -> list[str]:
        return [word] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) else self.split(word)

    def _ids(self, words: list[str]) -> list[str]:
        """Ids of different words in decimal, a space between them."""
        if len(self.words) > self.limit:
            self.words = {}
        if len(self.pieces) > self.limit:
            self.pieces = {}
        split = {w: self._split(w) for w in words if w not in self.words}
        self._merge([p for p in {p for parts in split.values() for p in parts} if p not in self.pieces])
        found = {w: " ".join(map(self.pieces.__getitem__, parts)) for w, parts in split.items()}
        self.words.update((w, ids) for w, ids in found.items() if len(w) <= self.longest)
        get = self.words.get
        return [get(w) or found[w] for w in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text in decimal: a space between ids, a line feed between words."""
        ((_, _, data, offsets),) = text_slices(texts, 1 << 62)
        # A piece always begins at a space that text follows; beyond ASCII the next character may be white space.
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[:-2] = (data[:-1] == 32) & (data[1:] > 32) & (data[1:] < 127)
        edge[offsets] = True
        bounds = np.flatnonzero(edge)
        buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
        # Each different word is looked up once; Arrow puts the texts together again.
        words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers).dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_pylist()), pa.string()).take(words.indices)
        first = np.searchsorted(bounds, offsets).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(first), ids), "\n")

    def _bytes(self, runs: list[str]) -> list[bytes]:
        """Bytes of different runs of ids."""
        if len(self.runs) > self.limit:
            self.runs = {}
        new = [r for r in runs if r and r not in self.runs]
        found: dict[str, bytes] = {"": b""}
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            size = np.array([r.count(" ") + 1 for r in part])
            ids = np.fromstring(" ".join(part), dtype=np.int32, sep=" ")
            self._table(
                "ids",
                run=pa.array(np.repeat(np.arange(len(part), dtype=np.int32), size)),
                place=pa.array(np.arange(len(ids), dtype=np.int32)),
                id=pa.array(ids),
            )
            raw = self.db.sql(DECODE_SQL).to_arrow_table().column("bytes").to_pylist()
            found.update(zip(part, (b.encode("latin-1") for b in raw), strict=True))
        self.runs.update((r, raw) for r, raw in found.items() if len(r) <= 4 * self.longest)
        get = self.runs.get
        return [get(r) or found[r] for r in runs]

    def decode(self, texts: pa.Array) -> pa.Array:
        """Bytes of ids as ``encode`` writes them."""
        runs = pc.split_pattern(texts, "\n")
        words = runs.flatten().dictionary_encode()
        raw = pa.array(self._bytes(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(runs.offsets, raw), b"")


_open: dict[int, BytePairs] = {}


def _shared(ranks, pattern: str) -> BytePairs:
    """This worker's database for a broadcast vocabulary, kept across tasks."""
    key = hash((ranks.id if hasattr(ranks, "id") else id(ranks), pattern))
    if key not in _open:
        _open.clear()
        _open[key] = BytePairs(ranks.value, pattern)
    return _open[key]


def _map_texts(df: DataFrame, source: str, steps: dict[str, str], ranks, pattern: str) -> DataFrame:
    """Add a column per step with what that method of ``BytePairs`` makes of the column before.

    The first step starts from ``source``. All steps share one Python worker and
    its vocabulary. The other columns pass through.
    """
    names = [c for c in df.columns if c not in steps]
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    at = names.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _shared(shared, pattern)
            for row, end, _, _ in text_slices(batch.column(at), 2 << 20):
                columns = [c[row:end] for c in batch.columns]
                part = columns[at].fill_null("")
                for method in steps.values():
                    part = getattr(pairs, method)(part)
                    columns.append(part)
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *steps])

    kept = df.select(*names)
    schema = StructType(list(kept.schema))
    for target, method in steps.items():
        schema = schema.add(target, "binary" if method == "decode" else "string")
    return kept.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, and ``n_tokens``.

    ``ids`` holds decimal numbers with a space between them, or a line feed
    where a new word begins. Null and empty texts have no ids. All other
    columns stay as they are; columns named ``ids`` or ``n_tokens`` are replaced.
    """
    return _counted(_map_texts(docs.drop("n_tokens"), "text", {"ids": "encode"}, ranks, pattern))


def _counted(encoded: DataFrame) -> DataFrame:
    gaps = F.length("ids") - F.length(F.translate("ids", " \n", ""))
    return encoded.withColumn("n_tokens", F.when(F.col("ids") == "", 0).otherwise(gaps + 1).cast("long"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids`` as ``encode`` writes them."""
    return _map_texts(encoded, "ids", {"decoded": "decode"}, ranks, pattern)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``encode``, then ``decode``, in one pass over the texts."""
    steps = {"ids": "encode", "decoded": "decode"}
    return _counted(_map_texts(docs.drop("n_tokens"), "text", steps, ranks, pattern))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode documents; per document the token count and digests of ids and bytes."""
    return round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.translate("ids", "\n", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all ``documents`` encoded and decoded; see ``token_digests``.

    ``tokenizers`` is the folder of vocabularies, by default the one that
    ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(table(spark, folder, "documents"), read_ranks(path))

import hashlib
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from vidpulse.llm.byte_pairs import PATTERN, decode, encode, read_ranks, token_digests
from vidpulse.llm.token_files import TokenFile, token_index, write_token_files

# Odd texts, made up for the test.
TEXTS = [
    None, "", " ", "a", "It's  I'LL,\tdon't. ", "x" * 3000, "é Ü  z 　 日本 語 ΟΔΟΣ", "a\0 b\0", "a \n b\n\n c",
    "<|endoftext|> a", "H̱ é É, x.", "12 34,,, ..", "\x1c a\x85b", "word " * 20_000, "same text", "same text",
    "TÜRKİYE CUMHURİYETİ. EVİ, ev",
]


def test_byte_pairs_equal_the_library(spark, tokenizers):
    ranks = read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    want = {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    for r in decode(encode(docs, ranks), ranks).collect():
        assert list(map(int, r["ids"].split())) == want[r["doc_id"]]
        assert r["n_tokens"] == len(want[r["doc_id"]])
        assert bytes(r["decoded"]) == (TEXTS[r["doc_id"]] or "").encode()
    for r in token_digests(docs, ranks).collect():
        ids = " ".join(map(str, want[r["doc_id"]]))
        assert r["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((TEXTS[r["doc_id"]] or "").encode()).hexdigest()
    assert token_digests(docs.limit(0), ranks).count() == 0


def test_token_files_round_trip(spark, tokenizers, scratch):
    with open(os.path.join(tokenizers, "word_bpe_49k.json")) as f:
        model = f.read()
    library = Tokenizer.from_str(model)
    library.encode_special_tokens = True
    rows = [(i * 3 % 17, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id")]
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), model, 2, scratch)
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(manifest).collect()), key=lambda r: r[1]) == want
    file = TokenFile(manifest.orderBy("shard").first()["path"])
    assert file.document(int(file.doc_ids[-1]))[-1] == 2
    nothing = write_token_files(spark.createDataFrame([], "doc_id long, text string"), model, 2, scratch + "/none")
    assert token_index(nothing).count() == 0

import random
import time

import numpy as np
import pytest
import tiktoken

from stockyard.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.default_ranks(), "rb") as file:
        return byte_bpe.parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_long_words_take_near_linear_time(ranks, library):
    rng = random.Random(1)
    bpe = byte_bpe.ByteBpe(ranks)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)), "ab" * 5000, "a" * 1001, "ß日" * 300]
    start = time.time()
    found = bpe.merge([w.encode() for w in words])
    assert time.time() - start < 30
    assert [f.tolist() for f in found] == [library.encode_ordinary(w) for w in words]


def test_long_and_short_words_merge_alike(ranks, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(2, 40))).encode() for _ in range(500)]
    bpe = byte_bpe.ByteBpe(ranks)
    short = bpe.merge(words)
    monkeypatch.setattr(byte_bpe, "LONG_WORD", 1)
    assert all((a == b).all() for a, b in zip(short, bpe.merge(words), strict=True))


def test_decoding_reads_the_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TOKENS_PER_QUERY", 3)
    bpe = byte_bpe.ByteBpe(ranks)
    ids = [ranks[t] for t in (b" the", b"\xe6", b"a", b"b", b"c", b"d")]
    assert bpe.decode([np.array(ids), np.array([], int), np.array(ids[:1])]) == [b" the\xe6abcd", b"", b" the"]
    rows = spark.createDataFrame([("Some text, 2027 ß",), (None,)], "text string")
    path = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(rows, path)
    stored = encoded.select("text", "ids").collect()
    changed = bytearray(stored[0].ids)
    changed[:4] = ranks[b"x"].to_bytes(4, "little")
    frame = spark.createDataFrame([(stored[0].ids,), (bytes(changed),), (b"",), (None,)], "ids binary")
    found = [r.decoded and bytes(r.decoded) for r in byte_bpe.decode_ids(frame, path).collect()]
    first = bytes(encoded.first().decoded)
    assert first.decode() == "Some text, 2027 ß"
    assert found == [first, b"x" + first[len("Some"):], b"", None]

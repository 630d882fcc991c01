"""Byte-pair ids equal those of the reference library, and decoding restores every byte."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm.byte_pairs import BytePairCoder, byte_pair_bytes, byte_pair_ids, byte_pair_round_trip
from wordloom.llm.queries import SPLIT_PATTERN, tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=BytePairCoder(ranks, SPLIT_PATTERN).ranks, special_tokens={})


def with_byte_pairs(docs, ranks):
    coded = docs.withColumns({"ids": byte_pair_ids(F.col("text"), ranks, SPLIT_PATTERN), "both": byte_pair_round_trip(F.col("text"), ranks, SPLIT_PATTERN)})
    return coded.withColumn("decoded", byte_pair_bytes(F.col("ids"), ranks, SPLIT_PATTERN))


def test_round_trip(documents, ranks, library):
    rnd = random.Random(5)
    noise = ["".join(chr(rnd.choice([rnd.randrange(1, 128), rnd.randrange(160, 0x2FF), rnd.randrange(0x1F300, 0x1F600)])) for _ in range(200)) for _ in range(30)]
    long_words = ["a" * 4000, "ab" * 1500, "".join(rnd.choice("etaoinshr") for _ in range(900)), "日本語" * 200]
    texts = [None, "", " ", "\n\n  x", "don't we'll", "<|endoftext|>", "nul\0byte", "same", "same", *noise, *long_words]
    rows = with_byte_pairs(documents(texts), ranks).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for r, t in zip(rows, texts):
        assert r.ids == library.encode_ordinary(t or "")
        assert bytes(r.decoded) == bytes(r.both.decoded) == (t or "").encode()
        assert bytes(r.both.tokens) == b"".join(i.to_bytes(4, "little") for i in r.ids)


def test_long_words_equal_the_library_in_seconds(ranks, library):
    rnd = random.Random(6)
    letters = lambda n, of="etaoinshrdlucmfwypvbgkjqxzETAOé漢": "".join(rnd.choice(of) for _ in range(n))
    words = [letters(n) for n in (255, 256, 257, 384, 385, 512, 513, 5000, 100_000)]
    words += ["a" * 777 + letters(3000) + "b" * 999, "x" + "ab" * 30_000, "a" * 50_000, "x" + "a" * 50_000, letters(3000, "ab"), "é" * 3000]
    coder = BytePairCoder(ranks, SPLIT_PATTERN)
    began = time.monotonic()
    for word in words:
        assert np.frombuffer(coder.encode([word])[0], "<i4").tolist() == library.encode_ordinary(word)
    assert time.monotonic() - began < 60


def test_small_caches_change_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr("wordloom.llm.byte_pairs.WORDS_KEPT", 3)
    coder = BytePairCoder(ranks, SPLIT_PATTERN)
    for text in ("one two three four five", "six one seven eight", "two"):
        assert coder.encode([text])[0] == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))


def test_null_ids_and_empty_table(spark, documents, ranks):
    ids = spark.createDataFrame([(None,), ([],), ([0],)], "ids array<int>")
    decoded = ids.select(byte_pair_bytes(F.col("ids"), ranks, SPLIT_PATTERN).alias("b")).collect()
    assert [len(r.b) for r in decoded] == [0, 0, 1]
    assert with_byte_pairs(documents([]), ranks).count() == 0

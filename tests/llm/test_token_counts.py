"""Token counts equal those of the tokenizer library on whole texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.queries import tokenizer_file
from wordloom.llm.token_counts import Counter, splice, token_count, with_token_counts


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("word_bpe_49k.json")


def long_text(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    words = ["the", "Élan", "don't", "x" * 40, "12345", "naïve", "--!?", "étude", "한국어", "we'll", "\n", "  ", "<|endoftext|>", "ſ"]
    return " ".join(rnd.choice(words) for _ in range(n))


def test_equals_the_library(documents, definition):
    texts = [None, "", " \n\t", "Hello WORLD, it's 2024!", "a" * 5000, "<|endoftext|> and <|startoftext|>", "İstanbul ǅ é", "\x1c\x85x　y", long_text(1, 3000), "same", "same"]
    plain = Tokenizer.from_str(definition)
    rows = with_token_counts(documents(texts), definition, 5).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for r, t in zip(rows, texts):
        n = len(plain.encode(t or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((t or "").encode()), n > 5)


def test_spliced_chunks_equal_the_whole(definition):
    counter = Counter(definition)
    for seed in range(6):
        text = long_text(seed, 2000)
        for chunk, overlap in ((400, 60), (1000, 130), (5000, 50)):
            assert splice(text, counter.encode, chunk, overlap) == counter.encode(text)[0]


def test_overlap_widens_over_text_without_boundaries(definition):
    counter = Counter(definition)
    text = "one two " + "abc1" * 3000 + " three four " * 300
    assert splice(text, counter.encode, 500, 40) == counter.encode(text)[0]


def test_empty_table_and_extra_columns(documents, definition):
    docs = documents([]).withColumn("n_tokens", F.lit("mine"))
    out = with_token_counts(docs, definition, 5)
    assert out.count() == 0 and dict(out.dtypes)["n_tokens"] == "bigint"


def test_chunk_length_does_not_change_counts(documents, definition):
    docs = documents([long_text(s, 1500) for s in range(3)])
    both = docs.select(token_count(F.col("text"), definition).alias("a"), token_count(F.col("text"), definition, 700, 80).alias("b"))
    assert both.where("a != b").count() == 0

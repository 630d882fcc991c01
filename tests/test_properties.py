"""Property tests: the tokenizer against a plain statement of its rules, and count invariants."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordloom.functions import tokenize
from wordloom.operators.counts import coalesced_changelog, per_record_changelog, word_counts

ALPHABET = ["a", "B", "z", "_", "1", " ", ".", "'", "\t", "\n", "é", "😀", "K", "İ", "안"]
SEPARATORS = re.compile(r"[^A-Za-z0-9_]+")


def split_like_java(line: str) -> list[str]:
    """Split on runs of non-word characters; keep a leading empty token, drop trailing ones."""
    if line == "":
        return [""]
    parts = SEPARATORS.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(lines)
def test_tokenizer_matches_split_rules(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, v string")
    got = {r.i: (r.a, r.b) for r in df.select("i", tokenize("v").alias("a"), tokenize(F.lower("v")).alias("b")).collect()}
    for i, s in enumerate(batch):
        assert got[i] == (split_like_java(s), split_like_java(s.lower())), repr(s)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c", ""])), min_size=1, max_size=60))
def test_changelogs_agree_with_counts(spark, tokens):
    df = spark.createDataFrame(tokens, "batch int, word string")
    counts = {r.word: r["count"] for r in word_counts(df).collect()}
    assert sum(counts.values()) == len(tokens)
    per = [(r.word, r["count"]) for r in per_record_changelog(word_counts(df)).collect()]
    assert sorted(per) == sorted((w, i) for w, n in counts.items() for i in range(1, n + 1))
    co = [(r.batch, r.word, r["count"]) for r in coalesced_changelog(df, "batch").collect()]
    assert set((w, c) for _, w, c in co) <= set(per)
    for w, n in counts.items():
        assert max(c for _, ww, c in co if ww == w) == n

"""Record operators: flat-map keeps keys, re-keying, the null-key filter, per-key counts and peek."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from wordloom.functions import case_tokens, encode_utf8, tokenize
from wordloom.operators.counts import count_by_key
from wordloom.operators.records import drop_null_keys, flat_map_values, peek, rekey

ROWS = [("k1", "A b"), (None, "a"), ("k2", None)]


def test_flat_map_values_keeps_key_and_skips_null_values(spark):
    df = spark.createDataFrame(ROWS, "key string, value string")
    df = df.select("key", encode_utf8("value").alias("value"))
    got = sorted((r.key or "", r.pos, r.value) for r in flat_map_values(df, case_tokens).collect())
    assert got == [("", 0, "a"), ("k1", 0, "A"), ("k1", 1, "b")]


def test_rekey_then_drop_null_keys_then_count(spark):
    df = spark.createDataFrame(ROWS + [("k3", "")], "key string, value string")
    words = flat_map_values(df, lambda v: tokenize(F.lower(v)))
    counts = count_by_key(drop_null_keys(rekey(words, F.col("value"))))
    assert sorted(map(tuple, counts.collect())) == [("", 1), ("a", 2), ("b", 1)]


def test_count_by_key_ignores_null_keys_and_values(spark):
    df = spark.createDataFrame(ROWS + [("k1", ""), ("k1 ", "x")], "key string, value string")
    assert sorted(map(tuple, count_by_key(df).collect())) == [("k1", 2), ("k1 ", 1)]


def test_peek_observes_without_changing_rows(spark):
    df = spark.createDataFrame(ROWS, "key string, value string")
    obs = Observation("seen")
    out = peek(df, obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col("key").isNull()).alias("null_keys"))
    assert sorted(map(lambda r: tuple(x or "" for x in r), out.collect())) == [("", "a"), ("k1", "A b"), ("k2", "")]
    assert obs.get == {"n": 3, "null_keys": 1}

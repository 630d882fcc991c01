"""Tokenizer, decoding and byte-encoding rules on hand-written cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.functions import case_tokens, decode_long, decode_utf8, encode_long, encode_utf8, is_utf8, tokenize, word_tokens

# (line, case-preserving split, lower-cased split)
CASES = [
    ("hello world", ["hello", "world"], ["hello", "world"]),
    ("Hello, HELLO!", ["Hello", "HELLO"], ["hello", "hello"]),
    (" hello", ["", "hello"], ["", "hello"]),
    ("...a...b...", ["", "a", "b"], ["", "a", "b"]),
    ("", [""], [""]),
    (" ", [], []),
    ("\n", [], []),
    ("!!!", [], []),
    ("don't", ["don", "t"], ["don", "t"]),
    ("snake_case x-1 3.14", ["snake_case", "x", "1", "3", "14"], ["snake_case", "x", "1", "3", "14"]),
    ("a\tb\r\nc\n", ["a", "b", "c"], ["a", "b", "c"]),
    ("café über", ["caf", "ber"], ["caf", "ber"]),
    ("élan", ["", "lan"], ["", "lan"]),
    ("안녕 세상", [], []),
    ("안녕 spark", ["", "spark"], ["", "spark"]),
    ("a😀b", ["a", "b"], ["a", "b"]),
    ("Km", ["", "m"], ["km"]),
    ("İstanbul", ["", "stanbul"], ["i", "stanbul"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    rows = df.select("v", tokenize("v").alias("split"), tokenize(F.lower("v")).alias("lower")).collect()
    got = {r.v: (r.split, r.lower) for r in rows}
    for line, split, lower in CASES:
        assert got[line] == (split, lower), line


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), (b"a b",)], "v binary")
    assert df.select(F.explode(word_tokens("v"))).count() == 2


def test_decode_replaces_invalid_bytes(spark):
    # Deliberately malformed byte strings, made up for the test.
    samples = [b"a\xffb", b"\xe0\xa0", b"\xf0\x90\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"ok", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    rows = df.select("b", decode_utf8("b").alias("s"), is_utf8("b").alias("ok")).collect()
    for r in rows:
        if r.b is None:
            assert r.s is None and r.ok is None
            continue
        raw = bytes(r.b)
        assert r.s == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


@pytest.mark.parametrize(
    "value,hexed",
    [(1, "0000000000000001"), (256, "0000000000000100"), (4294967296, "0000000100000000"),
     (9223372036854775807, "7FFFFFFFFFFFFFFF"), (-1, "FFFFFFFFFFFFFFFF")],
)
def test_long_round_trip(spark, value, hexed):
    row = spark.createDataFrame([(value,)], "n long").select(encode_long("n").alias("b")).select(
        F.hex("b").alias("h"), decode_long("b").alias("back")
    ).first()
    assert row.h == hexed
    assert row.back == value


def test_long_decoding_rejects_other_lengths(spark):
    df = spark.createDataFrame([(bytes.fromhex("0001"),), (None,)], "b binary")
    assert [r.n for r in df.select(decode_long("b").alias("n")).collect()] == [None, None]


def test_utf8_encoding(spark):
    df = spark.createDataFrame([("hello",), ("é",), ("",), (None,)], "s string")
    got = [r.h for r in df.select(F.hex(encode_utf8("s")).alias("h")).collect()]
    assert got == ["68656C6C6F", "C3A9", "", None]


def test_case_tokens_keep_case(spark):
    df = spark.createDataFrame([(b"Hello, HELLO!",)], "v binary")
    assert df.select(case_tokens("v").alias("t")).first().t == ["Hello", "HELLO"]

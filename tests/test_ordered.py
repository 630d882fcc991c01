"""Chunked order helpers equal a plain sort-and-scan, across chunk boundaries."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wordloom.operators.ordered import expand_range, prefix_max_before, previous_row, running_sum, top_k_per_group


def _rows(seed=3, groups=3, n=60):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        offs = sorted(rnd.sample(range(0, 400), n))
        for o in offs:
            rows.append((g, o, rnd.choice([None, rnd.randint(0, 50)]), rnd.randint(0, 1)))
    return rows


def test_prefix_previous_and_running_sum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, o long, v long, r long")
    for width in (1, 7, 1 << 20):
        got_max = {(r.g, r.o): r.m for r in prefix_max_before(df, ["g"], "o", "v", "m", chunk_width=width).collect()}
        got_prev = {(r.g, r.o): r.prev_v for r in previous_row(df, ["g"], "o", ["v"], chunk_width=width).collect()}
        got_prev_o = {(r.g, r.o): r.prev_o for r in previous_row(df, ["g"], "o", ["o"], chunk_width=width).collect()}
        got_sum = {(r.g, r.o): r.s for r in running_sum(df, ["g"], "o", "r", "s", chunk_width=width).collect()}
        for g in {r[0] for r in rows}:
            seq = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
            best, prev, total = None, None, 0
            for i, (_, o, v, rr) in enumerate(seq):
                assert got_max[(g, o)] == best
                assert got_prev[(g, o)] == (seq[i - 1][2] if i else None)
                assert got_prev_o[(g, o)] == (seq[i - 1][1] if i else None)
                total += rr
                assert got_sum[(g, o)] == total
                if v is not None:
                    best = v if best is None else max(best, v)


def test_expand_range_short_and_long(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 3, 2), ("c", 10, 60), ("d", 7, 7)], "w string, lo long, hi long")
    got = sorted((r.w, r.n) for r in expand_range(df, "lo", "hi", "n", chunk=8, drop=("lo", "hi")).collect())
    want = sorted([("a", i) for i in range(1, 6)] + [("c", i) for i in range(10, 61)] + [("d", 7)])
    assert got == want


def test_top_k_per_group_ties_by_word(spark):
    rows = [("k", "b", 3), ("k", "a", 3), ("k", "c", 1), ("j", "x", 2), (None, "z", 5), (None, "y", 5)]
    df = spark.createDataFrame(rows, "key string, word string, n long")
    got = top_k_per_group(df, ["key"], [F.col("n").desc(), F.col("word").asc()], 2).collect()
    assert sorted((r.key or "", r.rank, r.word) for r in got) == [
        ("", 1, "y"), ("", 2, "z"), ("j", 1, "x"), ("k", 1, "a"), ("k", 2, "b")
    ]


def test_several_order_columns_with_chunk_expression(spark):
    # Rows are ordered by (t, o), with ties in t; the chunk t // 5 never decreases in that order.
    rnd = random.Random(11)
    rows = []
    for g in range(3):
        keys = sorted({(rnd.randint(0, 40), rnd.randint(0, 9)) for _ in range(70)})
        rows += [(g, t, o, rnd.randint(0, 30)) for t, o in keys]
    df = spark.createDataFrame(rows, "g int, t long, o long, v long")
    chunk = F.floor(F.col("t") / 5)
    got_max = {(r.g, r.t, r.o): r.m for r in prefix_max_before(df, ["g"], ["t", "o"], "v", "m", chunk=chunk).collect()}
    got_prev = {(r.g, r.t, r.o): (r.prev_t, r.prev_o) for r in previous_row(df, ["g"], ["t", "o"], ["t", "o"], chunk=chunk).collect()}
    got_prev_t = {(r.g, r.t, r.o): r.prev_t for r in previous_row(df, ["g"], ["t", "o"], ["t"], chunk=chunk).collect()}
    for g in range(3):
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        best = None
        for i, (_, t, o, v) in enumerate(seq):
            assert got_max[(g, t, o)] == best
            assert got_prev[(g, t, o)] == ((seq[i - 1][1], seq[i - 1][2]) if i else (None, None))
            assert got_prev_t[(g, t, o)] == (seq[i - 1][1] if i else None)
            best = v if best is None else max(best, v)

"""Approximate jobs stay inside their stated error bounds, checked against exact counts."""

from __future__ import annotations

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import duck_connection
from wordloom.operators.graph import checkpoint_by, connected_components, pagerank, undirected_edges
from wordloom.operators.sketches import count_min_estimates, count_min_sketch, hash_sample, heavy_hitters
from wordloom.plans import graphs, words


def _exact(folder):
    return dict(duck_connection(folder).execute(words.WORD_COUNT_SQL).fetchall())


def test_heavy_hitters_bound_on_skewed_words(spark):
    rnd = random.Random(5)
    # More distinct words than the sketch has counters, around a few frequent ones.
    words_ = ["hot"] * 3000 + ["warm"] * 600 + ["cold"] * 300 + [f"w{rnd.randint(0, 5000)}" for _ in range(6000)]
    rnd.shuffle(words_)
    df = spark.createDataFrame([(w,) for w in words_], "word string").repartition(4)
    share, n, exact = 0.05, len(words_), collections.Counter(words_)
    got = {r.word: r["count"] for r in heavy_hitters(df, share).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(c - exact[w]) <= 0.1 * share * n for w, c in got.items())
    assert heavy_hitters(df.where("false"), share).collect() == []


def test_count_min_never_underestimates(spark):
    words_ = [f"w{i % 97}" for i in range(2000)] + ["rare"]
    df = spark.createDataFrame([(w,) for w in words_], "word string")
    sketch = count_min_sketch(df, 3, 16)
    est = {r.word: r.est_count for r in count_min_estimates(sketch, df.distinct(), 3, 16).collect()}
    exact = collections.Counter(words_)
    assert all(est[w] >= c for w, c in exact.items())


def test_hash_sample_keeps_copies_together(spark):
    rows = [("t", 0, i) for i in range(2000)] * 2
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    kept = hash_sample(df, 0.1, 1, "topic", "partition", "offset").groupBy("offset").count()
    counts = [r["count"] for r in kept.collect()]
    assert all(c == 2 for c in counts)
    assert 100 < len(counts) < 300


def test_pagerank_matches_power_iteration(spark):
    pairs = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 5), ("e", "d", 1), ("a", "a", 4)]
    edges = undirected_edges(spark.createDataFrame(pairs, "a string, b string, n long"), weight="n")
    got = {r.node: r.score for r in pagerank(edges).collect()}
    nodes = sorted(got)
    idx = {w: i for i, w in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, n in pairs:
        if a != b:
            m[idx[a], idx[b]] += n
            m[idx[b], idx[a]] += n
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    assert all(abs(got[w] - r[idx[w]]) < 1e-8 for w in nodes)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_edges_stay_in_place_when_joined_by_their_source(spark):
    edges = checkpoint_by(spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string"), "src")
    joined = edges.join(edges.groupBy("src").count().hint("merge"), "src")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 3


def test_components_match_union_find(spark):
    pairs = [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "y"), ("m", "m")]
    edges = undirected_edges(spark.createDataFrame(pairs, "a string, b string"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x"}


def test_keyword_rank_and_components_run(spark, sf_small):
    ranks = graphs.keyword_rank(spark, sf_small)
    assert abs(ranks.agg(F.sum("score")).first()[0] - 1) < 1e-6
    comps = graphs.word_cooccurrence_components(spark, sf_small)
    assert comps.where(F.col("component") > F.col("word")).count() == 0

"""Model jobs: well-formed rows, an exact least-squares forecast, and themes that models must recover."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from wordloom.plans import models
from wordloom.session import checkpoint_root


def test_forecast_rows_are_non_negative(spark, sf_small):
    f = models.word_volume_forecast(spark, sf_small)
    assert f.where(F.col("forecast") < 0).count() == 0
    assert f.select("word").distinct().count() == f.count()


def test_topics_and_clusters_cover_keys(spark, sf_small):
    t = models.key_topic_model(spark, sf_small).collect()
    assert t and all(abs(sum(r.topics) - 1) < 1e-6 for r in t)
    c = models.key_clustering(spark, sf_small)
    assert c.count() == len(t)


def test_embeddings_have_fixed_size(spark, sf_small):
    e = models.word_embeddings(spark, sf_small)
    assert e.where(F.size("vector") != models.VECTOR_SIZE).count() == 0


def test_pairs_of_near_words_are_stored_in_one_order(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("word-pairs-*"))
    tokens = spark.createDataFrame([(["b", "a", "b"],), (["c", "c"],), (["d"],)], "tokens array<string>")
    vectors = {r.word: r.vector for r in models.word_vectors(tokens, size=4).collect()}
    (folder,) = set(root.glob("word-pairs-*")) - before
    pairs = {(r.word, r.near): r.n for r in spark.read.parquet(f"{folder}/pairs").collect() if r.near is not None}
    assert pairs == {("a", "b"): 2, ("b", "b"): 1, ("c", "c"): 1}
    # c stands beside itself only: both of its neighbours, where chance would give a quarter of them.
    assert set(vectors) == set("abcd") and all(abs(abs(x) - math.log(4)) < 1e-12 for x in vectors["c"])
    assert vectors["d"] == [0.0] * 4


def test_forecast_equals_least_squares_over_zero_filled_days(spark, sf_small):
    import numpy as np

    from tests.oracle import duck_connection
    from wordloom.plans.words import WORD_COUNT_DAILY_SQL

    daily = duck_connection(sf_small).execute(WORD_COUNT_DAILY_SQL).fetchall()
    d0 = min(r[0] for r in daily)
    n_days = (max(r[0] for r in daily) - d0).days + 1
    series = {}
    for day, word, n in daily:
        series.setdefault(word, np.zeros(n_days))[(day - d0).days] = n
    got = {r.word: r for r in models.word_volume_forecast(spark, sf_small).collect()}
    assert set(got) == set(series)
    x = np.arange(n_days, dtype=float)
    for word, y in series.items():
        slope, intercept = np.polyfit(x, y, 1) if n_days > 1 else (0.0, y[0])
        r = got[word]
        assert abs(r.slope - slope) < 1e-6
        assert abs(r.forecast - max(0.0, intercept + slope * n_days)) < 1e-6
        assert abs(r.mean_daily - y.mean()) < 1e-9
        assert (r.forecast_day - d0).days == n_days


def test_clusters_separate_keys_with_disjoint_vocabularies(spark, scratch):
    # Twenty keys in at most eight clusters, so clusters must gather keys, never across themes.
    _two_theme_lines(spark, scratch)
    got = {r.key: r.cluster for r in models.key_clustering(spark, scratch).collect()}
    assert set(got) == {f"{g}{k}" for g in "ab" for k in range(10)}
    a = {got[f"a{k}"] for k in range(10)}
    b = {got[f"b{k}"] for k in range(10)}
    assert len(a | b) <= models.CLUSTERS and not (a & b)


def _two_theme_lines(spark, folder, keys_per_group=10, lines_per_key=30):
    import random
    from datetime import datetime

    from wordloom.sources import COUNT_TOPIC_SCHEMA

    # Made-up lines: keys a* talk about fruit, keys b* about tools, with one shared word.
    rnd = random.Random(3)
    themes = {
        "a": ["apple", "pear", "plum", "fig", "grape", "lime"],
        "b": ["hammer", "saw", "drill", "wrench", "chisel", "file"],
    }
    rows, off = [], 0
    for group, vocab in themes.items():
        for k in range(keys_per_group):
            for _ in range(lines_per_key):
                line = " ".join(rnd.choice(vocab) for _ in range(6)) + " the"
                rows.append(("lines-input", 0, off, datetime(2024, 1, 1), f"{group}{k}".encode(), line.encode()))
                off += 1
    spark.createDataFrame(rows, COUNT_TOPIC_SCHEMA).write.parquet(f"{folder}/line_records.parquet")
    return themes


def test_topic_mixtures_are_closer_within_a_theme(spark, scratch):
    import numpy as np

    _two_theme_lines(spark, scratch)
    mix = {r.key: np.array(r.topics) for r in models.key_topic_model(spark, scratch).collect()}
    within, across = [], []
    for x in mix:
        for y in mix:
            if x < y:
                d = float(np.abs(mix[x] - mix[y]).sum())
                (within if x[0] == y[0] else across).append(d)
    assert max(within) < min(across)


def test_nearest_word_shares_the_theme(spark, scratch):
    import numpy as np

    themes = _two_theme_lines(spark, scratch)
    vec = {r.word: np.array(r.vector) for r in models.word_embeddings(spark, scratch).collect()}
    theme_of = {w: g for g, ws in themes.items() for w in ws}
    for w, g in theme_of.items():
        others = [o for o in theme_of if o != w]
        cos = {o: float(vec[w] @ vec[o] / (np.linalg.norm(vec[w]) * np.linalg.norm(vec[o]))) for o in others}
        assert theme_of[max(cos, key=cos.get)] == g

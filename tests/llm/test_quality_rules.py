"""Statistics equal a plain count of them; outliers of made-up sources are found and clean texts stay."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wordloom.llm import quality_rules
from wordloom.llm.quality_rules import STATISTICS, judge, keep_good, statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_statistics(documents):
    rnd = random.Random(4)
    texts = ["".join(rnd.choice(["a", "b ", "é ", "\n", "\t", " ", "#", "<|", "\r", "x\x0b", "\x1c", " "]) for _ in range(rnd.randrange(200))) for _ in range(120)]
    texts += [None, "", " ", "\n \n", "one", "a b", "a a a a", "x y z " * 20000]
    rows = documents(texts).select("doc_id", statistics(F.col("text")).alias("s")).orderBy("doc_id").collect()
    for r, t in zip(rows, texts):
        assert tuple(r.s[k] for k in STATISTICS) == plain(t), repr(t)[:80]


def prose(rnd, n):
    return " ".join("".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randrange(2, 9))) for _ in range(n))


def test_outliers_of_a_source_are_rejected(documents):
    rnd = random.Random(7)
    clean = [(i, prose(rnd, rnd.randrange(60, 400)), "en", "a" if i % 3 else None) for i in range(700)]
    junk = [(i, " ".join(rnd.choice(["<b>", "##", "$%", "ok", "no"]) + str(rnd.randrange(10**6)) for _ in range(90)), "en", "a") for i in range(1000, 1100)]
    copies = [(i, clean[0][1], "en", "a") for i in range(2000, 2600)]
    short = [(3000, "too short", "en", "a"), (3001, None, None, None), (3002, "again and again " * 40, "en", "a")]
    docs = documents(clean + junk + copies + short).withColumn("distance", F.lit("mine"))
    kept = {r.doc_id for r in keep_good(docs).collect()}
    assert kept == {r[0] for r in clean + copies}
    assert keep_good(docs).columns == docs.columns
    assert keep_good(documents([])).count() == 0


def test_norm_is_that_of_the_core(spark):
    rnd = np.random.default_rng(1)
    good = rnd.normal([1.6, 0.5, 0.5, 0.5], [0.3, 0.4, 0.5, 0.6], (4000, 4))
    bad = rnd.normal([6, 6, 6, 6], 0.1, (600, 4))
    rows = [("n", *map(float, x)) for x in np.concatenate([good, bad])]
    fit = quality_rules.norms(spark.createDataFrame(rows, "norm string, x0 double, x1 double, x2 double, x3 double").repartition(3)).collect()[0]
    assert np.allclose([fit[f"m{i}"] for i in range(4)], good.mean(axis=0), atol=0.08)
    spread = np.sqrt(np.array([0.3, 0.4, 0.5, 0.6]) ** 2 + np.array(quality_rules.LEAST_SPREAD) ** 2)
    assert np.allclose([fit[f"l{i}{i}"] for i in range(4)], spread, rtol=0.25)


def test_few_documents_are_judged(spark, documents):
    docs = documents([(1, prose(random.Random(1), 60)), (2, "x")])
    out = judge(docs.select("doc_id", "lang", "source", statistics(F.col("text")).alias("s")).select("*", "s.*")).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in out] == [(False, True), (True, False)]


def test_small_sources_do_not_set_their_own_norm(documents):
    rnd = random.Random(3)
    junk = lambda: " ".join(rnd.choice(["<b>", "##", "$%", "ok", "no"]) + str(rnd.randrange(10**6)) for _ in range(90))
    clean = [(i, prose(rnd, rnd.randrange(60, 400)), "en", "large") for i in range(400)]
    few = [(1000, junk(), "en", "lone"), *((i, junk(), "en", "mostly junk") for i in range(1001, 1007)), (1007, prose(rnd, 90), "en", "mostly junk")]
    assert {r.doc_id for r in keep_good(documents(clean + few)).collect()} == {r[0] for r in clean} | {1007}


def test_norm_moves_steadily_with_the_size_of_a_source(spark):
    rnd = np.random.default_rng(5)
    large = [("en", "large", *map(float, x)) for x in rnd.normal(0, 1, (2000, 4))]
    means = []
    for n in (1, 199, 200, 201, 2000):
        small = [("en", "small", *map(float, x)) for x in np.random.default_rng(6).normal(2, 0.1, (n, 4))]
        rows = spark.createDataFrame(large + small, "lang string, source string, x0 double, x1 double, x2 double, x3 double")
        means.append(quality_rules.source_norms(rows).where("source = 'small'").collect()[0].m0)
    assert means == sorted(means) and means[3] - means[1] < 0.02
    assert means[0] < 0.1 and means[-1] > 1.7


def test_core_has_settled(spark):
    rnd = np.random.default_rng(8)
    x = np.concatenate([rnd.normal(0, 1, (1500, 4)) * [3, 1, 1, 1], rnd.normal([2.5, 2, 0, 0], 0.8, (1500, 4))])
    rows = spark.createDataFrame([("n", *map(float, v)) for v in x], "norm string, x0 double, x1 double, x2 double, x3 double")
    fit = quality_rules.norms(rows).collect()[0]
    factor = np.array([[fit[f"l{i}{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    distance = (np.linalg.solve(factor, (x - [fit[f"m{i}"] for i in range(4)]).T) ** 2).sum(axis=0)
    core = x[distance <= np.quantile(distance, quality_rules.CORE, method="inverted_cdf")]
    again = np.cov(core.T, bias=True) * quality_rules.WIDEN + np.diag(np.square(quality_rules.LEAST_SPREAD))
    assert np.linalg.slogdet(again)[1] > 2 * np.log(np.diag(factor)).sum() - 1e-6

"""Hard negatives equal those of comparing each anchor with every item in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm.hard_negatives import first_by_score, hard_negatives, packed_products

SCHEMA = "vec_id long, embedding array<float>, label int, part string"


def plain(rows, every, count=5):
    """All results for anchors whose id is divisible by ``every``."""
    items = {}
    for i, v, label, _ in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        q = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        items[i] = min(items.get(i, q), q)
    out = set()
    for a, (label, v) in items.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in items.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:count]:
            fit = [(n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fit[:count], 1)}
    return out


def made_up_items(rnd, count, size):
    centres = [[rnd.gauss(0, 0.2) for _ in range(size)] for _ in range(6)]
    rows = [(i, [x + rnd.gauss(0, 0.1) for x in rnd.choice(centres)], rnd.randrange(3), "x") for i in range(count)]
    rows += [(count + i, rows[7][1], i % 3, "x") for i in range(40)]  # one vector many times
    return rows


def test_equals_plain_search(spark):
    rnd = random.Random(2)
    rows = made_up_items(rnd, 300, 12)
    nan, inf = float("nan"), float("inf")
    rows += [(400, None, 1, "x"), (405, [0.1] * 12, None, "x"), (410, [nan] * 12, 1, "x"), (415, [0.1] * 11 + [inf], 1, "x"), (420, [0.1, None] * 6, 1, "x")]
    rows += [(None, [0.1] * 12, 1, "x"), rows[10], rows[10], (20, [0.3] * 12, 0, "x"), (425, [], 1, "x"), (430, [0.5, -0.5], 1, "x"), (435, [9.0] * 12, 2, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == plain(rows, 5)


@pytest.mark.parametrize("largest", [3, 200, 1 << 20, 1 << 27])
def test_packed_products_are_exact(largest):
    rnd = np.random.default_rng(largest)
    a, b = (rnd.integers(-largest, largest, (n, 9), endpoint=True) for n in (5, 23))
    assert (packed_products(a, b) == a @ b.T).all()
    assert (packed_products(abs(a), b[:1]) == abs(a) @ b[:1].T).all()
    with pytest.raises(OverflowError):
        packed_products(a << 31, b << 31)


def test_first_by_score_prefers_earlier_places_on_ties():
    scores = np.array([5, 9, 9, 1, 9, 7])
    assert first_by_score(scores, scores > 0, 2).tolist() == [1, 2]
    assert first_by_score(scores, scores < 9, 9).tolist() == [5, 0, 3]
    assert first_by_score(scores, scores > 9, 3).tolist() == []


def test_tables_without_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    one_label = spark.createDataFrame([(i, [0.1, 0.2], 1, "x") for i in range(9)], SCHEMA)
    assert hard_negatives(one_label, F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(one_label, F.lit(None).cast("boolean")).count() == 0

"""Classes of similar texts equal those of comparing all pairs of their sets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import set_join
from wordloom.llm.set_join import similarity_classes
from wordloom.llm.set_signatures import differing_bits, long_parities, most_different, parities, shingles, signatures
from wordloom.session import checkpoint_root


def sets_of(text, length=5):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split(None) if text else []
    if not words:
        return frozenset()
    size = min(length, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def plain(rows, percent=80):
    """(doc_id, size of set, least id of the class) by comparing all pairs."""
    sets = [sets_of(t) for _, t in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[top(i)] = min(ids.get(top(i), doc), doc)
    return sorted((-1 if d is None else d, len(s), -1 if top(i) not in ids else ids[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def near_copies(rnd, words, count, most):
    """Copies of made-up words with up to ``most`` of them changed."""
    for _ in range(count):
        copy = list(words)
        for at in rnd.sample(range(len(words)), rnd.randrange(min(most, len(words)) + 1)):
            copy[at] = f"new{rnd.randrange(10**6)}"
        yield " ".join(copy)


def made_up_texts(rnd):
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "A b C d e", "é b c d e f", *("one more copy of one text " * 3,) * 5]
    for size in (5, 6, 9, 14, 30, 90, 200, 700):
        texts += near_copies(rnd, [rnd.choice(words) for _ in range(size)], 14, max(1, size // 18))
    passage = [rnd.choice(words) for _ in range(60)]
    texts += [" ".join(passage + [rnd.choice(words) for _ in range(rnd.randrange(5, 120))]) for _ in range(40)]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_equal_all_pairs(documents, seed):
    rnd = random.Random(seed)
    rows = [*enumerate(made_up_texts(rnd)), (7, "a repeated id with one text"), (7, "a repeated id with one text"), (7, "another text"), (None, "no id"), (None, "no ID")]
    rnd.shuffle(rows)
    docs = documents(rows).withColumnRenamed("lang", "node").withColumnRenamed("source", "class").withColumnRenamed("n_chars", "size")
    found = similarity_classes(docs).collect()
    expected = plain(rows)
    assert len({c for _, _, c in expected}) < len(expected) * 0.8
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found) == expected


def test_similar_sets_share_a_signature():
    rnd = np.random.default_rng(3)
    for size in [*range(1, 40), 60, 100, 333, 1000]:
        for _ in range(20):
            fresh = rnd.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
            a = np.unique(fresh[:size])
            apart = most_different(size, size, 80)
            gone = int(rnd.integers(0, apart // 2 + 1))
            b = np.unique(np.concatenate([a[: size - gone], fresh[size : size + gone]]))
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert len(np.intersect1d(signatures(a, 80), signatures(b, 80)))
            bits = np.bitwise_count((parities(a) ^ parities(b)).view(np.uint64)).sum()
            assert bits <= len(np.setxor1d(a, b))


def test_large_sets_are_told_apart_by_their_parity_bits():
    fresh = np.random.default_rng(4).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    assert long_parities(fresh[:1024]) is None
    for size, other in [(1025, 1200), (2048, 2049), (3000, 3700), (8000, 9000)]:
        a, apart, near = fresh[:size], fresh[size : size + other], fresh[size // 20 : other]
        assert 180 * differing_bits(long_parities(a), long_parities(apart)) > 20 * (size + other)
        assert 0 < differing_bits(long_parities(a), long_parities(near)) <= len(np.setxor1d(a, near))


def test_only_pairs_that_may_be_similar_have_their_sets_read(spark, documents):
    checkpoint_root(spark)
    rnd = random.Random(6)
    passage = " ".join(f"p{rnd.randrange(10**6)}" for _ in range(600))
    # Made-up long texts that have a fifth of their words in common.
    rows = [f"{passage} {' '.join(f'w{rnd.randrange(10**6)}' for _ in range(2400))}" for _ in range(6)]
    nodes = documents(rows).select(set_join.described(F.col("text").cast("binary"), 5).alias("d")).select("d.*").checkpoint()
    pairs = nodes.select(F.col("node").alias("a")).crossJoin(nodes.select(F.col("node").alias("b"))).where("a < b")
    assert pairs.count() == 15 and set_join._still_close(pairs, nodes, 80).count() == 0


def test_signatures_are_fewer_than_half_the_elements():
    elements = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 500, dtype=np.uint64))
    found = signatures(elements, 80)
    assert 0 < len(found) < len(elements) / 2 and int(found.max()) < 1 << 48


def test_pairs_compared_in_portions_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(set_join, "SENT", 0.2)
    rows = made_up_texts(random.Random(5))
    got = {r.doc_id: r.component_id for r in similarity_classes(documents(rows)).collect()}
    monkeypatch.setattr(set_join, "SENT", 1e9)
    assert got == {r.doc_id: r.component_id for r in similarity_classes(documents(rows)).collect()}


def test_shingles_of_short_and_empty_texts():
    assert len(shingles(None, 5)) == len(shingles(b" ", 5)) == 0
    assert shingles(b"A b", 5) == shingles(b"a  B\n", 5) and len(shingles(b"a b c d e f", 5)) == 2


def test_empty_table(documents):
    assert similarity_classes(documents([])).count() == 0

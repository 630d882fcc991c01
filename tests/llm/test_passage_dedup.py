"""Removal of repeated passages equals comparing every window with every earlier document."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm.passage_dedup import without_repeated_passages


def plain(rows, length):
    order = lambda i: 1 << 62 if i is None else i
    first = {}
    split = [(order(i), (t or "").split()) for i, t in rows]
    for doc, w in split:
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, w), (i, _) in zip(split, rows):
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < doc for j in range(length)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("length,vocabulary", [(13, 500), (5, 3), (13, 2)])
def test_equals_comparing_all_windows(documents, length, vocabulary):
    rnd = random.Random(length + vocabulary)
    text = lambda n: [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]
    passages = [text(rnd.randrange(8, 40)) for _ in range(12)]
    rows = []
    for i in rnd.sample(range(1000), 150):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else text(rnd.randrange(25)) for _ in range(rnd.randrange(6))]
        w = [x for p in parts for x in p]
        if w and rnd.random() < 0.3:
            w[rnd.randrange(len(w))] = "changed"
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(w)))
    rows += [rows[3], (rows[3][0], rows[5][1]), (None, rows[7][1]), (1001, None), (1002, ""), (1003, "same " * 3000), (1004, "same " * 40)]
    out = without_repeated_passages(documents(rows).withColumn("kept", F.lit("mine")), length).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_removed, r.kept) for r in out))) == sorted(map(repr, plain(rows, length)))


def test_empty_table(documents):
    assert without_repeated_passages(documents([])).count() == 0

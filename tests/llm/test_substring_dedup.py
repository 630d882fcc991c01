"""Repeated byte strings equal those of a plain index of all strings."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.llm import bwt, substring_dedup
from wordloom.llm.bwt import repeated_starts
from wordloom.llm.substring_dedup import without_repeated_bytes


def starts(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [[i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1] for t in texts]


@pytest.mark.parametrize("shard_bytes", [1, 60, 1 << 20])
def test_merged_transforms_find_all_repeats(shard_bytes):
    rnd = random.Random(6)
    for letters in (b"a", b"ab", b"abcdefgh"):
        shared = bytes(rnd.choice(letters) for _ in range(40))
        texts = [bytes(rnd.choice(letters) for _ in range(rnd.randrange(12, 40))) + shared[rnd.randrange(20) : rnd.randrange(20, 40)] for _ in range(12)]
        for length, stride in ((12, 3), (12, 12), (8, 4)):
            assert [x.tolist() for x in repeated_starts(texts, length, stride, shard_bytes)] == starts(texts, length)


def test_shards_are_sorted_no_deeper_than_the_strings_sought(monkeypatch):
    sorts = []
    monkeypatch.setattr(bwt, "ranked", lambda symbols, ranked=bwt.ranked: sorts.append(len(symbols)) or ranked(symbols))
    for size in (400, 40_000):
        bwt.transform([bytes(range(200)) * (size // 200)], 50, 200)
    assert sorts == [401] * 3 + [40_001] * 3


def test_merging_takes_few_bytes_a_position():
    rnd = random.Random(4)
    texts = [rnd.randbytes(400) for _ in range(1000)]
    tracemalloc.start()
    repeated_starts(texts, 200, 50, 1 << 16)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * sum(len(t) + 1 for t in texts)


@pytest.mark.parametrize("merge_bytes", [1, 3000, 1 << 20])
def test_equals_plain_index(documents, merge_bytes, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MERGE_BYTES", merge_bytes)
    rnd = random.Random(merge_bytes)
    text = lambda n: "".join(rnd.choice("abcdefghij é\n") for _ in range(n))
    passages = [text(rnd.randrange(150, 500)) for _ in range(10)]
    rows = []
    for i in range(120):
        t = "".join(rnd.choice(passages) if rnd.random() < 0.5 else text(rnd.randrange(200)) for _ in range(rnd.randrange(5)))
        k = rnd.randrange(len(t) + 1)
        rows.append((i, t[:k] + rnd.choice(["", "!"]) + t[k:]))
    rows += [rows[4], rows[4], (None, None), (500, ""), (501, "x" * 900), (502, "xy" * 101), (503, "periodic text " * 40), (5, text(400))]
    texts = [(t or "").encode() for _, t in rows]
    expected = []
    for (i, _), t, at in zip(rows, texts, starts(texts, 200)):
        gone = {s + k for s in at for k in range(200)}
        spans = sum(1 for g in gone if g - 1 not in gone)
        expected.append((i, len(t), spans, bytes(b for k, b in enumerate(t) if k not in gone)))
    out = without_repeated_bytes(documents(rows).withColumn("spans", F.lit("mine"))).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in out))) == sorted(map(repr, expected))


def test_no_task_holds_all_regions_of_a_frequent_anchor(documents, monkeypatch):
    limit, merged = 8000, substring_dedup.shared_ranges

    def watched(windows):
        run = merged(windows)

        def watch(batches):
            held = Counter()
            for batch in batches:
                for anchor, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                    held[anchor] += len(piece)
                    assert held[anchor] <= limit
                yield from run(iter([batch]))

        return watch

    monkeypatch.setattr(substring_dedup, "MERGE_BYTES", limit)
    monkeypatch.setattr(substring_dedup, "shared_ranges", watched)
    rnd = random.Random(9)
    text = lambda n: "".join(rnd.choice("abcdefghij") for _ in range(n))
    passage, tails = text(300), ["%02d" % i + text(400) for i in range(60)]
    out = without_repeated_bytes(documents([passage + t for t in tails])).orderBy("doc_id").collect()
    texts = [(passage + t).encode() for t in tails]
    for r, t, at in zip(out, texts, starts(texts, 200)):
        assert bytes(r.kept) == t[at[-1] + 200 :]


def test_empty_table(documents):
    assert without_repeated_bytes(documents([])).count() == 0

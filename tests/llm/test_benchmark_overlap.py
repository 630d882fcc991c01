"""Benchmark windows are found exactly where a plain comparison finds them."""

from __future__ import annotations

import random
import re

from wordloom.llm.benchmark_overlap import with_benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """Covered words and items by comparing every window with every position."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == w[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_equals_plain_search(spark, documents):
    rnd = random.Random(2)
    text = lambda n, v: " ".join(rnd.choice(["ab", "Cd", "é", "x1", "the", "of"][:v]) for _ in range(n))
    items = [(i, text(rnd.randrange(0, 12), 6)) for i in range(12)] + [(3, "the of the"), (50, None), (51, ""), (52, "Ab")]
    texts = [text(rnd.randrange(0, 60), rnd.randrange(2, 7)) for _ in range(60)] + [None, "", "-- !", "the--of\nthe", "same of", "same of"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_words in (1 << 20, 20):
        rows = with_benchmark_overlap(documents(texts), benchmark, 5, pass_words=pass_words).orderBy("doc_id").collect()
        assert len(rows) == len(texts)
        for r, t in zip(rows, texts):
            n, hit, found = plain(t, items, 5)
            assert (r.n_words, r.n_hit, r.items) == (n, hit, found)
            assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_items_without_id_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(None, "one two three")], "item_id long, text string")
    row = with_benchmark_overlap(documents(["zero One two THREE four"]), benchmark).collect()[0]
    assert (row.n_hit, row["items"], row.contaminated) == (3, [], True)
    assert with_benchmark_overlap(documents(["a"]), benchmark.limit(0)).collect()[0].n_hit == 0
    assert with_benchmark_overlap(documents([]), benchmark).count() == 0


def test_clashing_columns_and_very_long_texts(spark, documents):
    benchmark = spark.createDataFrame([("q", "one two three four", 1)], "item_id string, text string, n_hit int")
    docs = documents(["x " * 400_000 + "one two three four " + "y" * 300_000, "one two three four"])
    docs = docs.withColumnRenamed("lang", "found").withColumnRenamed("source", "items")
    long, short = with_benchmark_overlap(docs, benchmark).orderBy("doc_id").collect()
    assert (long.n_words, long.n_hit, long["items"], long.contaminated, long.found) == (400_005, 4, ["q"], False, "en")
    assert (short.n_words, short.n_hit, short.contaminated) == (4, 4, True)

"""Numbering by ranges, the search index's layout, and count look-ups of frequent words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wordloom.operators.counts import word_counts
from wordloom.operators.ordered import number_rows
from wordloom.plans import lines


def test_rows_are_numbered_without_gaps_in_order(spark, scratch):
    rnd = random.Random(4)
    rows = [(rnd.randrange(50), i) for i in range(3000)]
    rnd.shuffle(rows)
    got = number_rows(spark.createDataFrame(rows, "a int, b int").repartition(7), ["a", "b"], "place", f"{scratch}/ranges").collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in got) == list(range(3000))
    assert number_rows(spark.createDataFrame([], "a int"), ["a"], "place", f"{scratch}/none").count() == 0


def test_a_word_is_found_in_few_files_and_a_hot_one_spans_several(spark, scratch):
    rows = [("hot", 0, i, [0]) for i in range(4000)] + [(f"w{i}", 0, i, [1, 2]) for i in range(4000)]
    path = f"{scratch}/index"
    postings = spark.createDataFrame(rows, "word string, partition int, offset long, positions array<int>")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # so few rows would else fill one file
    lines.write_search_index(postings, path)
    spark.conf.set(merge, "true")
    ends = spark.read.parquet(path).groupBy(F.input_file_name().alias("file")).agg(F.min("word").alias("first"), F.max("word").alias("last")).collect()
    holding = lambda w: sum(r.first <= w <= r.last for r in ends)
    assert len(ends) > 2 and holding("hot") > 1 and holding("w77") == 1
    assert lines.records_with(spark, path, "HOT").count() == 4000
    assert [tuple(r) for r in lines.records_with(spark, path, "w77").collect()] == [(0, 77, [1, 2])]
    assert lines.records_with(spark, path, "w").count() == 0


def test_a_records_words_are_grouped_without_a_shuffle(spark):
    rows = spark.createDataFrame([(["to", "be", "or", "not", "to", "be"],), (["", "a"],), ([],), (None,)], "tokens array<string>")
    found = rows.select("tokens", F.inline(lines.word_positions(F.col("tokens"))))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.word, tuple(r.positions)) for r in found.collect()}
    assert got == {("to", (0, 4)), ("be", (1, 5)), ("or", (2,)), ("not", (3,)), ("", (0,)), ("a", (1,))}


def test_a_records_words_are_found_once_and_grouped_like_in_python(spark):
    rnd = random.Random(7)
    values = ["", None, "a", "b b b"] + [" ".join(rnd.choices("abcdefgh", k=rnd.randrange(1, 40))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    found = rows.select("id", F.inline(lines.word_positions(F.split("value", " "))))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    want = {(i, w, tuple(k for k, x in enumerate(v.split(" ")) if x == w)) for i, v in enumerate(values) if v is not None for w in v.split(" ")}
    got = [(r.id, r.word, tuple(r.positions)) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def test_frequent_words_are_not_shuffled_to_their_counts(spark, monkeypatch):
    monkeypatch.setattr(lines, "FREQUENT", 10)
    words = spark.createDataFrame([("hot",)] * 900 + [(f"w{i}",) for i in range(100)] * 2, "word string")
    counts = word_counts(words)
    found = lines.with_counts(words, counts, 1100)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    # What is left for the join by shuffle are the words that the first look-up has not found.
    assert words.join(counts.where("count * 10 < 1100"), "word").count() == 200
    assert {(r.word, r["count"]) for r in found.collect()} == {("hot", 900)} | {(f"w{i}", 2) for i in range(100)}
    assert found.count() == 1100


def test_surprise_groups_tokens_by_line_only(spark, sf_small):
    plan = lines.line_surprise(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    groups = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("offset" in g for g in groups)
    assert not any("offset" in g and "word" in g for g in groups)

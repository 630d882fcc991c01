"""The pipeline's stages act on a small made-up corpus and keep its clean documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def prose(rnd, n):
    return " ".join("".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randrange(2, 9))) for _ in range(n))


def test_stages(spark, documents, scratch):
    rnd = random.Random(3)
    clean = [(i, "\n".join(prose(rnd, 80) for _ in range(3)), "en", f"s{i % 12}") for i in range(60)]
    notice = prose(rnd, 9)
    lined = [(i, f"{notice}\n{t}", lang, site) for i, t, lang, site in clean]
    test_item = prose(rnd, 40)
    extra = [
        (100, clean[5][1], "en", "s1"),  # a copy, but for the notice
        (101, f"{prose(rnd, 60)} {test_item}", "en", "s2"),  # holds a benchmark item
        (102, "too short", "en", "s3"),
        (103, None, "en", None),
    ]
    documents(lined + extra).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in out.collect()} == set(range(60))
    assert out.where("NOT exact OR n_tokens = 0").count() == 0


def test_empty_and_odd_tables(spark, documents, odd):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() == 0
    assert corpus_pipeline.run(spark, odd).where(~F.col("exact")).count() == 0


def test_columns_with_clashing_names_come_back_unchanged(spark, documents, odd):
    rnd = random.Random(4)
    names = ["group", "items", "n_lines_removed", "fingerprint", "component_id", "spans", "row", "results", "rest", "digest", "a.b"]
    docs = documents([(i, "\n".join(prose(rnd, 90) for _ in range(2)), "en", f"s{i % 3}") for i in range(30)])
    for n in names:
        docs = docs.withColumn(n, F.concat(F.lit(n), F.col("doc_id").cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns
        rows = out.collect()
        assert len(rows) == 30 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)

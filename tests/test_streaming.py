"""Streaming jobs on topic folders the tests write batch by batch."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wordloom.functions import decode_long, decode_utf8
from wordloom.streaming import jobs
from wordloom.sources import TOPIC_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _write_batch(spark, topic, batch_no, lines, start_offset, minutes=0, copies=()):
    rows = []
    for i, line in enumerate(lines):
        value = None if line is None else line.encode("utf-8")
        rows.append(("lines-input", 0, start_offset + i, T0 + timedelta(minutes=minutes + i), None, value, []))
    rows += [rows[i] for i in copies]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1)
    df.write.mode("append").parquet(topic)
    time.sleep(1.1)  # distinct modification times keep the file order of the batches
    return start_offset + len(lines)


def _updates(spark, path):
    raw = spark.read.parquet(path)
    return sorted(
        (r.batch_id, r.word, r["count"])
        for r in raw.select("batch_id", decode_utf8("key").alias("word"), decode_long("value").alias("count")).collect()
    )


def test_word_count_three_batches_across_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "job")
    off = _write_batch(spark, topic, 0, ["hello world", "Hello, HELLO!"], 0, copies=(0,))
    jobs.run_word_count(spark, topic, work, per_record=True)
    off = _write_batch(spark, topic, 1, [" world", "!!!", None], off, minutes=10)
    jobs.run_word_count(spark, topic, work, per_record=True)
    _write_batch(spark, topic, 2, ["hello spark", ""], off, minutes=20)
    table = jobs.run_word_count(spark, topic, work, per_record=True)

    assert sorted(map(tuple, table.collect())) == [("", 2), ("hello", 4), ("spark", 1), ("world", 2)]
    assert sorted(map(tuple, spark.table("word_counts").collect())) == sorted(map(tuple, table.collect()))
    coalesced = _updates(spark, os.path.join(work, "count_updates"))
    assert coalesced == sorted([
        (0, "hello", 3), (0, "world", 1), (1, "", 1), (1, "world", 2), (2, "hello", 4), (2, "spark", 1), (2, "", 2)
    ])
    per_record = [(w, c) for _, w, c in _updates(spark, os.path.join(work, "count_updates_per_record"))]
    assert sorted(per_record) == sorted([
        ("hello", 1), ("hello", 2), ("hello", 3), ("world", 1), ("", 1), ("world", 2),
        ("hello", 4), ("spark", 1), ("", 2),
    ])


def test_peek_metrics_reported_per_batch(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_batch(spark, topic, 0, ["a b", " c", "", "!!!", None], 0, copies=(1,))
    stream = jobs.topic_stream(spark, topic)
    q = jobs.start_word_count(stream, os.path.join(scratch, "u"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    metrics = [p["observedMetrics"]["token_metrics"] for p in q.recentProgress if p.get("observedMetrics")]
    assert metrics
    total = {k: sum(int(m[k]) for m in metrics) for k in ("n_records", "n_tokens", "n_empty")}
    assert total == {"n_records": 5, "n_tokens": 5, "n_empty": 2}


def test_line_split_and_pipe_streams(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_batch(spark, topic, 0, ["Hello, HELLO!", " hi", None], 0, copies=(0,))
    q = jobs.start_line_split(jobs.topic_stream(spark, topic), os.path.join(scratch, "split"), os.path.join(scratch, "c1"))
    q.awaitTermination()
    split = spark.read.parquet(os.path.join(scratch, "split"))
    got = sorted((r.offset, r.pos, r.v) for r in split.select("offset", "pos", decode_utf8("value").alias("v")).collect())
    assert got == [(0, 0, "Hello"), (0, 1, "HELLO"), (1, 0, ""), (1, 1, "hi")]
    q = jobs.start_pipe(jobs.topic_stream(spark, topic), os.path.join(scratch, "pipe"), os.path.join(scratch, "c2"))
    q.awaitTermination()
    pipe = spark.read.parquet(os.path.join(scratch, "pipe"))
    assert sorted((r.offset, r.value) for r in pipe.select("offset", decode_utf8("value").alias("value")).collect()) == [
        (0, "Hello, HELLO!"), (1, " hi"), (2, None)
    ]


def test_watermark_drops_only_late_records(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_batch(spark, topic, 0, ["a"], 0, minutes=60)
    _write_batch(spark, topic, 1, ["a"], 1, minutes=55)  # 5 minutes late: kept
    _write_batch(spark, topic, 2, ["a"], 2, minutes=30)  # 30 minutes late: dropped
    stream = jobs.topic_stream(spark, topic, max_files_per_trigger=1)
    updates = os.path.join(scratch, "u")
    q = jobs.start_windowed_count(stream, updates, os.path.join(scratch, "ck"), late_horizon="10 minutes")
    q.awaitTermination()
    table = jobs.windowed_counts_table(spark, updates)
    got = sorted((r.window_start, r["count"]) for r in table.collect())
    assert got == [(T0.replace(tzinfo=None) + timedelta(minutes=0), 1), (T0.replace(tzinfo=None) + timedelta(hours=1), 1)] or got == [
        (T0 + timedelta(minutes=0), 1), (T0 + timedelta(hours=1), 1)
    ]


def test_count_table_merge_is_idempotent(spark, scratch):
    from datetime import date

    from wordloom.plans.tables import CountTable

    table = CountTable(spark, os.path.join(scratch, "table"))
    day1 = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    day2 = spark.createDataFrame([("a", 1), ("c", 4)], "word string, count long")
    assert table.merge(day1, date(2026, 3, 2))
    assert table.merge(day2, date(2026, 3, 3))
    assert not table.merge(day2, date(2026, 3, 3))
    got = sorted((r.word, r["count"], str(r.last_batch)) for r in table.current().collect())
    assert got == [("a", 3, "2026-03-03"), ("b", 1, "2026-03-02"), ("c", 4, "2026-03-03")]


def test_consumer_renders_and_quarantines(spark, scratch):
    from wordloom.sources import COUNT_TOPIC_SCHEMA

    topic = os.path.join(scratch, "counts")
    eight = (5).to_bytes(8, "big", signed=True)
    rows = [
        ("word-counts-output", 0, 0, T0, b"hello", eight),
        ("word-counts-output", 0, 1, T0, b"", (1).to_bytes(8, "big")),
        ("word-counts-output", 0, 2, T0, b"gone", None),
        ("word-counts-output", 0, 3, T0, b"bad", b"\x00\x01"),
        ("word-counts-output", 0, 3, T0, b"bad", b"\x00\x01"),
        ("word-counts-output", 1, 0, T0, b"neg", (-1).to_bytes(8, "big", signed=True)),
    ]
    spark.createDataFrame(rows, COUNT_TOPIC_SCHEMA).write.parquet(topic)
    stream = jobs.topic_stream(spark, topic, schema=COUNT_TOPIC_SCHEMA)
    q = jobs.start_consumer(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), os.path.join(scratch, "q"))
    q.awaitTermination()
    out = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).select(
        "partition", "offset", "word", "count", "line").collect())
    assert out == [
        (0, 0, "hello", 5, "> hello: 5"), (0, 1, "", 1, "> : 1"), (0, 2, "gone", None, "> gone: null"),
        (1, 0, "neg", -1, "> neg: -1"),
    ]
    bad = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert [(r.offset, bytes(r.value)) for r in bad] == [(3, b"\x00\x01")]


def test_feed_counts_ingested_and_topic_lines(spark, scratch):
    from wordloom.plans.ingest import append_ingested
    from wordloom.sources import ingest_records

    reqs = spark.createDataFrame(
        [(1, T0, "hello world"), (1, T0, "hello world"), (2, T0 + timedelta(seconds=1), " Hello")],
        "request_id long, received_at timestamp, words string",
    )
    topic = os.path.join(scratch, "topic")
    _write_batch(spark, topic, 0, ["world peace"], 0)
    ingested = os.path.join(scratch, "ingested")
    append_ingested(jobs.ingested_topic_rows(ingest_records(reqs)), ingested)
    stream = jobs.topic_stream(spark, topic).unionByName(jobs.topic_stream(spark, ingested))
    q = jobs.start_word_count(stream, os.path.join(scratch, "u"), os.path.join(scratch, "ck"),
                              per_record_path=os.path.join(scratch, "per"))
    q.awaitTermination()
    per = _updates(spark, os.path.join(scratch, "per"))
    assert sorted((w, c) for _, w, c in per) == sorted(
        [("hello", 1), ("hello", 2), ("world", 1), ("world", 2), ("peace", 1), ("", 1)]
    )


def test_per_record_updates_across_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    topic = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "job")
    off = 0
    for b in range(6):
        off = _write_batch(spark, topic, b, ["a b", "a"], off, minutes=b)
        jobs.run_word_count(spark, topic, work, per_record=True)
    per = _updates(spark, os.path.join(work, "count_updates_per_record"))
    assert sorted((w, c) for _, w, c in per) == sorted([("a", i) for i in range(1, 13)] + [("b", i) for i in range(1, 7)])
    assert os.path.isdir(os.path.join(work, "count_updates_snapshots", "upto=4"))


@pytest.mark.parametrize("start", [jobs.start_pipe, jobs.start_line_split, jobs.start_dedup])
def test_resumed_copies_repeat_no_record(spark, scratch, start):
    topic, out, checkpoint = (os.path.join(scratch, n) for n in ("topic", "out", "ck"))
    off = _write_batch(spark, topic, 0, ["one", "two"], 0)
    start(jobs.topic_stream(spark, topic), out, checkpoint).awaitTermination()
    _write_batch(spark, topic, 1, ["two", "three"], off - 1)  # offset 1 is delivered again
    start(jobs.topic_stream(spark, topic), out, checkpoint).awaitTermination()
    got = spark.read.parquet(out).select("offset", decode_utf8("value").alias("v")).collect()
    assert sorted(map(tuple, got)) == [(0, "one"), (1, "two"), (2, "three")]


def test_resumed_windows_keep_their_counts(spark, scratch):
    topic, out, checkpoint = (os.path.join(scratch, n) for n in ("topic", "out", "ck"))
    off = _write_batch(spark, topic, 0, ["a", "a b"], 0)
    jobs.start_windowed_count(jobs.topic_stream(spark, topic), out, checkpoint).awaitTermination()
    _write_batch(spark, topic, 1, ["a b", "a"], off - 1, minutes=1)  # offset 1 is delivered again
    jobs.start_windowed_count(jobs.topic_stream(spark, topic), out, checkpoint).awaitTermination()
    got = jobs.windowed_counts_table(spark, out).select("word", "count").collect()
    assert sorted(map(tuple, got)) == [("a", 3), ("b", 1)]

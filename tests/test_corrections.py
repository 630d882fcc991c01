"""Count corrections and the count history on hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from wordloom.plans.corrections import suggestions, times_read
from wordloom.plans.history import count_periods, counts_at, write_history

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_records_read_again_after_a_rewind(spark):
    offsets = spark.createDataFrame([("t", 0, o) for o in range(12)] + [("t", 1, 0)], "topic string, partition int, offset long")
    # Reads 0-5, 6-7, goes back to 2, reads 2-8, and commits 9 twice.
    rows = [("t", 0, START + timedelta(hours=h), o) for h, o in enumerate([6, 8, 2, 9, 9])]
    commits = spark.createDataFrame(rows, "topic string, partition int, committed_at timestamp, committed_offset long")
    got = {(r.partition, r.offset): r.times for r in times_read(offsets, commits).collect()}
    assert got == {(0, o): 2 if 2 <= o < 8 else 1 for o in range(9)}


def test_each_kind_of_typing_error_is_found(spark):
    counts = [("house", 100), ("horse", 90), ("hose", 3), ("housse", 2), ("hoise", 1), ("huose", 1), ("hosue", 10), ("mouses", 1), ("esuoh", 1)]
    df = spark.createDataFrame(counts, "word string, count long")
    got = {r.word: (r.suggestion, r.suggestion_count) for r in suggestions(df).collect()}
    assert got == {w: ("house", 100) for w in ("hose", "housse", "hoise", "huose", "hosue")}


def test_history_gives_the_counts_of_any_moment(spark, scratch):
    # Two partitions; the word goes from one total to another, is deleted, and comes back.
    changes = [(0, 0, 1, 5), (0, 1, 30, 7), (1, 0, 31, 2), (1, 1, 32, None), (0, 2, 200, None), (0, 3, 900, 1), (0, 4, 800, 4)]
    rows = [("c", p, o, START + timedelta(hours=h), b"word", None if n is None else n.to_bytes(8, "big")) for p, o, h, n in changes]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    path = f"{scratch}/history"
    write_history(count_periods(records), path)
    expected = {0: None, 1: 5, 29: 5, 30: 7, 31: 9, 32: 7, 199: 7, 200: None, 899: None, 900: 4, 5000: 4}
    for hour, count in expected.items():
        got = [r["count"] for r in counts_at(spark, path, START + timedelta(hours=hour)).collect()]
        assert got == ([] if count is None else [count]), hour
    assert spark.read.parquet(path).count() == 5
    plan = counts_at(spark, path, START)._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan

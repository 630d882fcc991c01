"""Jobs that publish topics or quarantine records: what their folders hold."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from wordloom.operators.counts import per_record_changelog
from wordloom.plans import changelogs, ingest, topics, words
from wordloom.session import checkpoint_root
from wordloom.sources import read_count_updates, write_batch_updates, write_count_updates


def _written(spark, run, pattern):
    """The folder that a job adds under the checkpoint folder."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob(pattern))
    result = run().count()
    (folder,) = set(root.glob(pattern)) - before
    return str(folder), result


def test_published_bytes_read_back(spark, odd):
    path, n = _written(spark, lambda: ingest.ingest_lines(spark, odd), "ingest-*/topic")
    sent = spark.read.parquet(path)
    assert sent.count() == n and dict(sent.dtypes)["value"] == "binary"
    path, n = _written(spark, lambda: words.changelog_per_record(spark, odd), "updates-per-record-*/topic")
    assert spark.read.parquet(path).where(F.octet_length("value") == 8).count() == n
    path, n = _written(spark, lambda: changelogs.changelog_compaction(spark, odd), "compaction-*/compacted")
    assert spark.read.parquet(path).count() == n


def test_quarantines_keep_original_bytes(spark, odd):
    for job, pattern in ((topics.quarantine_bad_records, "bad-records-*/quarantine"), (changelogs.quarantine_bad_count_updates, "bad-updates-*/quarantine")):
        path, n = _written(spark, lambda: job(spark, odd), pattern)
        kept = spark.read.parquet(path)
        assert kept.count() == n > 0
        assert dict(kept.dtypes)["key"] == dict(kept.dtypes)["value"] == "binary"


def test_retried_batch_replaces_its_updates(spark, scratch):
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    write_batch_updates(spark.createDataFrame([(first, "a", 1), (second, "a", 2)], "day date, word string, count long"), f"{scratch}/t", "day")
    write_batch_updates(spark.createDataFrame([(second, "a", 3)], "day date, word string, count long"), f"{scratch}/t", "day")
    got = read_count_updates(spark, f"{scratch}/t", "day date").collect()
    assert sorted(map(tuple, got)) == [(first, "a", 1), (second, "a", 3)]


def test_totals_of_a_hot_word_rise_over_files_in_name_order(spark, scratch):
    counts = spark.createDataFrame([("hot", 50_000), ("rare", 2)], "word string, count long")
    write_count_updates(per_record_changelog(counts), f"{scratch}/t")
    totals = []
    for file in sorted(Path(scratch, "t").glob("*.parquet")):
        totals += [r["count"] for r in read_count_updates(spark, str(file)).where("word = 'hot'").collect()]
    assert totals == list(range(1, 50_001))


def test_updates_per_occurrence_are_written_in_order_as_they_come(spark, scratch):
    counts = spark.createDataFrame([("hot", 50_000), ("rare", 2), ("a", 1)], "word string, count long")
    write_count_updates(per_record_changelog(counts), f"{scratch}/t", in_order=True)
    updates = []
    for file in sorted(Path(scratch, "t").glob("*.parquet")):
        updates += [tuple(r) for r in read_count_updates(spark, str(file)).collect()]
    assert updates == [("a", 1), *(("hot", i) for i in range(1, 50_001)), ("rare", 1), ("rare", 2)]

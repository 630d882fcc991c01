"""Micro-batches reach a topic whole and once, and metrics outlast Spark's short history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.sources import files
from wordloom.sources.targets import Broker, Folder, target
from wordloom.streaming import jobs, metrics, replay

LINES = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def topic_rows(spark, texts, first=0):
    return spark.createDataFrame([("t", 0, i, None, None, t.encode()) for i, t in enumerate(texts, first)], LINES)


def words_seen(spark, path):
    counts = spark.read.parquet(path)
    return sorted((bytes(r.key).decode(), int.from_bytes(r.value, "big")) for r in counts.collect())


def read_on(spark, counts, out):
    """Let a consumer read what is new in the count topic."""
    stream = spark.readStream.schema("key binary, value binary").parquet(counts)
    stream.writeStream.option("checkpointLocation", f"{out}-ck").trigger(availableNow=True).start(out).awaitTermination()


@pytest.mark.parametrize("after_rename", [False, True])
def test_retried_batch_is_published_once_to_a_running_consumer(spark, scratch, monkeypatch, after_rename):
    topic, counts, seen = (f"{scratch}/{n}" for n in ("topic", "counts", "seen"))
    run = lambda: jobs.start_word_count(jobs.topic_stream(spark, topic), counts, f"{scratch}/ck").awaitTermination()
    topic_rows(spark, ["a b", "a"]).write.parquet(topic)
    run()
    read_on(spark, counts, seen)
    topic_rows(spark, ["a c"], 2).write.mode("append").parquet(topic)

    def lost(*args):
        if after_rename:
            move(*args)
        raise OSError("the driver was lost")

    move = files.move
    monkeypatch.setattr(files, "move", lost)
    with pytest.raises(Exception, match="the driver was lost"):
        run()
    monkeypatch.undo()
    read_on(spark, counts, seen)
    run()
    topic_rows(spark, ["c"], 3).write.mode("append").parquet(topic)
    run()
    read_on(spark, counts, seen)
    assert words_seen(spark, seen) == words_seen(spark, counts) == [("a", 2), ("a", 3), ("b", 1), ("c", 1), ("c", 2)]


def test_records_for_a_broker(spark):
    out = Broker("host:9092", "words", {"acks": "all"})
    rows = spark.createDataFrame([(b"k", b"v", 1), (None, b"", 2)], "key binary, value binary, offset long")
    sent = out.records(rows, 7)
    assert sent.columns == ["key", "value", "headers"]
    assert [[(h.key, bytes(h.value)) for h in r.headers] for r in sent.collect()] == [[("batch_id", b"7")]] * 2
    headed = rows.withColumn("headers", F.expr("array(named_struct('key', 'h', 'value', X'01'))"))
    assert [h.key for h in out.records(headed, 7).first().headers] == ["h", "batch_id"]
    assert target("path") == Folder("path") and target(out) is out


def test_metrics_of_more_batches_than_spark_remembers(spark, scratch):
    topic_rows(spark, ["x y", " z"] * 60).repartition(120, "offset").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    count = F.count(F.lit(1)).alias("n")
    start = lambda name: stream.observe(name, count).writeStream.format("noop").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    metrics.run_recorded(spark, start, "seen", f"{scratch}/metrics")
    assert metrics.read_metrics(spark, f"{scratch}/metrics", ["n"]).count() > 100
    assert metrics.total_metrics(spark, f"{scratch}/metrics", ["n"]).first().n == 120
    assert metrics.total_metrics(spark, f"{scratch}/nothing", ["n"]).first().n == 0


def test_byte_limit_makes_several_batches_and_resumes_between_them(spark, scratch):
    topic, counts = f"{scratch}/topic", f"{scratch}/counts"
    for i in range(4):
        topic_rows(spark, ["a b"], i).coalesce(1).write.mode("append").parquet(topic)
    run = lambda: jobs.start_word_count(jobs.topic_stream(spark, topic, batch_bytes=1), counts, f"{scratch}/ck").awaitTermination()
    run()
    assert len(files.folders(spark, counts)) == 4
    topic_rows(spark, ["b"], 4).coalesce(1).write.mode("append").parquet(topic)
    run()
    assert words_seen(spark, f"{counts}/batch_id=4") == [("b", 5)]


def test_deliveries_arrive_in_order(spark, scratch):
    rows = topic_rows(spark, ["a", "b", "c", "d", "e"])
    parts = replay.slices(rows, 2)
    seen = []
    for name in replay.deliveries(parts, F.when(F.col("offset") < 4, F.col("slice")), f"{scratch}/topic"):
        seen.append((name, spark.read.schema(LINES).parquet(f"{scratch}/topic").count()))
    assert seen == [("000000", 3), ("000001", 4), ("__HIVE_DEFAULT_PARTITION__", 5)]

"""Named jobs that run a streaming query over the input topic and return its result.

Each run gets a fresh folder under the session's checkpoint folder for its
checkpoint and output, reads the ``line_records`` table of ``folder`` as a
topic from its earliest record, and drains it with an available-now trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wordloom.functions import decode_utf8
from wordloom.plans.ingest import append_ingested, requests
from wordloom.session import new_work_dir
from wordloom.sources import COUNT_TOPIC_SCHEMA, ingest_records, read_topic_stream
from wordloom.streaming import jobs
from wordloom.streaming.metrics import run_recorded, total_metrics

# Patterns rather than plain names: a stream then reads a table stored as one file or as a folder of files.
LINES_GLOB = "line_records.parque[t]"
UPDATES_GLOB = "count_changelog.parque[t]"
UPDATE_FILES_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("batch_id", T.IntegerType())]
)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The running word count as a stream; returns the final count table (view ``word_counts``)."""
    work = new_work_dir(spark, "word-count")
    return jobs.run_word_count(spark, folder, work, file_glob=LINES_GLOB)


def peek_token_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Records, tokens and empty tokens that the running word count reports per micro-batch, added up."""
    work = new_work_dir(spark, "token-metrics")
    stream = jobs.topic_stream(spark, folder, LINES_GLOB)
    start = lambda name: jobs.start_word_count(stream, f"{work}/count_updates", f"{work}/checkpoint", metrics_name=name)
    run_recorded(spark, start, "token_metrics", f"{work}/metrics")
    return total_metrics(spark, f"{work}/metrics", ["n_records", "n_tokens", "n_empty"])


def _windowed(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    work = new_work_dir(spark, name)
    stream = jobs.topic_stream(spark, folder, LINES_GLOB)
    q = jobs.start_windowed_count(stream, f"{work}/updates", f"{work}/checkpoint", **kw)
    q.awaitTermination()
    return jobs.windowed_counts_table(spark, f"{work}/updates")


def windowed_word_count_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per tumbling UTC hour of event time; late records still count."""
    return _windowed(spark, folder, "windowed-hourly", window="1 hour")


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over one-hour windows sliding every fifteen minutes.

    The stream counts each record once, in its quarter of an hour.
    """
    return jobs.sliding_counts(_windowed(spark, folder, "sliding", window="15 minutes"), "1 hour", "15 minutes")


def streaming_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each input record passed downstream exactly once, as stored."""
    work = new_work_dir(spark, "dedup")
    q = jobs.start_dedup(jobs.topic_stream(spark, folder, LINES_GLOB), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def pipe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the input topic to a pipe topic folder as a stream; returns the copy, decoded."""
    work = new_work_dir(spark, "pipe")
    q = jobs.start_pipe(jobs.topic_stream(spark, folder, LINES_GLOB), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    return out.select("partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the input topic into a token topic folder as a stream; returns the tokens, decoded."""
    work = new_work_dir(spark, "line-split")
    q = jobs.start_line_split(jobs.topic_stream(spark, folder, LINES_GLOB), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    return out.select("partition", "offset", "pos", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def consume_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the count topic from its start with its own checkpoint, quarantining bad values."""
    work = new_work_dir(spark, "consumer")
    stream = jobs.topic_stream(spark, folder, UPDATES_GLOB, schema=COUNT_TOPIC_SCHEMA)
    q = jobs.start_consumer(stream, f"{work}/out", f"{work}/checkpoint", quarantine_path=f"{work}/quarantine")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").select("partition", "offset", "word", "count", "line")


def word_count_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest submitted texts, count words with one update per occurrence, and consume the updates.

    Ingest appends each distinct request as a null-keyed record to its own
    topic folder; the word count reads that folder together with the input
    topic and publishes per-occurrence updates; a consumer with its own
    checkpoint reads those updates from the start and renders them.
    """
    work = new_work_dir(spark, "feed")
    append_ingested(jobs.ingested_topic_rows(ingest_records(requests(spark, folder))), f"{work}/ingested")
    topic = jobs.topic_stream(spark, folder, LINES_GLOB).unionByName(jobs.topic_stream(spark, f"{work}/ingested"))
    q = jobs.start_word_count(
        topic, f"{work}/count_updates", f"{work}/count_checkpoint", per_record_path=f"{work}/per_record_updates"
    )
    q.awaitTermination()
    updates = read_topic_stream(spark, f"{work}/per_record_updates", UPDATE_FILES_SCHEMA)
    c = jobs.start_consumer(updates, f"{work}/consumed", f"{work}/consumer_checkpoint", dedupe=False)
    c.awaitTermination()
    return spark.read.parquet(f"{work}/consumed").select("word", "count", "line")

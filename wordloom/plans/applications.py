"""Named jobs that stop and go on: streams whose topic grows while the applications run again and again.

Each replays the ``line_records`` table of ``folder`` into a topic folder of
its own, delivery by delivery.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans import duck, topics
from wordloom.session import new_work_dir
from wordloom.sources import read_table
from wordloom.sources.files import make_folder
from wordloom.streaming import jobs
from wordloom.streaming.applications import APPLICATIONS, Application
from wordloom.streaming.replay import deliveries, slices

#: End of the log's first week.
CUT_OVER = datetime(2026, 3, 9, tzinfo=timezone.utc)
#: Deliveries of a topic in which some records come too late for a watermark of minutes.
LATE_DELIVERIES = 32


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_records")


def _in_week(cut_over: datetime):
    """Delivery 0 up to the cut-over, delivery 1 after it."""
    return (F.col("timestamp") >= F.lit(cut_over)).cast("int")


def word_count_restart(spark: SparkSession, folder: str, cut_over: datetime = CUT_OVER) -> DataFrame:
    """Word count stopped at the cut-over and resumed from its checkpoint; returns the final count table."""
    work = new_work_dir(spark, "word-count-restart")
    for _ in deliveries(_lines(spark, folder), _in_week(cut_over), f"{work}/topic"):
        jobs.run_word_count(spark, f"{work}/topic", f"{work}/job")
    return jobs.counts_view(spark, f"{work}/job/count_updates")


def word_count_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The count topic as its consumers receive it, from a word count that gets the log date by date (UTC).

    Every date is one micro-batch.  Returns the published updates, bytes as stored.
    """
    work = new_work_dir(spark, "word-count-topic")
    topic, counts = f"{work}/topic", f"{work}/counts"

    def start():
        stream = jobs.topic_stream(spark, topic, batch_bytes=(1 << 63) - 1)
        return jobs.start_word_count(stream, counts, f"{work}/checkpoint", available_now=jobs.AT_ONCE)

    jobs.run_through(deliveries(_lines(spark, folder), F.to_date("timestamp"), topic), start)
    return spark.read.schema("key binary, value binary, batch_id long").parquet(counts).select("batch_id", "key", "value")


WORD_COUNT_TOPIC_SQL = f"""
WITH {duck.line_tokens_cte()},
days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS batch_id FROM (SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM recs)),
counts AS (SELECT batch_id, word, count(*) AS n FROM toks JOIN days ON day = CAST(timestamp AS DATE) GROUP BY ALL)
SELECT batch_id, encode(word) AS key,
       unhex(printf('%016x', CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT))) AS value
FROM counts
"""


def line_split_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The split topic that a line split stopped half-way and resumed has stored, bytes as stored."""
    work = new_work_dir(spark, "line-split-topic")
    application = Application(spark, "linesplit-app", work)
    halves = slices(_lines(spark, folder), 2)
    for _ in deliveries(halves, F.col("slice"), f"{work}/topic"):
        application.run(jobs.topic_stream(spark, f"{work}/topic"))
    return spark.read.parquet(application.output).select("partition", "offset", "pos", "key", "value")


LINE_SPLIT_TOPIC_SQL = f"""
SELECT partition, "offset", pos, encode(key) AS key, encode(value) AS value FROM ({topics.LINE_SPLIT_SQL})
"""


def application_runs(spark: SparkSession, folder: str, cut_over: datetime = CUT_OVER) -> DataFrame:
    """Three runs of every application: over the first week, over the whole log, and once more with nothing new.

    Returns, per application and run, the records it processed and what its
    output then holds: records, tokens, or distinct tokens.
    """
    work = new_work_dir(spark, "application-runs")
    topic = f"{work}/topic"
    make_folder(spark, topic)
    arrivals = deliveries(_lines(spark, folder), _in_week(cut_over), topic)
    rows = []
    for run in (1, 2, 3):
        next(arrivals, None)
        for name in APPLICATIONS:
            # Found again by its name alone.
            application = Application(spark, name, work)
            n_read = application.run(jobs.topic_stream(spark, topic))
            held = spark.read.parquet(application.output)
            rows.append((name, run, n_read, held.select("key").distinct().count() if name == "wordcount-app" else held.count()))
    return spark.createDataFrame(rows, "application_id string, run int, records_read long, results long")


APPLICATION_RUNS_SQL = f"""
WITH {duck.line_tokens_cte()},
ends AS (SELECT unnest([1, 2, 3]) AS run, unnest([TIMESTAMPTZ '2026-03-09 00:00:00+00', 'infinity', 'infinity']) AS upto,
                unnest([TIMESTAMPTZ '-infinity', '2026-03-09 00:00:00+00', 'infinity']) AS since),
read AS (SELECT run, count(*) FILTER (timestamp >= since AND timestamp < upto) AS records_read, count(*) FILTER (timestamp < upto) AS records
         FROM recs, ends GROUP BY run),
split AS (SELECT run, count(*) FILTER (timestamp < upto) AS tokens
          FROM ({topics.LINE_SPLIT_SQL}) JOIN recs USING (partition, "offset"), ends GROUP BY run),
counted AS (SELECT run, count(DISTINCT word) FILTER (timestamp < upto) AS words FROM toks, ends GROUP BY run)
SELECT application_id, CAST(run AS INTEGER) AS run, records_read,
       CASE application_id WHEN 'pipe-app' THEN records WHEN 'linesplit-app' THEN tokens ELSE words END AS results
FROM read JOIN split USING (run) JOIN counted USING (run), (SELECT unnest(['pipe-app', 'linesplit-app', 'wordcount-app']) AS application_id)
"""


def watermark_hourly_count(spark: SparkSession, folder: str, count: int = LATE_DELIVERIES) -> DataFrame:
    """Hourly word counts that drop records which come too late: over ten minutes behind the latest event time.

    The topic arrives in ``count`` deliveries, in offset order within each
    partition.  Spark compares a delivery's records with the event times seen
    up to the delivery before last, so only records behind those are dropped.
    """
    work = new_work_dir(spark, "watermark-hourly")
    parts = slices(_lines(spark, folder), count)

    def start():
        stream = jobs.topic_stream(spark, f"{work}/topic")
        return jobs.start_windowed_count(stream, f"{work}/updates", f"{work}/checkpoint", late_horizon="10 minutes", available_now=jobs.AT_ONCE)

    jobs.run_through(deliveries(parts, F.col("slice"), f"{work}/topic"), start)
    return jobs.windowed_counts_table(spark, f"{work}/updates")

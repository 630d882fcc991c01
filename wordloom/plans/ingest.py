"""Jobs over the ingest endpoint's request log (``ingest_requests``).

Each distinct request becomes one null-keyed record of the input topic
whose value is the submitted text, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import decode_utf8, tokenize, lowercase
from wordloom.operators.counts import count_by, per_record_changelog, record_tokens, word_counts
from wordloom.plans import duck
from wordloom.plans.words import lines
from wordloom.session import new_work_dir
from wordloom.sources import ingest_records, read_table, unique_records, write_records


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_requests")


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append one null-keyed record per distinct request to a topic folder, its text exactly as submitted; returns the records."""
    topic = f"{new_work_dir(spark, 'ingest')}/topic"
    append_ingested(ingest_records(requests(spark, folder)), topic)
    sent = spark.read.parquet(topic)
    return sent.select("request_id", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp")


INGEST_LINES_SQL = """
SELECT DISTINCT request_id, CAST(NULL AS VARCHAR) AS key, words AS value, received_at AS timestamp FROM ingest_requests
"""


def append_ingested(records: DataFrame, topic_path: str) -> None:
    """Append ingested records to the input topic folder in arrival order (ties by request id).

    Values are stored as UTF-8 bytes; a failed write raises and fails the job.
    """
    order = ["timestamp", "request_id"] if "request_id" in records.columns else ["timestamp", "offset"]
    write_records(records.orderBy(*order), topic_path, mode="append")


def _text_tokens(c):
    return tokenize(lowercase(c))


def ingest_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the distinct submitted texts, with no trimming before splitting."""
    recs = ingest_records(requests(spark, folder)).select("value")
    return word_counts(record_tokens(recs, tokens=_text_tokens, pos=None))


INGEST_WORD_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, words FROM ingest_requests),
t AS (SELECT unnest({duck.tokens(duck.lower('words'))}) AS word FROM r)
SELECT word, count(*) AS count FROM t GROUP BY word
"""


def ingest_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: distinct requests, characters submitted and blank submissions."""
    sized = requests(spark, folder).withColumns({"size": F.char_length("words"), "blank": ~F.col("words").rlike("[A-Za-z0-9_]")})
    r = unique_records(sized, ["received_at", "size", "blank"], id_cols=["request_id"])
    return r.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("chars"),
        F.count_if("blank").alias("blank"),
    )


INGEST_DAILY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at, words FROM ingest_requests)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests, CAST(sum(length(words)) AS BIGINT) AS chars,
  count(*) FILTER (WHERE NOT regexp_matches(words, '[A-Za-z0-9_]')) AS blank
FROM r GROUP BY 1
"""


def feed_input(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count feed's input: ingested texts plus the input topic's distinct records."""
    ingested = ingest_records(requests(spark, folder)).select("value")
    topic = lines(spark, folder, "value").select(decode_utf8("value").alias("value"))
    return ingested.unionByName(topic)


def render_update(word, count):
    """The consumer's rendering of an update: '> word: count'."""
    return F.concat(F.lit("> "), word, F.lit(": "), count.cast("string"))


def word_count_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-occurrence update of the feed's word count, rendered for the consumer."""
    counts = word_counts(record_tokens(feed_input(spark, folder), tokens=_text_tokens, pos=None))
    per_occurrence = per_record_changelog(counts)
    return per_occurrence.select("word", "count", render_update(F.col("word"), F.col("count")).alias("line"))


WORD_COUNT_FEED_SQL = f"""
WITH vals AS (SELECT words AS v FROM (SELECT DISTINCT request_id, words FROM ingest_requests)
  UNION ALL SELECT {duck.decode('value')} AS v FROM {duck.distinct_lines()}),
t AS (SELECT unnest({duck.tokens(duck.lower('v'))}) AS word FROM vals),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word),
e AS (SELECT word, CAST(unnest(range(1, n + 1)) AS BIGINT) AS count FROM c)
SELECT word, count, '> ' || word || ': ' || CAST(count AS VARCHAR) AS line FROM e
"""


def ingest_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that were submitted more often than the input topic holds them as records without a key.

    The endpoint answers before its write has ended, so a text can get lost.
    Texts are compared byte by byte, and equal ones by their numbers.
    """
    sent = count_by(ingest_records(requests(spark, folder)).select("value"), "value", name="submitted")
    held = lines(spark, folder, "key", "value").where("key IS NULL AND value IS NOT NULL")
    held = count_by(held.select(F.col("value").alias("bytes")), "bytes", name="delivered")
    both = sent.join(held, F.col("value").cast("binary") == F.col("bytes"), "left").withColumn("delivered", F.coalesce("delivered", F.lit(0)))
    return both.where("submitted > delivered").select(F.col("value").alias("words"), "submitted", "delivered")


INGEST_DELIVERY_AUDIT_SQL = f"""
WITH sent AS (SELECT words, count(*) AS submitted FROM (SELECT DISTINCT request_id, words FROM ingest_requests) GROUP BY words),
held AS (SELECT value, count(*) AS n FROM {duck.distinct_lines()} WHERE key IS NULL AND value IS NOT NULL GROUP BY value)
SELECT words, submitted, coalesce(n, 0) AS delivered FROM sent LEFT JOIN held ON value = encode(words) WHERE submitted > coalesce(n, 0)
"""

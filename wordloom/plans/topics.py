"""Record-level jobs over the input topic: copies, splits, quality and traffic reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions import case_tokens, decode_utf8, is_utf8, lowercase
from wordloom.operators.counts import count_by, count_by_key
from wordloom.operators.ordered import prefix_max_before
from wordloom.plans import duck
from wordloom.plans.words import lines
from wordloom.session import new_work_dir
from wordloom.sources import read_table, unique_records, write_quarantine

# The period the log covers; hourly activity is measured over all of its hours.
LOG_PERIOD_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
LOG_PERIOD_END = datetime(2026, 3, 16, tzinfo=timezone.utc)

LATE_AFTER_SECONDS = 60
SESSION_GAP_MINUTES = 30
ANOMALY_SIGMAS = 3


def pipe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with key and value decoded as UTF-8, nulls and empties kept."""
    recs = lines(spark, folder, "key", "value")
    return recs.select("partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


PIPE_RECORDS_SQL = f"""
SELECT partition, "offset", {duck.decode('key')} AS key, {duck.decode('value')} AS value FROM {duck.distinct_lines()}
"""


def line_split(spark: SparkSession, folder: str) -> DataFrame:
    """One record per case-preserved token, under its line's key, with the token's position."""
    recs = lines(spark, folder, "key", "value")
    return recs.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        F.posexplode(case_tokens("value")).alias("pos", "value"),
    ).select("partition", "offset", F.col("pos").cast("int").alias("pos"), "key", "value")


LINE_SPLIT_SQL = f"""
WITH recs AS (SELECT partition, "offset", {duck.decode('key')} AS key, {duck.tokens(duck.decode('value'))} AS ws
  FROM {duck.distinct_lines()} WHERE value IS NOT NULL)
SELECT partition, "offset", CAST(unnest(range(len(ws))) AS INTEGER) AS pos, key, unnest(ws) AS value FROM recs
"""


def split_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One record per physical line (cut at line feeds) of each value, keeping the key."""
    recs = lines(spark, folder, "key", "value").where(F.col("value").isNotNull())
    return recs.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        F.posexplode(F.split(decode_utf8("value"), "\n", -1)).alias("line_no", "value"),
    ).select("partition", "offset", F.col("line_no").cast("int").alias("line_no"), "key", "value")


SPLIT_VALUE_LINES_SQL = f"""
WITH recs AS (SELECT partition, "offset", {duck.decode('key')} AS key, string_split({duck.decode('value')}, chr(10)) AS l
  FROM {duck.distinct_lines()} WHERE value IS NOT NULL)
SELECT partition, "offset", CAST(unnest(range(len(l))) AS INTEGER) AS line_no, key, unnest(l) AS value FROM recs
"""


def dedup_redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with its stored columns and the number of copies delivered."""
    table = read_table(spark, folder, "line_records")
    return unique_records(table, ["timestamp", "key", "value"], copies="copies").drop("topic")


DEDUP_REDELIVERED_RECORDS_SQL = """
SELECT partition, "offset", any_value(timestamp) AS timestamp, any_value(key) AS key, any_value(value) AS value, count(*) AS copies
FROM line_records GROUP BY topic, partition, "offset"
"""


def bad_records(records: DataFrame) -> DataFrame:
    """Records that cannot be processed cleanly, with the first problem found.

    ``null_value``: no value; ``bad_value``: value bytes not well-formed
    UTF-8; ``bad_key``: key bytes not well-formed UTF-8.
    """
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_utf8("value"), "bad_value")
        .when(F.col("key").isNotNull() & ~is_utf8("key"), "bad_key")
    )
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine input records with a null value or with key or value bytes that are not valid UTF-8, and list them."""
    path = f"{new_work_dir(spark, 'bad-records')}/quarantine"
    write_quarantine(bad_records(lines(spark, folder, "key", "value")), path)
    return spark.read.parquet(path).select("partition", "offset", "reason", F.octet_length("value").cast("int").alias("value_bytes"))


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT partition, "offset",
  CASE WHEN value IS NULL THEN 'null_value' WHEN try(decode(value)) IS NULL THEN 'bad_value' ELSE 'bad_key' END AS reason,
  CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM {duck.distinct_lines()}
WHERE value IS NULL OR try(decode(value)) IS NULL OR (key IS NOT NULL AND try(decode(key)) IS NULL)
"""


def records_per_partition_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and UTC hour: records, value bytes and null values."""
    sized = read_table(spark, folder, "line_records").withColumn("size", F.octet_length("value"))
    recs = unique_records(sized, ["timestamp", "size"])
    return recs.groupBy("partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("value_bytes"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
    )


RECORDS_PER_PARTITION_HOURLY_SQL = f"""
SELECT partition, date_trunc('hour', timestamp) AS hour, count(*) AS records,
  CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM {duck.distinct_lines()} GROUP BY 1, 2
"""


def count_by_record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of records per decoded key, ignoring null keys and null values."""
    flagged = read_table(spark, folder, "line_records").withColumn("filled", F.when(F.col("value").isNotNull(), True))
    recs = unique_records(flagged, ["key", "filled"]).select(decode_utf8("key").alias("key"), "filled")
    return count_by_key(recs, value="filled")


COUNT_BY_RECORD_KEY_SQL = f"""
SELECT {duck.decode('key')} AS key, count(*) AS count FROM {duck.distinct_lines()}
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""


def _normalized_key(c):
    return lowercase(F.regexp_replace(c, r"^\s+|\s+$", ""))


def key_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only in case or surrounding white space, with their record counts."""
    keys = count_by(
        lines(spark, folder, "key").where(F.col("key").isNotNull()).select(decode_utf8("key").alias("key")),
        "key",
        name="records",
    ).withColumn("normalized", _normalized_key(F.col("key")))
    variants = Window.partitionBy("normalized")
    return (
        keys.withColumn("__n", F.count(F.lit(1)).over(variants))
        .where(F.col("__n") >= 2)
        .select("normalized", "key", "records")
    )


KEY_VARIANT_REPORT_SQL = f"""
WITH k AS (SELECT {duck.decode('key')} AS key, count(*) AS records FROM {duck.distinct_lines()} WHERE key IS NOT NULL GROUP BY 1),
n AS (SELECT {duck.lower("regexp_replace(key, '^\\s+|\\s+$', '', 'g')")} AS normalized, key, records FROM k)
SELECT normalized, key, records FROM n WHERE normalized IN (SELECT normalized FROM n GROUP BY 1 HAVING count(*) >= 2)
"""


def late_record_report(spark: SparkSession, folder: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Records created more than a minute before some record stored ahead of them in their partition."""
    recs = lines(spark, folder, "timestamp")
    withmax = prefix_max_before(recs, ["topic", "partition"], "offset", "timestamp", "prior_max")
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return withmax.select("partition", "offset", "timestamp", lateness.alias("lateness_us")).where(
        F.col("lateness_us") > late_after_seconds * 1_000_000
    )


LATE_RECORD_REPORT_SQL = f"""
WITH r AS (SELECT partition, "offset", timestamp,
  max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {duck.distinct_lines('topic, partition, "offset", timestamp')})
SELECT partition, "offset", timestamp, epoch_us(prior_max) - epoch_us(timestamp) AS lateness_us FROM r
WHERE epoch_us(prior_max) - epoch_us(timestamp) > 60000000
"""


def anomalous_key_hours(
    spark: SparkSession,
    folder: str,
    period_start: datetime = LOG_PERIOD_START,
    period_end: datetime = LOG_PERIOD_END,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Hours in which a key sent more than mean + 3 standard deviations of its hourly records.

    Mean and (population) deviation are over every hour of the period, hours
    without records counting zero; they follow from the per-key sums of the
    non-empty hours, so no key is ever paired with all hours.
    """
    n_hours = int((period_end - period_start).total_seconds() // 3600)
    recs = lines(spark, folder, "timestamp", "key").where(F.col("key").isNotNull())
    hourly = count_by(
        recs.select(decode_utf8("key").alias("key"), F.date_trunc("hour", "timestamp").alias("hour")),
        "key",
        "hour",
        name="records",
    )
    stats = hourly.groupBy("key").agg(
        (F.sum("records") / F.lit(n_hours)).alias("mean"),
        (F.sum(F.col("records").cast("double") * F.col("records")) / F.lit(n_hours)).alias("__m2"),
    )
    stats = stats.select("key", "mean", F.sqrt(F.greatest(F.col("__m2") - F.col("mean") ** 2, F.lit(0.0))).alias("stddev"))
    out = hourly.join(stats, "key")
    return out.where(F.col("records") > F.col("mean") + sigmas * F.col("stddev")).select(
        "key", "hour", "records", "mean", "stddev"
    )


ANOMALOUS_KEY_HOURS_SQL = f"""
WITH r AS (SELECT {duck.decode('key')} AS key, date_trunc('hour', timestamp) AS hour FROM {duck.distinct_lines()} WHERE key IS NOT NULL),
h AS (SELECT key, hour, count(*) AS records FROM r GROUP BY 1, 2),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:00:00+00', INTERVAL 1 HOUR)) AS hour),
keys AS (SELECT DISTINCT key FROM h),
full_ AS (SELECT k.key, hs.hour, coalesce(h.records, 0) AS records FROM keys k CROSS JOIN hours hs LEFT JOIN h ON h.key = k.key AND h.hour = hs.hour),
s AS (SELECT key, avg(records) AS mean, stddev_pop(records) AS stddev FROM full_ GROUP BY key)
SELECT h.key, h.hour, h.records, s.mean, s.stddev FROM h JOIN s ON h.key = s.key WHERE h.records > s.mean + 3 * s.stddev
"""


def key_activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions per key: runs of records with no gap over thirty minutes.

    Records of a key in one slice of time as long as the gap are never apart
    by more than it, so slices are summed up first and only neighbouring
    slices are compared.  A key has one row per active slice there, however
    many records it holds.  A session ends ``gap`` after its last record.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    recs = lines(spark, folder, "timestamp", "key").where(F.col("key").isNotNull())
    slices = recs.groupBy(decode_utf8("key").alias("key"), F.floor(F.unix_micros("timestamp") / gap_us).alias("slice")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records")
    )
    in_order = Window.partitionBy("key").orderBy("slice")
    idle_us = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = slices.withColumn("opens", F.coalesce((idle_us > gap_us).cast("long"), F.lit(0)))
    sessions = opened.withColumn("session", F.sum("opens").over(in_order)).groupBy("key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last"), F.sum("records").alias("records")
    )
    return sessions.select(
        "key",
        "session_start",
        (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "records",
    )


KEY_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT {duck.decode('key')} AS key, timestamp, topic, partition, "offset" FROM {duck.distinct_lines()} WHERE key IS NOT NULL),
g AS (SELECT key, timestamp, topic, partition, "offset", CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp, topic, partition, "offset") > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS brk FROM r),
s AS (SELECT key, timestamp, sum(brk) OVER (PARTITION BY key ORDER BY timestamp, topic, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT key, min(timestamp) AS session_start, max(timestamp) + INTERVAL 30 MINUTES AS session_end, count(*) AS records FROM s GROUP BY key, sid
"""

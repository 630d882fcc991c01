"""A history of word counts, made from the word-count update topic.

Every row is a period in which a word's count stayed the same.  The history
is stored so that the counts at one moment can be read without the rest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import decode_long, decode_utf8, long_value_ok
from wordloom.operators.ordered import prefix_max_before, previous_row, running_sum
from wordloom.plans import duck
from wordloom.plans.changelogs import duck_long, updates
from wordloom.session import new_work_dir

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS
#: Blocks of 2**0 to 2**LEVELS days; the largest covers every timestamp since 1970.
LEVELS = 27
#: Level of the periods that still last.
OPEN = -1


def count_periods(records: DataFrame) -> DataFrame:
    """Periods (word, valid_from, valid_to, count) of equal counts from distinct update records.

    A record takes effect at the greatest timestamp of its partition up to its
    offset.  A word's count is the sum of its latest totals in all partitions.
    ``valid_to`` is null while a period lasts.  Each step orders one hour of a
    word's changes at a time, so a word that changes often fills no task.
    """
    timed = prefix_max_before(records.withColumn("own", F.unix_micros("timestamp")), ["topic", "partition"], "offset", "own", "before")
    totals = timed.where(long_value_ok("value")).select(
        "topic", "partition", "offset", F.greatest("own", "before").alias("at"), decode_utf8("key").alias("word"),
        decode_long("value").cast("decimal(20,0)").alias("total"),  # differences of totals may exceed a long
    )
    place = ["topic", "partition", "word"]
    latest = totals.groupBy(*place, "at").agg(F.max_by("total", "offset").alias("total"))
    steps = previous_row(latest, place, "at", ["total"], chunk_width=HOUR_MICROS)
    rise = F.coalesce("total", F.lit(0)) - F.coalesce("prev_total", F.lit(0))
    gained = F.col("total").isNotNull().cast("long") - F.col("prev_total").isNotNull().cast("long")
    moments = steps.groupBy("word", "at").agg(F.sum(rise).alias("rise"), F.sum(gained).alias("gained"))
    for step, level in (("rise", "count"), ("gained", "holders")):
        moments = running_sum(moments, ["word"], "at", step, level, chunk_width=HOUR_MICROS)
    # Another partition may gain or lose a total without changing the count.
    appears_or_ends = (F.col("gained") != 0) & ((F.col("holders") == 0) | (F.col("holders") == F.col("gained")))
    changes = moments.where((F.col("rise") != 0) | appears_or_ends).withColumn("back", -F.col("at"))
    periods = previous_row(changes, ["word"], "back", ["back"], chunk_width=HOUR_MICROS).where("holders > 0")
    return periods.select(
        "word", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(-F.col("prev_back")).alias("valid_to"),
        F.col("count").cast("long").alias("count"),
    )


def write_history(periods: DataFrame, path: str) -> None:
    """Store periods by the smallest block of 1, 2, 4, ... days that covers them; those that last, apart.

    All periods of a block of several days contain its middle, so it holds one
    row per word at most, however long the history grows.
    """
    first = F.floor(F.unix_micros("valid_from") / F.lit(DAY_MICROS)).cast("long")
    last = F.floor((F.unix_micros("valid_to") - 1) / F.lit(DAY_MICROS)).cast("long")
    apart = first.bitwiseXOR(last)
    level = F.when(F.col("valid_to").isNull(), OPEN).when(apart == 0, 0).otherwise(F.length(F.bin(apart)))
    placed = periods.withColumn("level", level)
    block = F.when(F.col("level") == OPEN, F.lit(0)).otherwise(F.call_function("shiftright", first, F.col("level")))
    placed.withColumn("block", block.cast("long")).write.partitionBy("level", "block").parquet(path)


def counts_at(spark: SparkSession, path: str, moment: datetime) -> DataFrame:
    """The count table (word, count) as it was at a moment (with time zone), from one block of each size."""
    day = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)).days
    wanted = F.col("level") == OPEN
    for level in range(LEVELS + 1):
        wanted |= (F.col("level") == level) & (F.col("block") == day >> level)
    valid = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return spark.read.parquet(path).where(wanted).where(valid).select("word", "count")


def count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all published counts and return its periods."""
    path = f"{new_work_dir(spark, 'count-history')}/periods"
    write_history(count_periods(updates(spark, folder, "timestamp", "key", "value")), path)
    return spark.read.parquet(path).drop("level", "block")


COUNT_HISTORY_SQL = f"""
WITH u AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS moment
  FROM (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM count_changelog)),
t AS (SELECT topic, partition, moment, {duck.decode('key')} AS word, {duck_long('value')} AS total, "offset"
  FROM u WHERE value IS NULL OR octet_length(value) = 8),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY topic, partition, word, moment ORDER BY "offset" DESC) = 1),
m AS (SELECT * FROM (SELECT DISTINCT word, moment FROM l) JOIN (SELECT DISTINCT word, topic, partition FROM l) USING (word)),
s AS (SELECT m.word, m.moment, sum(l.total) AS count
  FROM m ASOF LEFT JOIN l ON l.word = m.word AND l.topic = m.topic AND l.partition = m.partition AND m.moment >= l.moment GROUP BY ALL),
c AS (SELECT * FROM s QUALIFY count IS DISTINCT FROM lag(count) OVER (PARTITION BY word ORDER BY moment)),
p AS (SELECT word, moment AS valid_from, lead(moment) OVER (PARTITION BY word ORDER BY moment) AS valid_to, CAST(count AS BIGINT) AS count FROM c)
SELECT * FROM p WHERE count IS NOT NULL
"""

"""Jobs over the word-count update topic (``count_changelog``).

Each record carries a word (UTF-8 key bytes) and its running total (an
8-byte big-endian value); a null value deletes the word.  These jobs
decode, validate, compact and replay that topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import decode_long, decode_utf8, is_utf8, long_value_ok
from wordloom.operators.ordered import expand_range, prefix_max_before, previous_row, running_sum
from wordloom.plans import duck
from wordloom.plans.words import WORD_COUNT_SQL, word_count_table
from wordloom.session import new_work_dir
from wordloom.sources import read_table, unique_records, write_quarantine


def updates(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct records of count_changelog with the record id and ``cols``."""
    return unique_records(read_table(spark, folder, "count_changelog"), cols)


def duck_long(col: str) -> str:
    """DuckDB expression: 8 big-endian bytes as a signed number, null for any other length."""
    h = f"hex({col})"
    hi = f"('0x' || substr({h}, 1, 8))::BIGINT"
    lo = f"('0x' || substr({h}, 9, 8))::BIGINT"
    return f"(CASE WHEN octet_length({col}) = 8 THEN (CASE WHEN {hi} >= 2147483648 THEN {hi} - 4294967296 ELSE {hi} END) * 4294967296 + {lo} END)"


_DUCK_UPDATES = 'SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM count_changelog'


def decoded_updates(df: DataFrame) -> DataFrame:
    """Word and count of each decodable update (null value kept as a null count)."""
    return df.where(long_value_ok("value")).select(
        *[c for c in df.columns if c not in ("key", "value")],
        decode_utf8("key").alias("word"),
        decode_long("value").alias("count"),
    )


def consume_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each update to word and count and render the consumer's line '> word: count'."""
    dec = decoded_updates(updates(spark, folder, "key", "value"))
    line = F.concat(F.lit("> "), F.col("word"), F.lit(": "), F.coalesce(F.col("count").cast("string"), F.lit("null")))
    return dec.select("partition", "offset", "word", "count", line.alias("line"))


CONSUME_COUNTS_SQL = f"""
WITH u AS (SELECT partition, "offset", {duck.decode('key')} AS word, {duck_long('value')} AS count
  FROM ({_DUCK_UPDATES}) WHERE value IS NULL OR octet_length(value) = 8)
SELECT partition, "offset", word, count, '> ' || word || ': ' || coalesce(CAST(count AS VARCHAR), 'null') AS line FROM u
"""


def current_counts_from_changelog(df: DataFrame) -> DataFrame:
    """Latest total per word and partition (a null deletes), summed over partitions."""
    dec = decoded_updates(df)
    latest = dec.groupBy("topic", "partition", "word").agg(F.max_by("count", "offset").alias("count"))
    return latest.where(F.col("count").isNotNull()).groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def count_table_from_changelog(spark: SparkSession, folder: str, view: str | None = "word_count_table") -> DataFrame:
    """Rebuild the current count table from the update topic, exposed as a named view."""
    table = current_counts_from_changelog(updates(spark, folder, "key", "value"))
    if view:
        table.createOrReplaceTempView(view)
    return table


COUNT_TABLE_FROM_CHANGELOG_SQL = f"""
WITH u AS (SELECT partition, "offset", {duck.decode('key')} AS word, {duck_long('value')} AS count
  FROM ({_DUCK_UPDATES}) WHERE value IS NULL OR octet_length(value) = 8),
l AS (SELECT partition, word, arg_max(count, "offset") AS count, max("offset") AS mo FROM u GROUP BY 1, 2),
l2 AS (SELECT u.partition, u.word, u.count FROM u JOIN l ON u.partition = l.partition AND u.word = l.word AND u."offset" = l.mo)
SELECT word, sum(count) AS count FROM l2 WHERE count IS NOT NULL GROUP BY word
"""


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose total does not rise above the previous total of the same word and partition.

    Bad-length values are skipped; a deletion between two updates resets the
    comparison.  Previous records are found per (partition, key) in chunks
    of offsets, so a hot word does not land on one task.
    """
    df = updates(spark, folder, "key", "value").where(long_value_ok("value"))
    df = df.withColumn("count", decode_long("value"))
    prev = previous_row(df, ["topic", "partition", "key"], "offset", ["count", "value"])
    reg = prev.where(
        F.col("count").isNotNull() & F.col("prev_count").isNotNull() & (F.col("count") <= F.col("prev_count"))
    )
    return reg.select(
        "partition", "offset", decode_utf8("key").alias("word"), "count", F.col("prev_count").alias("previous_count")
    )


CHANGELOG_REGRESSIONS_SQL = f"""
WITH u AS (SELECT topic, partition, "offset", key, {duck_long('value')} AS count FROM ({_DUCK_UPDATES})
  WHERE value IS NULL OR octet_length(value) = 8),
p AS (SELECT *, lag(count) OVER (PARTITION BY topic, partition, key ORDER BY "offset") AS previous_count FROM u)
SELECT partition, "offset", {duck.decode('key')} AS word, count, previous_count FROM p
WHERE count IS NOT NULL AND previous_count IS NOT NULL AND count <= previous_count
"""


def expand_changelog_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per-occurrence updates from the coalesced topic: every total skipped between two updates.

    Walking a word's records by offset, a total t emits previous+1 .. t and
    raises previous to t; a deletion resets previous to zero.  The walk is a
    running count of deletions (the reset segment) and a running maximum
    within each segment, both computed in offset chunks.
    """
    df = updates(spark, folder, "key", "value").where(long_value_ok("value"))
    df = df.withColumn("t", decode_long("value")).withColumn("__reset", F.col("value").isNull().cast("long"))
    seg = running_sum(df, ["topic", "partition", "key"], "offset", "__reset", "__segment")
    prev = prefix_max_before(seg, ["topic", "partition", "key", "__segment"], "offset", "t", "__prev")
    rows = prev.where(F.col("t").isNotNull()).select(
        "partition",
        decode_utf8("key").alias("word"),
        "offset",
        (F.greatest(F.coalesce("__prev", F.lit(0)), F.lit(0)) + 1).cast("long").alias("__lo"),
        F.col("t").alias("__hi"),
    )
    return expand_range(rows, "__lo", "__hi", "count", drop=("__lo", "__hi")).select("partition", "word", "count", "offset")


EXPAND_CHANGELOG_GAPS_SQL = f"""
WITH u AS (SELECT topic, partition, "offset", key, {duck_long('value')} AS t, CASE WHEN value IS NULL THEN 1 ELSE 0 END AS r
  FROM ({_DUCK_UPDATES}) WHERE value IS NULL OR octet_length(value) = 8),
s AS (SELECT *, sum(r) OVER (PARTITION BY topic, partition, key ORDER BY "offset") AS seg FROM u),
p AS (SELECT *, greatest(coalesce(max(t) OVER (PARTITION BY topic, partition, key, seg ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS prev FROM s)
SELECT partition, {duck.decode('key')} AS word, unnest(range(prev + 1, t + 1)) AS count, "offset" FROM p WHERE t IS NOT NULL AND t > prev
"""


def compacted_changelog(df: DataFrame) -> DataFrame:
    """Keep each key's latest record per partition; drop keys whose latest record is a deletion."""
    latest = df.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r")
    )
    return latest.where(F.col("r.value").isNotNull()).select(
        "partition", "key", "r.offset", "r.timestamp", "r.value"
    )


def changelog_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the update topic as a keyed log would be, into a folder of its own; returns the compacted log."""
    path = f"{new_work_dir(spark, 'compaction')}/compacted"
    write_compacted(compacted_changelog(updates(spark, folder, "timestamp", "key", "value")), path)
    return spark.read.parquet(path)


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Write a compacted log to its own folder, replacing an earlier compaction there."""
    compacted.write.mode("overwrite").parquet(path)


CHANGELOG_COMPACTION_SQL = f"""
WITH u AS ({_DUCK_UPDATES}),
m AS (SELECT topic, partition, key, max("offset") AS mo FROM u GROUP BY 1, 2, 3)
SELECT u.partition, u.key, u."offset", u.timestamp, u.value FROM u JOIN m
  ON u.topic = m.topic AND u.partition = m.partition AND u.key = m.key AND u."offset" = m.mo
WHERE u.value IS NOT NULL
"""


def quarantine_bad_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine updates a consumer cannot decode (wrong value length or a key that is not UTF-8), and list them."""
    df = updates(spark, folder, "key", "value")
    reason = F.when(F.col("value").isNotNull() & (F.octet_length("value") != 8), "bad_length").when(
        ~is_utf8("key"), "bad_key"
    )
    path = f"{new_work_dir(spark, 'bad-updates')}/quarantine"
    write_quarantine(df.withColumn("reason", reason).where(F.col("reason").isNotNull()), path)
    return spark.read.parquet(path).select("partition", "offset", "reason", F.octet_length("value").cast("int").alias("value_bytes"))


QUARANTINE_BAD_COUNT_UPDATES_SQL = f"""
SELECT partition, "offset",
  CASE WHEN value IS NOT NULL AND octet_length(value) <> 8 THEN 'bad_length' ELSE 'bad_key' END AS reason,
  CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM ({_DUCK_UPDATES}) WHERE (value IS NOT NULL AND octet_length(value) <> 8) OR try(decode(key)) IS NULL
"""


def count_topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Words whose published total differs from a recount of all input lines; a word missing on one side has 0 there."""
    expected = word_count_table(spark, folder).withColumnRenamed("count", "expected")
    published = count_table_from_changelog(spark, folder, view=None).withColumnRenamed("count", "published")
    both = expected.join(published, "word", "full").select("word", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("expected", "published")))
    return both.where("expected != published")


COUNT_TOPIC_AUDIT_SQL = f"""
SELECT word, coalesce(e.count, 0) AS expected, CAST(coalesce(p.count, 0) AS BIGINT) AS published
FROM ({WORD_COUNT_SQL}) e FULL JOIN ({COUNT_TABLE_FROM_CHANGELOG_SQL}) p USING (word)
WHERE coalesce(e.count, 0) != coalesce(p.count, 0)
"""

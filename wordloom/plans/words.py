"""Word statistics over the input topic (``line_records``), as batch jobs.

All jobs first collapse redelivered copies of a record, reading only the
columns they need (``sources.unique_records``), and then
tokenize with the word-count tokenizer: decode UTF-8, lower-case,
split on runs of characters other than ASCII letters, digits and
underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions import case_tokens, decode_utf8, encode_long, encode_utf8, lowercase, word_tokens
from wordloom.operators.counts import (
    coalesced_changelog,
    count_by,
    distinct_record_words,
    per_record_changelog,
    record_tokens,
    word_counts,
)
from wordloom.operators.ordered import top_k_per_group
from wordloom.plans import duck
from wordloom.session import checkpoint_root, new_work_dir
from wordloom.sources import read_count_updates, read_table, unique_records, write_batch_updates, write_count_updates

TOP_WORDS = 100
TOP_WORDS_PER_KEY = 10


def lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct records of line_records with the record id and ``cols``."""
    return unique_records(read_table(spark, folder, "line_records"), cols)


def line_words(spark: SparkSession, folder: str, *cols: str, pos: bool = False) -> DataFrame:
    """One row per word token of each distinct record, with ``cols`` of the record."""
    return record_tokens(lines(spark, folder, *cols, "value"), pos="pos" if pos else None)


# ---------------------------------------------------------------- word count

def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """All-time case-insensitive count of every word, the empty word included."""
    return word_counts(line_words(spark, folder))


WORD_COUNT_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT word, count(*) AS count FROM toks GROUP BY word
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words: by count descending, ties by word (code point order)."""
    counts = word_counts(line_words(spark, folder))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(TOP_WORDS)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = f"""
WITH {duck.line_tokens_cte()},
counts AS (SELECT word, count(*) AS count FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT {TOP_WORDS}
"""


def encode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts as count-topic records: UTF-8 word bytes and 8-byte big-endian totals."""
    counts = word_counts(line_words(spark, folder))
    return counts.select(encode_utf8("word").alias("key"), encode_long("count").alias("value"))


ENCODE_COUNTS_SQL = f"""
WITH {duck.line_tokens_cte()},
counts AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT encode(word) AS key, unhex(lpad(hex(n), 16, '0')) AS value FROM counts
"""


def changelog_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one cumulative update per token occurrence, in rising order: a word seen n times yields totals 1..n."""
    topic = f"{new_work_dir(spark, 'updates-per-record')}/topic"
    write_count_updates(per_record_changelog(word_counts(line_words(spark, folder))), topic, in_order=True)
    return read_count_updates(spark, topic)


CHANGELOG_PER_RECORD_SQL = f"""
WITH {duck.line_tokens_cte()},
counts AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT word, CAST(unnest(range(1, n + 1)) AS BIGINT) AS count FROM counts
"""


def changelog_coalesced(spark: SparkSession, folder: str) -> DataFrame:
    """Publish updates coalesced per daily batch: each word changed on a day, with its total after that day."""
    topic = f"{new_work_dir(spark, 'updates-per-day')}/topic"
    toks = line_words(spark, folder, "timestamp").select(F.to_date("timestamp").alias("batch_date"), "word")
    write_batch_updates(coalesced_changelog(toks, "batch_date"), topic, "batch_date")
    return read_count_updates(spark, topic, "batch_date date")


CHANGELOG_COALESCED_SQL = f"""
WITH {duck.line_tokens_cte()},
daily AS (SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS batch_date, word, count(*) AS n FROM toks GROUP BY 1, 2)
SELECT batch_date, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_date) AS BIGINT) AS count FROM daily
"""


PEEK_TOKEN_METRICS_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT (SELECT count(*) FROM recs) AS n_records,
       (SELECT count(*) FROM toks) AS n_tokens,
       (SELECT count(*) FROM toks WHERE word = '') AS n_empty
"""


# ------------------------------------------------------------- per record

def tokenize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-null record value as its ordered list of lower-cased word tokens."""
    recs = lines(spark, folder, "value").where(F.col("value").isNotNull())
    t = word_tokens("value")
    return recs.select("partition", "offset", t.alias("tokens"), F.size(t).cast("int").alias("n_tokens"))


TOKENIZE_VALUES_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT partition, "offset", ws AS tokens, CAST(len(ws) AS INTEGER) AS n_tokens FROM recs WHERE ws IS NOT NULL
"""


def empty_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose tokens include the empty word (a leading separator or an empty line)."""
    recs = lines(spark, folder, "value").select("partition", "offset", word_tokens("value").alias("t"))
    return recs.where(F.array_contains("t", "")).select("partition", "offset", F.size("t").cast("int").alias("n_tokens"))


EMPTY_TOKEN_RECORDS_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT partition, "offset", CAST(len(ws) AS INTEGER) AS n_tokens FROM recs WHERE list_contains(ws, '')
"""


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of ordered pairs of consecutive tokens within one record."""
    t = F.col("t")
    n = F.size(t)
    recs = lines(spark, folder, "value").select(word_tokens("value").alias("t")).where(F.size("t") > 1)
    pairs = recs.select(
        F.explode(
            F.arrays_zip(F.slice(t, 1, n - 1).alias("first"), F.slice(t, 2, n - 1).alias("second"))
        ).alias("p")
    ).select("p.first", "p.second")
    return count_by(pairs, "first", "second")


BIGRAM_COUNT_SQL = f"""
WITH {duck.line_tokens_cte()},
pairs AS (SELECT unnest(list_transform(range(1, len(ws)), lambda i: struct_pack(a := ws[i], b := ws[i + 1]))) AS p
  FROM recs WHERE len(ws) > 1)
SELECT p.a AS first, p.b AS second, count(*) AS count FROM pairs GROUP BY 1, 2
"""


# ---------------------------------------------------------------- per key

def word_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per record key (decoded, compared exactly; null keys form one group)."""
    toks = line_words(spark, folder, "key").select(decode_utf8("key").alias("key"), "word")
    return count_by(toks, "key", "word")


WORD_COUNT_BY_KEY_SQL = f"""
WITH {duck.line_tokens_cte(key=duck.decode('key'))}
SELECT key, word, count(*) AS count FROM toks GROUP BY key, word
"""


def top_words_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's ten most frequent words, ties by word in code point order."""
    counts = word_count_by_key(spark, folder)
    top = top_k_per_group(counts, ["key"], [F.col("count").desc(), F.col("word").asc()], TOP_WORDS_PER_KEY)
    return top.select("key", F.col("rank").cast("int").alias("rank"), "word", "count")


TOP_WORDS_BY_KEY_SQL = f"""
WITH {duck.line_tokens_cte(key=duck.decode('key'))},
counts AS (SELECT key, word, count(*) AS count FROM toks GROUP BY key, word),
ranked AS (SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM counts)
SELECT * FROM ranked WHERE rank <= {TOP_WORDS_PER_KEY}
"""


def key_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: records, tokens, distinct words and the largest value in bytes."""
    recs = lines(spark, folder, "key", "value").select(decode_utf8("key").alias("key"), "value")
    per_key = recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.octet_length("value")).cast("int").alias("max_value_bytes")
    )
    words = count_by(record_tokens(recs, pos=None), "key", "word", name="n")
    per_key_words = words.groupBy("key").agg(
        F.sum("n").cast("long").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    out = per_key.join(per_key_words, per_key["key"].eqNullSafe(per_key_words["key"]), "left")
    return out.select(
        per_key["key"],
        "records",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        "max_value_bytes",
    )


KEY_LINE_STATS_SQL = f"""
WITH {duck.line_tokens_cte(key=duck.decode('key'), nb='octet_length(value)')}
SELECT r.key, r.records, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_words, 0) AS distinct_words, r.max_value_bytes
FROM (SELECT key, count(*) AS records, CAST(max(nb) AS INTEGER) AS max_value_bytes FROM recs GROUP BY key) r
LEFT JOIN (SELECT key, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM toks GROUP BY key) t
ON r.key IS NOT DISTINCT FROM t.key
"""


def key_word_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, its ten words of highest lift ln((c/k)/(C/T)) among words it used at least five times."""
    toks = line_words(spark, folder, "key").where(F.col("word") != "").select(decode_utf8("key").alias("key"), "word")
    # Every branch below reads these (key, word) counts, so they are computed once and kept.
    checkpoint_root(spark)
    kw = count_by(toks, "key", "word", name="c").checkpoint()
    per_word = kw.groupBy("word").agg(F.sum("c").alias("word_total"))
    total = kw.agg(F.sum("c").alias("all_total"))
    keyed = kw.where(F.col("key").isNotNull())
    per_key = keyed.groupBy("key").agg(F.sum("c").alias("key_total"))
    cand = keyed.where(F.col("c") >= 5).join(per_key, "key").join(per_word, "word")
    lift = F.ln((F.col("c") / F.col("key_total")) / (F.col("word_total") / total.scalar()))
    # Within a key, lift rises with a word's share of its own total; one division keeps equal shares equal.
    scored = cand.select("key", "word", F.col("c").alias("count"), lift.alias("lift"), (F.col("c") / F.col("word_total")).alias("share"))
    top = top_k_per_group(scored, ["key"], [F.col("share").desc(), F.col("word").asc()], TOP_WORDS_PER_KEY)
    return top.select("key", "word", "count", "lift")


KEY_WORD_ASSOCIATIONS_SQL = f"""
WITH {duck.line_tokens_cte(key=duck.decode('key'))},
kw AS (SELECT key, word, count(*) AS c FROM toks WHERE word <> '' GROUP BY key, word),
pw AS (SELECT word, sum(c) AS cc FROM kw GROUP BY word),
pk AS (SELECT key, sum(c) AS k FROM kw WHERE key IS NOT NULL GROUP BY key),
tt AS (SELECT sum(c) AS t FROM kw),
scored AS (SELECT kw.key, kw.word, kw.c AS count, kw.c / pw.cc AS share, ln((kw.c / pk.k) / (pw.cc / tt.t)) AS lift
  FROM kw JOIN pk ON kw.key = pk.key JOIN pw ON kw.word = pw.word, tt WHERE kw.c >= 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY share DESC, word) AS rn FROM scored)
SELECT key, word, count, lift FROM ranked WHERE rn <= {TOP_WORDS_PER_KEY}
"""


# ------------------------------------------------------------- over time

def word_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """For every word: earliest and latest timestamp of records containing it, and how many records."""
    rw = distinct_record_words(lines(spark, folder, "timestamp", "value"))
    return rw.groupBy("word").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("records")
    )


WORD_FIRST_LAST_SEEN_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT word, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(DISTINCT (partition, "offset")) AS records
FROM toks GROUP BY word
"""


def vocabulary_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: words first seen that day, and distinct words seen up to and including it."""
    recs = lines(spark, folder, "timestamp", "value")
    first_day = (
        distinct_record_words(recs).groupBy("word").agg(F.to_date(F.min("timestamp")).alias("day"))
    )
    new = count_by(first_day, "day", name="new_words")
    days = recs.select(F.to_date("timestamp").alias("day")).distinct()
    per_day = days.join(new, "day", "left").select("day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_words", F.sum("new_words").over(running).cast("long").alias("total_words"))


VOCABULARY_GROWTH_DAILY_SQL = f"""
WITH {duck.line_tokens_cte()},
fd AS (SELECT word, CAST(min(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM toks GROUP BY word),
days AS (SELECT DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM recs),
nw AS (SELECT d.day, count(fd.word) AS new_words FROM days d LEFT JOIN fd ON fd.day = d.day GROUP BY d.day)
SELECT day, new_words, CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS total_words FROM nw
"""


def word_count_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per UTC day of the record timestamp."""
    toks = line_words(spark, folder, "timestamp").select(F.to_date("timestamp").alias("day"), "word")
    return count_by(toks, "day", "word")


WORD_COUNT_DAILY_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS count FROM toks GROUP BY 1, 2
"""


def trending_words_hourly(spark: SparkSession, folder: str, factor: int = 3, floor: int = 20) -> DataFrame:
    """Words whose hourly count is at least ``floor`` and ``factor`` times the previous hour's."""
    toks = line_words(spark, folder, "timestamp").select(F.date_trunc("hour", "timestamp").alias("hour"), "word")
    hourly = count_by(toks, "hour", "word")
    # A word has at most one row per hour, so its window is bounded by the time span.
    by_word = Window.partitionBy("word").orderBy("hour")
    prev_hour = F.lag("hour").over(by_word)
    prev_count = F.lag("count").over(by_word)
    with_prev = hourly.select(
        "hour",
        "word",
        "count",
        F.when(prev_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR"), prev_count).otherwise(F.lit(0)).cast("long").alias(
            "previous_count"
        ),
    )
    return with_prev.where((F.col("count") >= floor) & (F.col("count") >= F.col("previous_count") * factor))


TRENDING_WORDS_HOURLY_SQL = f"""
WITH {duck.line_tokens_cte()},
h AS (SELECT date_trunc('hour', timestamp) AS hour, word, count(*) AS count FROM toks GROUP BY 1, 2)
SELECT c.hour, c.word, c.count, coalesce(p.count, 0) AS previous_count
FROM h c LEFT JOIN h p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR
WHERE c.count >= 20 AND c.count >= 3 * coalesce(p.count, 0)
"""


def case_forms_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """For each lower-cased word: how many case spellings it takes and their total occurrences."""
    recs = lines(spark, folder, "value")
    forms = count_by(record_tokens(recs, tokens=case_tokens, word="token", pos=None), "token", name="n")
    return forms.groupBy(lowercase("token").alias("word")).agg(
        F.count(F.lit(1)).alias("forms"), F.sum("n").cast("long").alias("occurrences")
    )


CASE_FORMS_PER_WORD_SQL = f"""
WITH recs AS (SELECT {duck.tokens(duck.decode('value'))} AS ws FROM {duck.distinct_lines()}),
t AS (SELECT unnest(ws) AS token FROM recs),
f AS (SELECT token, count(*) AS n FROM t GROUP BY token)
SELECT {duck.lower('token')} AS word, count(*) AS forms, sum(n) AS occurrences FROM f GROUP BY 1
"""


SLIDING_WORD_COUNT_SQL = f"""
WITH {duck.line_tokens_cte()},
w AS (SELECT time_bucket(INTERVAL 15 MINUTES, timestamp) - INTERVAL 15 MINUTES * k AS window_start, word
  FROM toks, (SELECT unnest([0, 1, 2, 3]) AS k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*) AS count FROM w GROUP BY 1, 3
"""

WINDOWED_WORD_COUNT_HOURLY_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT date_trunc('hour', timestamp) AS window_start, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end, word, count(*) AS count
FROM toks GROUP BY 1, 2, 3
"""

STREAMING_DEDUP_RECORDS_SQL = "SELECT DISTINCT topic, partition, \"offset\", timestamp, key, value FROM line_records"


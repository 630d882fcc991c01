"""Corrections of word counts: late lines, lines read twice, and misspelt words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.counts import count_by, record_tokens, word_counts
from wordloom.operators.ordered import DEFAULT_CHUNK, prefix_max_before, previous_row, running_sum
from wordloom.plans import duck
from wordloom.plans.consumers import COMMIT_ORDER, commit_chunk, commits
from wordloom.plans.words import line_words, lines, word_count_daily
from wordloom.session import checkpoint_root
from wordloom.sources import RECORD_KEY

#: Below every offset.
START = -(1 << 62)


def daily_count_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Words whose count for a day rose after its end, with the counts at its end and now.

    A record arrives at the greatest timestamp of its partition up to its
    offset.  Late records are found from ids and timestamps alone; only their
    own words are counted a second time.
    """
    arrived = prefix_max_before(lines(spark, folder, "timestamp"), ["topic", "partition"], "offset", "timestamp", "before")
    late = arrived.where(F.to_date("before") > F.to_date("timestamp")).select(*RECORD_KEY)
    records = lines(spark, folder, "timestamp", "value").join(late, RECORD_KEY, "left_semi")
    words = record_tokens(records.select(F.to_date("timestamp").alias("day"), "value"), pos=None)
    both = word_count_daily(spark, folder).join(count_by(words, "day", "word", name="late"), ["day", "word"])
    return both.select("day", "word", (F.col("count") - F.col("late")).alias("count_at_close"), F.col("count").alias("final_count"))


DAILY_COUNT_CORRECTIONS_SQL = f"""
WITH {duck.line_tokens_cte(topic='topic')},
a AS (SELECT topic, partition, "offset", max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS arrival FROM recs),
t AS (SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, word, CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS arrived
  FROM toks JOIN a USING (topic, partition, "offset"))
SELECT day, word, count(*) FILTER (arrived = day) AS count_at_close, count(*) AS final_count
FROM t GROUP BY day, word HAVING count(*) > count(*) FILTER (arrived = day)
"""


def times_read(offsets: DataFrame, commit_rows: DataFrame) -> DataFrame:
    """How many times a group read each record (topic, partition, offset), by its commits; unread records are left out.

    Each commit ends a range of offsets that starts at the commit before it.
    Starts and ends are summed up along the offsets, in chunks, so no record
    is paired with every range that covers it.
    """
    ranges = previous_row(commit_rows, ["topic", "partition"], COMMIT_ORDER, ["committed_offset"], chunk=commit_chunk())
    start = F.coalesce("prev_committed_offset", F.lit(START))
    edge = lambda offset, step: F.struct(offset.alias("offset"), F.lit(step).cast("long").alias("step"))
    edges = ranges.where(F.col("committed_offset") > start).select(
        "topic", "partition", F.explode(F.array(edge(start, 1), edge(F.col("committed_offset"), -1))).alias("e")
    )
    edges = edges.groupBy("topic", "partition", "e.offset").agg(F.sum("e.step").alias("step")).withColumn("is_record", F.lit(False))
    points = edges.unionByName(offsets.select(*RECORD_KEY, F.lit(0).cast("long").alias("step"), F.lit(True).alias("is_record")))
    chunk = F.floor(F.col("offset") / F.lit(DEFAULT_CHUNK)).cast("long")
    summed = running_sum(points, ["topic", "partition"], ["offset", "is_record"], "step", "times", chunk=chunk)
    return summed.where("is_record AND times > 0").select(*RECORD_KEY, "times")


def overcounted_words(spark: SparkSession, folder: str, group: str = "wordcount-app") -> DataFrame:
    """Words that a group counted too often, since it went back to an earlier offset and read lines again."""
    reads = times_read(lines(spark, folder), commits(spark, folder).where(F.col("group_id") == group))
    words = record_tokens(lines(spark, folder, "value").join(reads, RECORD_KEY).select("times", "value"), pos=None)
    counts = words.groupBy("word").agg(F.sum("times").alias("counted"), F.count(F.lit(1)).alias("actual"))
    return counts.where("counted > actual")


OVERCOUNTED_WORDS_SQL = f"""
WITH {duck.line_tokens_cte(topic='topic')},
ranges AS (SELECT topic, partition, committed_offset AS hi,
    lag(committed_offset) OVER (PARTITION BY topic, partition ORDER BY committed_at, committed_offset) AS lo
  FROM (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'wordcount-app')),
reads AS (SELECT r.topic, r.partition, r."offset", count(*) AS times FROM recs r JOIN ranges g
  ON g.topic = r.topic AND g.partition = r.partition AND r."offset" < g.hi AND (g.lo IS NULL OR r."offset" >= g.lo) GROUP BY ALL)
SELECT word, CAST(sum(times) AS BIGINT) AS counted, count(*) AS actual
FROM toks JOIN reads USING (topic, partition, "offset") GROUP BY word HAVING sum(times) > count(*)
"""


def _without(word: Column, at: Column) -> Column:
    """The word without its letter at a place counted from 1; whole at place 0."""
    return F.when(at == 0, word).otherwise(F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))))


def suggestions(counts: DataFrame, factor: int = 10) -> DataFrame:
    """For each word, the most frequent word one typing error away that is at least ``factor`` (over 1) times as frequent.

    Words one error apart are equal once each has lost one letter at most, so
    they meet in a join on hashes of these forms.  A form of n letters has at
    most 26 * (n + 1) + 1 words, so no hash is hot.
    """
    place = lambda i: F.struct(i.alias("at"), F.xxhash64(_without(F.col("word"), i)).alias("form"))
    forms = counts.select("word", "count", F.explode(F.transform(F.sequence(F.lit(0), F.length("word")), place)).alias("f"))
    forms = forms.select("word", "count", "f.at", "f.form")
    other = forms.select(F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"), F.col("at").alias("other_at"), "form")
    a, b = F.col("at"), F.col("other_at")
    letter = lambda word, at: F.substring(F.col(word), at, F.lit(1))
    inserted = (a == 0) != (b == 0)
    swapped = (F.abs(a - b) == 1) & (letter("word", a) == letter("suggestion", b))
    one_error = inserted | ((a > 0) & (b > 0) & ((a == b) | swapped))
    pairs = forms.join(other, "form").where((F.col("suggestion_count") >= factor * F.col("count")) & one_error)
    pairs = pairs.where(_without(F.col("word"), a) == _without(F.col("suggestion"), b))
    best = F.min(F.struct(-F.col("suggestion_count"), "suggestion", "suggestion_count")).alias("best")
    return pairs.groupBy("word", "count").agg(best).select("word", "count", "best.suggestion", "best.suggestion_count")


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Probably misspelt words of four or more letters a to z, with the far more frequent word that was meant."""
    checkpoint_root(spark)
    return suggestions(word_counts(line_words(spark, folder).where(F.col("word").rlike("^[a-z]{4,}$"))).checkpoint())


SPELLING_SUGGESTIONS_SQL = f"""
WITH {duck.line_tokens_cte()},
w AS (SELECT word, count(*) AS count FROM toks WHERE regexp_full_match(word, '[a-z]{{4,}}') GROUP BY word)
SELECT a.word, a.count, b.word AS suggestion, b.count AS suggestion_count
FROM (SELECT a, b FROM w a JOIN w b ON a.word[1] = b.word[1] AND b.count >= 10 * a.count
  UNION SELECT a, b FROM w a JOIN w b ON a.word[-1] = b.word[-1] AND b.count >= 10 * a.count)  -- one error spares the first or the last letter
WHERE abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.count DESC, b.word) = 1
"""

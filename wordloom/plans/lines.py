"""Jobs over whole input lines: their merged order, an index of their words, and how unusual they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import lowercase, word_tokens
from wordloom.llm.rows import let
from wordloom.operators.counts import word_counts
from wordloom.operators.ordered import number_rows, prefix_max_before
from wordloom.plans import duck
from wordloom.plans.words import line_words, lines
from wordloom.session import checkpoint_root, new_work_dir

#: A word is frequent if it makes up at least one in so many tokens; so there are never more frequent words than this.
FREQUENT = 10_000


def merged_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic as one partition in time order, in which each original partition keeps its own order.

    A record's place in time is the latest timestamp up to it in its
    partition, so a late record stays behind those stored ahead of it.  The
    merged topic is written to a folder of its own, headers included.
    """
    work = new_work_dir(spark, "merged-topic")
    rows = prefix_max_before(lines(spark, folder, "timestamp", "key", "value", "headers"), ["topic", "partition"], "offset", "timestamp", "latest")
    rows = rows.withColumn("latest", F.greatest("latest", "timestamp"))
    merged = number_rows(rows, ["latest", "partition", "offset"], "merged_offset", f"{work}/ranges").drop("latest", "topic")
    merged.write.parquet(f"{work}/topic")
    return spark.read.parquet(f"{work}/topic").select("merged_offset", "partition", "offset", "timestamp", "key", "value")


MERGED_TOPIC_SQL = f"""
WITH r AS (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset") AS latest FROM {duck.distinct_lines()})
SELECT row_number() OVER (ORDER BY latest, partition, "offset") - 1 AS merged_offset, partition, "offset", timestamp, key, value FROM r
"""


def write_search_index(postings: DataFrame, path: str) -> None:
    """Write (word, partition, offset, positions) rows in word order.

    Each file then covers a small range of words, which Spark reads from its
    statistics, and a word with very many records spans several files.
    """
    order = ["word", "partition", "offset"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def records_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Look one word up, in any case: the records that contain it and its positions in them."""
    return spark.read.parquet(path).where(F.col("word") == lowercase(F.lit(word))).select("partition", "offset", "positions")


def word_positions(tokens: Column) -> Column:
    """Array of (word, positions) of each distinct token of an array, with its 0-based positions in ascending order."""

    def grouped(placed: Column) -> Column:
        """Runs of equal words in (word, pos) pairs that are sorted, each from the place of its first pair to that of its last."""
        places = F.transform(placed, lambda _, i: i)
        first = F.filter(places, lambda i: (i == 0) | (F.get(placed, i - 1)["word"] != placed[i]["word"]))
        last = F.filter(places, lambda i: (i == F.size(placed) - 1) | (F.get(placed, i + 1)["word"] != placed[i]["word"]))

        def run(start: Column, end: Column) -> Column:
            return F.struct(placed[start]["word"].alias("word"), F.slice(placed, start + 1, end - start + 1)["pos"].alias("positions"))

        return F.zip_with(first, last, run)

    # Each ``let`` copies its result, so only the sorted pairs have one.
    return let(F.sort_array(F.transform(tokens, lambda w, i: F.struct(w.alias("word"), i.alias("pos")))), grouped)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the records that contain it and its 0-based positions among their tokens."""
    path = f"{new_work_dir(spark, 'search-index')}/index"
    # A record's words are grouped within its row, so only finished postings are shuffled, once, to their place in the index.
    postings = lines(spark, folder, "value").select("partition", "offset", F.inline(word_positions(word_tokens("value"))))
    write_search_index(postings.select("word", "partition", "offset", "positions"), path)
    return spark.read.parquet(path)


SEARCH_INDEX_SQL = f"""
WITH {duck.line_tokens_cte()},
placed AS (SELECT partition, "offset", unnest(ws) AS word, CAST(unnest(range(len(ws))) AS INTEGER) AS pos FROM recs)
SELECT word, partition, "offset", list(pos ORDER BY pos) AS positions FROM placed GROUP BY ALL
"""


def with_counts(words: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Add ``count`` from the count table to rows with a ``word``.

    The few frequent words are looked up where the rows are.  Only rows of
    other words are shuffled, none of which can fill a task.
    """
    frequent = F.col("count") * FREQUENT >= total
    found = words.join(F.broadcast(counts.where(frequent)), "word", "left")
    rest = found.where(F.col("count").isNull()).drop("count")
    return found.where(F.col("count").isNotNull()).unionByName(rest.join(counts.where(~frequent), "word"))


def line_surprise(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of ln(T / c) over each line's tokens: c is a word's count over all lines, T that of all words."""
    tokens = line_words(spark, folder)
    checkpoint_root(spark)
    counts = word_counts(tokens).checkpoint()  # read several times, and small beside the lines
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # Frequent words add up where their line is, so most tokens are never shuffled.
    scored = with_counts(tokens, counts, total).groupBy("partition", "offset")
    surprise = F.avg(F.log(F.lit(total) / F.col("count")))
    return scored.agg(F.count(F.lit(1)).cast("int").alias("n_tokens"), surprise.alias("surprise"))


LINE_SURPRISE_SQL = f"""
WITH {duck.line_tokens_cte()},
counts AS (SELECT word, count(*) AS c, sum(count(*)) OVER () AS total FROM toks GROUP BY word)
SELECT partition, "offset", CAST(count(*) AS INTEGER) AS n_tokens, avg(ln(total / c)) AS surprise
FROM toks JOIN counts USING (word) GROUP BY ALL
"""

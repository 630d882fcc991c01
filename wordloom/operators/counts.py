"""Word tokens and exact counts: per word, per key, per batch, and as changelogs.

Counts are all-time and exact.  Every aggregation here is a plain
``groupBy``, so Spark combines partial counts on the map side before the
shuffle and a hot word costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import word_tokens
from wordloom.operators.ordered import expand_in_order


def record_tokens(
    records: DataFrame,
    value: str = "value",
    tokens: Callable[[Column], Column] = word_tokens,
    word: str = "word",
    pos: str | None = "pos",
) -> DataFrame:
    """One row per token of each record's value, keeping the record's other columns.

    ``pos`` is the token's 0-based index in its record; a null value or one
    of separators only gives no rows.
    """
    others = [c for c in records.columns if c != value]
    if pos is None:
        return records.select(*others, F.explode(tokens(F.col(value))).alias(word))
    return records.select(*others, F.posexplode(tokens(F.col(value))).alias(pos, word))


def distinct_record_words(records: DataFrame, value: str = "value", word: str = "word") -> DataFrame:
    """One row per record and distinct word in its value."""
    others = [c for c in records.columns if c != value]
    return records.select(*others, F.explode(F.array_distinct(word_tokens(F.col(value)))).alias(word))


def count_by(df: DataFrame, *cols: str, name: str = "count") -> DataFrame:
    """Exact number of rows per combination of ``cols`` (nulls form their own group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_by_key(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """All-time count per key, ignoring records with a null key or a null value."""
    live = records.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return count_by(live, key)


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """The count table: one row per distinct word with its number of occurrences."""
    return count_by(tokens, word)


def coalesced_changelog(tokens: DataFrame, batch: str, word: str = "word") -> DataFrame:
    """Per batch, one update per word changed in it, carrying the word's total after the batch.

    A word appears in at most as many rows as there are batches, so the
    running sum per word is cheap however hot the word is.
    """
    per_batch = count_by(tokens, batch, word, name="__n")
    upto = Window.partitionBy(word).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(batch, word, F.sum("__n").over(upto).cast("long").alias("count"))


def per_record_changelog(counts: DataFrame, word: str = "word", count: str = "count", previous: str | None = None) -> DataFrame:
    """Undo coalescing: one update per occurrence, totals previous+1 .. count for each word.

    With ``previous`` absent every word starts from zero, so a word counted
    n times yields exactly the totals 1..n.  Updates come sorted by word and
    total, over all tasks.
    """
    lo = F.lit(1).cast("long") if previous is None else F.coalesce(F.col(previous), F.lit(0)).cast("long") + 1
    ranges = counts.select(word, lo.alias("__lo"), F.col(count).cast("long").alias("__hi"))
    return expand_in_order(ranges, "__lo", "__hi", "count")


def count_table(updates: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Current counts from cumulative updates: totals only rise, so the latest is the largest."""
    return updates.groupBy(word).agg(F.max(count).alias(count))

"""A persistent word-count table kept current by merging one batch of counts at a time.

The table lives in a folder as numbered versions (``version=N``) plus a
log of merged batches.  Merging a batch writes the next version from the
current one with a full outer join on the word: new words are inserted and
existing counts are added to.  A batch already in the log is skipped, so
rerunning a merge leaves the table unchanged; a merge interrupted before
its log entry is simply redone over the same input version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators.counts import count_by
from wordloom.plans import duck
from wordloom.plans.words import line_words
from wordloom.session import new_work_dir

TABLE_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType()), T.StructField("last_batch", T.DateType())]
)
LOG_SCHEMA = T.StructType([T.StructField("batch", T.DateType()), T.StructField("version", T.LongType())])


def merge_counts(table: DataFrame, batch_counts: DataFrame, batch: date) -> DataFrame:
    """The table after one batch: counts added per word, new words inserted."""
    t = table.alias("t")
    b = batch_counts.alias("b")
    joined = t.join(b, F.col("t.word") == F.col("b.word"), "full_outer")
    return joined.select(
        F.coalesce(F.col("t.word"), F.col("b.word")).alias("word"),
        (F.coalesce(F.col("t.count"), F.lit(0)) + F.coalesce(F.col("b.count"), F.lit(0))).cast("long").alias("count"),
        F.when(F.col("b.word").isNotNull(), F.lit(batch)).otherwise(F.col("t.last_batch")).alias("last_batch"),
    )


class CountTable:
    """A versioned word-count table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/merged")
        except Exception as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def version(self) -> int:
        v = self._log().agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def merged_batches(self) -> set[date]:
        return {r.batch for r in self._log().select("batch").collect()}

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(f"{self.path}/version={v}")

    def merge(self, batch_counts: DataFrame, batch: date) -> bool:
        """Merge one batch's (word, count); returns False when the batch was merged before."""
        return self.merge_all([(batch, batch_counts)]) == 1

    def merge_all(self, batches: list[tuple[date, DataFrame]]) -> int:
        """Merge batches in the given order, skipping merged ones; returns how many were merged.

        The log is read once; each merge then writes the next version and
        appends its log entry.
        """
        done = self.merged_batches()
        v = self.version()
        current = self.current()
        merged_now = 0
        for batch, counts in batches:
            if batch in done:
                continue
            merged = merge_counts(current, counts, batch)
            merged.write.mode("overwrite").parquet(f"{self.path}/version={v + 1}")
            self.spark.createDataFrame([(batch, v + 1)], LOG_SCHEMA).write.mode("append").parquet(f"{self.path}/merged")
            v += 1
            done.add(batch)
            merged_now += 1
            current = self.spark.read.schema(TABLE_SCHEMA).parquet(f"{self.path}/version={v}")
        return merged_now


def count_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each UTC day's word counts, in date order, into a persistent count table."""
    work = new_work_dir(spark, "count-table")
    toks = line_words(spark, folder, "timestamp").select(F.to_date("timestamp").alias("day"), "word")
    daily_path = f"{work}/daily_counts"
    count_by(toks, "day", "word").write.partitionBy("day").parquet(daily_path)
    daily = spark.read.parquet(daily_path)
    table = CountTable(spark, f"{work}/table")
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    table.merge_all([(day, daily.where(F.col("day") == F.lit(day)).select("word", "count")) for day in days])
    return table.current()


COUNT_TABLE_UPSERT_SQL = f"""
WITH {duck.line_tokens_cte()}
SELECT word, count(*) AS count, max(CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS last_batch FROM toks GROUP BY word
"""

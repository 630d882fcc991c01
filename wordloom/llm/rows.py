"""Carrying whole input rows past working columns whose names might clash with theirs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def carry(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into the struct ``row`` beside the named working columns."""
    return df.select(F.struct(*(df[f"`{c.replace('`', '``')}`"] for c in df.columns)).alias("row"), *(c.alias(n) for n, c in columns.items()))


def restore(df: DataFrame, **results: Column) -> DataFrame:
    """Unpack ``row`` and add result columns; a result replaces an input column of the same name."""
    new = {n.lower() for n in results}
    kept = [f for f in df.schema["row"].dataType.fieldNames() if f.lower() not in new]
    if results:  # computed first, where no input column can hide a working column
        df = df.select("row", F.struct(*(c.alias(n) for n, c in results.items())).alias("results"))
    return df.select(*(F.col("row").getField(f).alias(f) for f in kept), *(F.col("results").getField(n).alias(n) for n in results))


def let(value: Column, body) -> Column:
    """Evaluate an expression once and use it several times inside another."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete a job's shuffle files when it ends.

    For operators of several jobs that checkpoint what later ones need; else
    the files stay on the executors' disks until the driver collects garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)

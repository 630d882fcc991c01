"""Replaying stored records as a topic that grows by deliveries.

All deliveries are written once, side by side; each then arrives in the topic
folder whole, by renaming.  A job that runs after every delivery sees what it
would have seen live, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.sources.files import folders, move


def deliveries(records: DataFrame, delivery: Column, topic: str) -> Iterator[str]:
    """Deliver the records to the folder ``topic`` in the order of ``delivery``; yields after each one has arrived.

    Values of ``delivery`` are ordered as strings; records without one come last.
    """
    staged = f"{topic.rstrip('/')}-staged"
    records.withColumn("delivery", delivery.cast("string")).write.partitionBy("delivery").parquet(staged)
    names = folders(records.sparkSession, staged)
    for name in sorted(names, key=lambda n: (n.endswith("__HIVE_DEFAULT_PARTITION__"), n)):
        move(records.sparkSession, f"{staged}/{name}", f"{topic.rstrip('/')}/{name}")
        yield name.removeprefix("delivery=")


def slices(records: DataFrame, count: int) -> DataFrame:
    """Add the column ``slice``: each partition's offsets, in order, cut into ``count`` equal ranges."""
    spans = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    at = F.floor((F.col("offset") - F.col("first")) * count / (F.col("last") - F.col("first") + 1))
    return records.join(spans, ["topic", "partition"]).withColumn("slice", F.lpad(at.cast("string"), 6, "0")).drop("first", "last")

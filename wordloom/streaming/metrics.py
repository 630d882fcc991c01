"""Metrics that streaming jobs observe, stored for every micro-batch.

Spark itself keeps a query's last hundred progress reports only.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from wordloom.sources.files import exists, write_text

#: Seconds to wait for the reports of a query that has ended.
LAST_REPORTS = 120


class _Recorder(StreamingQueryListener):
    """Writes one small file for each micro-batch that reports the metrics ``name``; a retried batch replaces its own."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path
        self.ended = Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        if self.name in report.observedMetrics:
            row = {"batch_id": report.batchId} | report.observedMetrics[self.name].asDict()
            write_text(self.spark, f"{self.path}/{report.batchId}.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def run_recorded(spark: SparkSession, start: Callable[[str], StreamingQuery], name: str, path: str) -> None:
    """Run the query that ``start(metrics name)`` starts to its end, storing its metrics under ``path``.

    The metrics name must be that of no other query running in the session.
    """
    recorder = _Recorder(spark, name, path.rstrip("/"))
    spark.streams.addListener(recorder)
    try:
        start(name).awaitTermination()
        if not recorder.ended.wait(LAST_REPORTS):
            raise RuntimeError(f"the last reports of {name} have not arrived")
    finally:
        spark.streams.removeListener(recorder)


def read_metrics(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """(batch_id, metrics...) of every micro-batch stored under ``path``; none if nothing ran."""
    schema = ", ".join(f"{n} long" for n in ["batch_id", *names])
    return spark.read.schema(schema).json(path) if exists(spark, path) else spark.createDataFrame([], schema)


def total_metrics(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """One row: the metrics added up over all micro-batches."""
    return read_metrics(spark, path, names).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))

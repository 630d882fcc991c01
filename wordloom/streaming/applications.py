"""The log's applications by name: each run goes on where the application's last one ended.

An application owns the folder of its name, which holds its checkpoint, its
output topic and its metrics.  Nothing else links one run to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordloom.session import checkpoint_root
from wordloom.streaming import jobs
from wordloom.streaming.metrics import run_recorded, total_metrics

#: What each application does with a stream of topic records: start(stream, output, checkpoint, metrics_name=...).
APPLICATIONS: dict[str, Callable[..., StreamingQuery]] = {
    "pipe-app": jobs.start_pipe,
    "linesplit-app": jobs.start_line_split,
    "wordcount-app": jobs.start_word_count,
}


@dataclass(frozen=True)
class Application:
    """A named application; ``root`` holds the folders of all applications (default: in the checkpoint folder)."""

    spark: SparkSession
    name: str
    root: str | None = None

    @property
    def folder(self) -> str:
        return f"{(self.root or f'{checkpoint_root(self.spark)}/applications').rstrip('/')}/{self.name}"

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    def records_read(self) -> int:
        """Records that all runs so far have processed."""
        return total_metrics(self.spark, f"{self.folder}/metrics", ["n_records"]).first()[0]

    def run(self, stream: DataFrame) -> int:
        """Process what the topic holds beyond the last run; returns the number of records processed."""
        before = self.records_read()
        start = lambda metrics: APPLICATIONS[self.name](stream, self.output, f"{self.folder}/checkpoint", metrics_name=metrics)
        run_recorded(self.spark, start, f"{self.name}_records", f"{self.folder}/metrics")
        return self.records_read() - before

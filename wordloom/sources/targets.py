"""Where a streaming job publishes its topic: a folder of Parquet files or a message broker."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.sources.files import publish_once

HEADERS = "array<struct<key:string,value:binary>>"


@dataclass(frozen=True)
class Folder:
    """A topic folder; each micro-batch appears in it whole and once."""

    path: str

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        publish_once(batch, batch_id, self.path)


@dataclass(frozen=True)
class Broker:
    """A topic of a message broker, written by Spark's connector for it.

    A broker keeps what a failed attempt has sent, so a retried micro-batch is
    sent again.  Every record carries the header ``batch_id``, by which
    readers can tell such copies.
    """

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    fmt: str = "kafka"

    def records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Key, value and headers of each row, as the connector takes them."""
        headers = F.col("headers").cast(HEADERS) if "headers" in batch.columns else F.lit(None).cast(HEADERS)
        mark = F.struct(F.lit("batch_id").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))
        return batch.select("key", "value", F.concat(F.coalesce(headers, F.array().cast(HEADERS)), F.array(mark)).alias("headers"))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        sent = self.records(batch, batch_id).write.format(self.fmt).option("kafka.bootstrap.servers", self.servers)
        sent.option("topic", self.topic).option("includeHeaders", "true").options(**self.options).save()


def target(out: str | Folder | Broker) -> Folder | Broker:
    """A plain path names a topic folder."""
    return Folder(out) if isinstance(out, str) else out

"""Topic folders: a message log stored as Parquet rows of (key, value) bytes.

A topic folder holds rows ``topic, partition, offset, timestamp, key,
value[, headers]``.  A record is identified by (topic, partition, offset);
a redelivered record appears again as an identical row, so readers
collapse copies before counting.  The same readers serve batch backfills
(``spark.read``) and live jobs (``spark.readStream``), and Kafka can be
used instead of files by choosing that format and its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions import decode_long, decode_utf8, encode_long, encode_utf8

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
            ),
        ),
    ]
)

COUNT_TOPIC_SCHEMA = T.StructType([f for f in TOPIC_SCHEMA.fields if f.name != "headers"])

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("words", T.StringType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_topic_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TOPIC_SCHEMA,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a stream from its earliest record.

    Files are read with an explicit schema and in modification-time order.
    With ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe``
    in ``options``; ``startingOffsets`` defaults to ``earliest`` here.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return reader.options(**opts).load()
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: redelivered copies (same topic, partition, offset) collapse.

    Copies are identical rows, so a hash ``distinct`` over the selected
    columns collapses them with map-side pre-aggregation and no sort.
    Select only the columns a job needs (including the record id) before
    calling this, so that the shuffle carries nothing else.
    """
    return df.distinct()


def unique_records(
    table: DataFrame,
    cols: list[str] | tuple[str, ...],
    copies: str | None = None,
    id_cols: list[str] | tuple[str, ...] = tuple(RECORD_KEY),
) -> DataFrame:
    """One row per record, with its id columns and ``cols``; ``copies`` names a column for its number of copies.

    Copies are identical rows, so one hash aggregation over the selected
    columns collapses them, first within each task and then by a shuffle.
    """
    out = [*id_cols, *[c for c in cols if c not in id_cols]]
    if copies is None:
        return distinct_records(table.select(*out))
    return table.groupBy(*out).agg(F.count(F.lit(1)).alias(copies))


def ingest_records(requests: DataFrame) -> DataFrame:
    """Turn ingest requests into input-topic records: one null-keyed record per request.

    Repeated log rows of a request are one request; the text is kept exactly
    as submitted and the request's arrival time becomes the record time.
    """
    return (
        unique_records(requests, ["received_at", "words"], id_cols=["request_id"])
        .select(
            "request_id",
            F.lit(None).cast("string").alias("key"),
            F.col("words").alias("value"),
            F.col("received_at").alias("timestamp"),
        )
    )


def write_records(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append string records to a topic folder, key and value stored as UTF-8 bytes.

    A failed write raises, so the calling job fails rather than losing data.
    """
    out = df
    for c in ("key", "value"):
        if c in df.columns and isinstance(df.schema[c].dataType, T.StringType):
            out = out.withColumn(c, encode_utf8(c))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ordered_updates(updates: DataFrame) -> DataFrame:
    """(word, count) updates as encoded bytes, range-partitioned by (word, count) and sorted.

    Written as they are, the files in order give each word's totals in
    increasing order; a word with very many updates spans several files
    instead of filling one task.
    """
    extra = [c for c in updates.columns if c not in ("word", "count")]
    return encoded_updates(updates.select(*extra, "word", "count").repartitionByRange("word", "count").sortWithinPartitions("word", "count"))


def encoded_updates(updates: DataFrame) -> DataFrame:
    """(word, count) updates as encoded bytes, in the order they have."""
    extra = [c for c in updates.columns if c not in ("word", "count")]
    return updates.select(*extra, encode_utf8("word").alias("key"), encode_long("count").alias("value"))


def write_count_updates(updates: DataFrame, path: str, mode: str = "append", in_order: bool = False) -> None:
    """Write (word, count) updates to a count topic folder, in order (see :func:`ordered_updates`).

    Updates that are ``in_order`` already are written as they come.
    """
    (encoded_updates if in_order else ordered_updates)(updates).write.mode(mode).parquet(path)


def write_batch_updates(updates: DataFrame, path: str, batch: str) -> None:
    """Write (``batch``, word, count) updates as encoded bytes, each batch to a folder that a retry replaces."""
    enc = updates.repartitionByRange(batch, "word").select(batch, encode_utf8("word").alias("key"), encode_long("count").alias("value"))
    enc.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch).parquet(path)


def read_count_updates(spark: SparkSession, path: str, batch: str | None = None) -> DataFrame:
    """Word and count of every update in a count topic folder; ``batch`` declares a partition column, as in "day date"."""
    stored = spark.read.schema(", ".join(filter(None, ["key binary, value binary", batch]))).parquet(path)
    extra = [c for c in stored.columns if c not in ("key", "value")]
    return stored.select(*extra, decode_utf8("key").alias("word"), decode_long("value").alias("count"))


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append quarantined records, with their original bytes, to their own folder."""
    bad.write.mode("append").parquet(path)

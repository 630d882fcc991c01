"""Streaming jobs over a topic folder, each with its own checkpoint.

The word count keeps its totals in Spark's streaming state and publishes,
per micro-batch, one cumulative update for every word that changed
(``outputMode("update")``).  Every job publishes each micro-batch whole and
once (see ``sources.files.publish_once``), so neither a retry nor a restart
repeats anything.  A later run on the same checkpoint reads only files it
has not processed and continues the totals.

Redelivered copies are removed with streaming de-duplication on the record
id.  By default every id seen is remembered: exact, with state that grows
with the log.  With ``dedup_horizon`` the state only covers that much event
time, and records older than the horizon behind the latest event time are
dropped.  State lies in RocksDB on the executors' disks, with its changes
saved to the checkpoint, so it may outgrow memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions import case_tokens, decode_long, decode_utf8, encode_utf8, long_value_ok, word_tokens
from wordloom.operators.counts import count_by_key, count_table, per_record_changelog
from wordloom.operators.records import drop_null_keys, flat_map_values, peek, rekey
from wordloom.sources import RECORD_KEY, TOPIC_SCHEMA, encoded_updates, read_topic_stream
from wordloom.sources.files import exists, folders, publish_once
from wordloom.sources.targets import Broker, Folder, target

#: Bytes of topic files in a micro-batch, about.
BATCH_BYTES = 64 << 30
#: For ``available_now``: run on, and process records as soon as they arrive.
AT_ONCE = "0 seconds"
#: How queries run: state on disk, and no batches without data, which would change no total.
QUERY_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def topic_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema=TOPIC_SCHEMA,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The records of a topic folder as a stream from the earliest file; ``file_glob`` names files or folders in it.

    A micro-batch takes files of about ``batch_bytes``, or ``max_files_per_trigger`` files if given.
    """
    path = f"{path.rstrip('/')}/{file_glob}" if file_glob else path
    limit = {} if max_files_per_trigger else {"maxBytesPerTrigger": str(batch_bytes)}
    return read_topic_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger, options=limit)


def ingested_topic_rows(records: DataFrame, topic: str = "lines-input") -> DataFrame:
    """Ingested (request_id, key, value, timestamp) records as input-topic rows.

    The request id serves as the record's offset in a partition of its own
    (null), so redelivered requests collapse like any other copies.
    """
    return records.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("request_id").alias("offset"),
        "timestamp",
        F.lit(None).cast("binary").alias("key"),
        encode_utf8("value").alias("value"),
        F.lit(None).cast(TOPIC_SCHEMA["headers"].dataType).alias("headers"),
    )


def dedupe_stream(df: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies so each record passes once (see the module notes on state)."""
    if dedup_horizon is None:
        return df.dropDuplicates(RECORD_KEY)
    return df.withWatermark("timestamp", dedup_horizon).dropDuplicatesWithinWatermark(RECORD_KEY)


@contextmanager
def _query_conf(spark: SparkSession) -> Iterator[None]:
    """Within the block, queries start with QUERY_CONF."""
    before = {k: spark.conf.get(k, None) for k in QUERY_CONF}
    for k, v in QUERY_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _start(df: DataFrame, checkpoint: str, mode: str, publish: Callable[[DataFrame, int], None], available_now: bool | str = True) -> StreamingQuery:
    """Start a query that ends when its input is drained, or one that runs on: every 10 seconds or as often as given."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now is True else w.trigger(processingTime=available_now or "10 seconds")
    with _query_conf(df.sparkSession):
        return w.start()


def run_through(arrivals: Iterable[str], start: Callable[[], StreamingQuery]) -> None:
    """Run one query while its topic grows: each delivery has been processed before the next one arrives.

    The query, started after the first delivery, keeps its state at hand; a
    query for each delivery would have to load it every time.
    """
    query = None
    try:
        for _ in arrivals:
            query = query or start()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


# ------------------------------------------------------------- publishing

def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Decoded (batch_id, word, count) updates from a count topic folder."""
    raw = spark.read.parquet(path)
    return raw.select(F.col("batch_id").cast("long").alias("batch_id"), decode_utf8("key").alias("word"),
                      decode_long("value").alias("count"))


def counts_view(spark: SparkSession, updates_path: str, name: str = "word_counts") -> DataFrame:
    """The current count table over a count topic folder, registered as a named view."""
    table = count_table(read_updates(spark, updates_path))
    table.createOrReplaceTempView(name)
    return table


SNAPSHOT_EVERY = 20


def _snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete count-table snapshots under ``root`` (``upto=N`` folders)."""
    return sorted(int(n.removeprefix("upto=")) for n in folders(spark, root) if n.startswith("upto=") and exists(spark, f"{root}/{n}/_SUCCESS"))


def totals_before(spark: SparkSession, updates_path: str, snapshots_path: str, batch_id: int) -> DataFrame:
    """Each word's total after all batches before ``batch_id``: latest snapshot plus the updates since.

    Only batches after the snapshot are read, so the cost is bounded by the
    vocabulary and ``SNAPSHOT_EVERY`` batches, not by the whole history.
    """
    older = [i for i in _snapshot_ids(spark, snapshots_path) if i < batch_id]
    since = older[-1] if older else -1
    parts = []
    if older:
        parts.append(spark.read.parquet(f"{snapshots_path}/upto={since}").select("word", "count"))
    if batch_id - since > 1:
        recent = read_updates(spark, updates_path).where((F.col("batch_id") > since) & (F.col("batch_id") < batch_id))
        parts.append(recent.select("word", "count"))
    if not parts:
        return spark.createDataFrame([], "word string, count long")
    union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return count_table(union)


def _publisher(out: Folder | Broker, per_record_path: str | None) -> Callable[[DataFrame, int], None]:
    if per_record_path is None:
        # The batch is already hash-partitioned by word (the stateful count's partitioning), so
        # coalesced updates are only sorted within their task, never shuffled again.
        return lambda batch, batch_id: out.publish(encoded_updates(batch.sortWithinPartitions("word")), batch_id)
    if not isinstance(out, Folder):
        raise ValueError("updates per occurrence need the earlier updates, so these must be in a folder")
    snapshots_path = f"{out.path.rstrip('/')}_snapshots"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            out.publish(encoded_updates(batch.sortWithinPartitions("word")), batch_id)
            # Totals before this batch come only from earlier batches, so a retry sees the same input.
            before = totals_before(spark, out.path, snapshots_path, batch_id).withColumnRenamed("count", "previous")
            changed = batch.join(before, "word", "left")
            # A hot word's long run of totals may span several files, which hold it in rising order.
            publish_once(encoded_updates(per_record_changelog(changed, previous="previous")), batch_id, per_record_path)
        finally:
            batch.unpersist()
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            upto = totals_before(spark, out.path, snapshots_path, batch_id + 1)
            upto.write.mode("overwrite").parquet(f"{snapshots_path}/upto={batch_id}")

    return publish


def start_word_count(
    stream: DataFrame,
    updates: str | Folder | Broker,
    checkpoint: str,
    per_record_path: str | None = None,
    dedup_horizon: str | None = None,
    metrics_name: str = "token_metrics",
    available_now: bool | str = True,
) -> StreamingQuery:
    """Start the running word count over a stream of topic records.

    Publishes one update per changed word per micro-batch to ``updates``
    (a path, or another target) and, with ``per_record_path``, one update per
    token occurrence there too.  Per micro-batch the query progress reports
    ``metrics_name``: records, tokens and empty tokens seen.
    """
    recs = dedupe_stream(stream.select("topic", "partition", "offset", "timestamp", "value"), dedup_horizon)
    lines = recs.select(word_tokens("value").alias("t"))
    lines = peek(
        lines,
        metrics_name,
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.size(F.coalesce("t", F.array().cast("array<string>")))), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.sum(F.size(F.filter(F.coalesce("t", F.array().cast("array<string>")), lambda x: x == ""))),
                   F.lit(0)).alias("n_empty"),
    )
    tokens = flat_map_values(lines, lambda t: t, value="t")
    by_word = drop_null_keys(rekey(tokens, F.col("t")))
    counts = count_by_key(by_word, value="t").withColumnRenamed("key", "word")
    return _start(counts, checkpoint, "update", _publisher(target(updates), per_record_path), available_now)


def run_word_count(spark: SparkSession, topic_path: str, work_dir: str, file_glob: str | None = None,
                   per_record: bool = False, dedup_horizon: str | None = None) -> DataFrame:
    """Run the word count until the topic folder is drained and return the count table.

    ``work_dir`` holds the checkpoint and the published updates; running
    again with the same ``work_dir`` resumes where the last run stopped.
    """
    stream = topic_stream(spark, topic_path, file_glob)
    q = start_word_count(
        stream, f"{work_dir}/count_updates", f"{work_dir}/checkpoint",
        per_record_path=f"{work_dir}/count_updates_per_record" if per_record else None,
        dedup_horizon=dedup_horizon,
    )
    q.awaitTermination()
    return counts_view(spark, f"{work_dir}/count_updates")


# ------------------------------------------------------- stateless copies

def _counted(recs: DataFrame, metrics_name: str) -> DataFrame:
    """The records unchanged; query progress reports under ``metrics_name`` how many passed."""
    return peek(recs, metrics_name, F.count(F.lit(1)).alias("n_records"))


def start_pipe(stream: DataFrame, out: str | Folder | Broker, checkpoint: str, dedup_horizon: str | None = None,
               available_now: bool | str = True, metrics_name: str = "pipe_metrics") -> StreamingQuery:
    """Copy every record to the pipe output topic (key and value as UTF-8 bytes)."""
    recs = dedupe_stream(stream.select("topic", "partition", "offset", "timestamp", "key", "value"), dedup_horizon)
    copies = _counted(recs, metrics_name).select("partition", "offset", encode_utf8(decode_utf8("key")).alias("key"),
                                                 encode_utf8(decode_utf8("value")).alias("value"))
    return _start(copies, checkpoint, "append", target(out).publish, available_now)


def start_line_split(stream: DataFrame, out: str | Folder | Broker, checkpoint: str, dedup_horizon: str | None = None,
                     available_now: bool | str = True, metrics_name: str = "split_metrics") -> StreamingQuery:
    """Append one record per case-preserved token, under the line's key, to the split topic."""
    recs = dedupe_stream(stream.select("topic", "partition", "offset", "timestamp", "key", "value"), dedup_horizon)
    lines = _counted(recs, metrics_name).select("partition", "offset", decode_utf8("key").alias("key"), "value")
    toks = flat_map_values(lines, case_tokens)
    tokens = toks.select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                         encode_utf8("key").alias("key"), encode_utf8("value").alias("value"))
    return _start(tokens, checkpoint, "append", target(out).publish, available_now)


def start_dedup(stream: DataFrame, out: str | Folder | Broker, checkpoint: str, dedup_horizon: str | None = None,
                available_now: bool | str = True) -> StreamingQuery:
    """Pass each record downstream once, as stored."""
    recs = dedupe_stream(stream.select("topic", "partition", "offset", "timestamp", "key", "value"), dedup_horizon)
    return _start(recs, checkpoint, "append", target(out).publish, available_now)


# -------------------------------------------------------------- consumer

def rendered_updates(df: DataFrame) -> DataFrame:
    """Decode count-topic records to word and count and render '> word: count' ('null' for a deletion)."""
    keep = [c for c in ("partition", "offset") if c in df.columns]
    word = decode_utf8("key")
    count = decode_long("value")
    line = F.concat(F.lit("> "), word, F.lit(": "), F.coalesce(count.cast("string"), F.lit("null")))
    return df.select(*keep, word.alias("word"), count.alias("count"), line.alias("line"))


def start_consumer(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    dedupe: bool = True,
    dedup_horizon: str | None = None,
    available_now: bool | str = True,
) -> StreamingQuery:
    """Read a count topic with its own checkpoint and render every decodable update.

    Records whose value is neither null nor 8 bytes cannot be decoded; with
    ``quarantine_path`` they are kept there with their original bytes.
    """
    recs = dedupe_stream(stream, dedup_horizon) if dedupe else stream

    def publish(batch: DataFrame, batch_id: int) -> None:
        if quarantine_path is None:  # read once, so there is nothing to keep
            publish_once(rendered_updates(batch.where(long_value_ok("value"))), batch_id, out_path)
            return
        batch.persist()
        try:
            publish_once(rendered_updates(batch.where(long_value_ok("value"))), batch_id, out_path)
            publish_once(batch.where(~long_value_ok("value")), batch_id, quarantine_path)
        finally:
            batch.unpersist()

    return _start(recs, checkpoint, "append", publish, available_now)


# ---------------------------------------------------------- event time

def start_windowed_count(
    stream: DataFrame,
    updates_path: str,
    checkpoint: str,
    window: str = "1 hour",
    slide: str | None = None,
    late_horizon: str | None = None,
    dedup_horizon: str | None = None,
    available_now: bool | str = True,
) -> StreamingQuery:
    """Word counts per event-time window, published as per-batch updates.

    Without ``late_horizon`` every record counts however late it arrives.
    With it, records older than the horizon behind the latest event time
    seen are dropped and closed windows leave the state.
    """
    recs = stream.select("topic", "partition", "offset", "timestamp", "value")
    if late_horizon is not None:
        recs = recs.withWatermark("timestamp", late_horizon).dropDuplicatesWithinWatermark(RECORD_KEY)
    else:
        recs = dedupe_stream(recs, dedup_horizon)
    toks = recs.select("timestamp", F.explode(word_tokens("value")).alias("word"))
    win = F.window("timestamp", window, slide) if slide else F.window("timestamp", window)
    counts = toks.groupBy(win.alias("w"), "word").count()
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")

    return _start(out, checkpoint, "update", Folder(updates_path).publish, available_now)


def windowed_counts_table(spark: SparkSession, updates_path: str) -> DataFrame:
    """Final count per window and word from windowed updates (counts only rise)."""
    ups = spark.read.parquet(updates_path)
    return ups.groupBy("window_start", "window_end", "word").agg(F.max("count").alias("count"))


def sliding_counts(tumbling: DataFrame, window: str, slide: str) -> DataFrame:
    """Counts per sliding window, added up from those of the tumbling windows of length ``slide`` in it.

    A word has one row per tumbling window at most, so its rows are added up
    in order of time, and no task holds the sums of all windows at once.
    """
    length, step = (x // timedelta(microseconds=1) for x in tumbling.sparkSession.sql(f"SELECT INTERVAL '{window}', INTERVAL '{slide}'").first())
    by_time = Window.partitionBy("word").orderBy(F.unix_micros("window_start"))
    # The windows that a row is in start up to ``length`` before it; each has its count from that row on.
    earlier = range(0, length, step)
    counts = {f"count_{e}": F.sum("count").over(by_time.rangeBetween(0, length - e - 1)) for e in earlier}
    rows = tumbling.where("window_start IS NOT NULL").select("word", "window_start", F.lag("window_start").over(by_time).alias("previous"), *(c.alias(n) for n, c in counts.items()))
    starts = [F.col("window_start") - F.lit(timedelta(microseconds=e)) for e in earlier]
    windows = F.array(*(F.struct(s.alias("window_start"), F.col(n).alias("count")) for s, n in zip(starts, counts, strict=True)))
    # A window that holds the word's previous row too has its whole count from there.
    found = rows.select("word", "previous", F.inline(windows)).where("previous IS NULL OR window_start > previous")
    return found.select("window_start", (F.col("window_start") + F.lit(timedelta(microseconds=length))).alias("window_end"), "word", "count")

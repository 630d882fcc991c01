"""Consumer-group jobs: effective commits, lag, rewinds, unread records and offset gaps.

Topic ``lines-input`` is stored in ``line_records`` and topic
``word-counts-output`` in ``count_changelog``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.ordered import expand_range, prefix_max_before, previous_row, running_sum
from wordloom.sources import read_table, unique_records

# Which table stores each topic.
TOPIC_TABLES = {"lines-input": "line_records", "word-counts-output": "count_changelog"}

# Commits are ordered by time, ties by offset.
COMMIT_ORDER = ["committed_at", "committed_offset"]
# Ordered commit jobs work on one hour of a partition's commits per window task.
COMMIT_CHUNK_MICROS = 3600 * 1_000_000


def commit_chunk() -> Column:
    """The hour of a commit, the part that one task puts in order."""
    return F.floor(F.unix_micros("committed_at") / F.lit(COMMIT_CHUNK_MICROS)).cast("long")


def _all_offsets(spark: SparkSession, folder: str) -> DataFrame:
    parts = [read_table(spark, folder, t).select("topic", "partition", "offset") for t in TOPIC_TABLES.values()]
    return parts[0].unionByName(parts[1])


def topic_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (topic, partition, offset) of every record of both topics."""
    return _all_offsets(spark, folder).distinct()


def partition_ends(spark: SparkSession, folder: str) -> DataFrame:
    """One more than the highest offset of each partition of both topics (copies change nothing)."""
    return _all_offsets(spark, folder).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commit rows of offset_commits."""
    return read_table(spark, folder, "offset_commits").distinct()


def effective_commits(commit_rows: DataFrame) -> DataFrame:
    """Per group, topic and partition: the offset of the latest commit (ties: larger offset).

    A later commit to a lower offset (a rewind) is the effective one.
    """
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return commit_rows.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's effective commit trails the end of each partition it committed to."""
    eff = effective_commits(commits(spark, folder))
    ends = partition_ends(spark, folder)
    out = eff.join(ends, ["topic", "partition"], "left")
    return out.select(
        "group_id", "topic", "partition", "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


_DUCK_OFFSETS = """(SELECT DISTINCT topic, partition, "offset" FROM line_records
  UNION SELECT DISTINCT topic, partition, "offset" FROM count_changelog)"""
_DUCK_EFFECTIVE = """(SELECT group_id, topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM (SELECT DISTINCT * FROM offset_commits) GROUP BY 1, 2, 3)"""

CONSUMER_LAG_SQL = f"""
WITH e AS {_DUCK_EFFECTIVE},
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM {_DUCK_OFFSETS} GROUP BY 1, 2)
SELECT e.group_id, e.topic, e.partition, e.committed_offset, ends.end_offset, ends.end_offset - e.committed_offset AS lag
FROM e LEFT JOIN ends ON e.topic = ends.topic AND e.partition = ends.partition
"""


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits below an offset the same group had committed earlier for the same partition.

    Commits of a group, topic and partition are ordered by time (ties by
    offset).  The running maximum is computed per hour of commits and
    carried across hours through a per-hour summary, so a group that
    commits very often to one partition is not ordered in one task.
    """
    c = commits(spark, folder)
    withmax = prefix_max_before(
        c, ["group_id", "topic", "partition"], COMMIT_ORDER, "committed_offset", "previous_max", chunk=commit_chunk()
    )
    return withmax.where(F.col("committed_offset") < F.col("previous_max")).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset", "previous_max"
    )


COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
m AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM c)
SELECT group_id, topic, partition, committed_at, committed_offset, previous_max FROM m WHERE committed_offset < previous_max
"""


def resume_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Records each group still has to read: at or above its effective commit, or all if none.

    The start of every group in every partition of its topic is a small
    table (groups times partitions); the records are joined to it once on
    (topic, partition), so records are never paired with groups before the
    filter and a hot partition is left to adaptive skew handling.
    """
    c = commits(spark, folder)
    groups = c.select("group_id", "topic").distinct()
    eff = effective_commits(c)
    recs = topic_offsets(spark, folder)
    parts = recs.select("topic", "partition").distinct()
    starts = groups.join(parts, "topic").join(eff, ["group_id", "topic", "partition"], "left")
    todo = recs.join(starts, ["topic", "partition"])
    return todo.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))).select(
        "group_id", "topic", "partition", "offset"
    )


RESUME_FROM_COMMITS_SQL = f"""
WITH e AS {_DUCK_EFFECTIVE},
g AS (SELECT DISTINCT group_id, topic FROM offset_commits),
r AS {_DUCK_OFFSETS}
SELECT g.group_id, g.topic, r.partition, r."offset" FROM g JOIN r ON g.topic = r.topic
LEFT JOIN e ON e.group_id = g.group_id AND e.topic = g.topic AND e.partition = r.partition
WHERE e.committed_offset IS NULL OR r."offset" >= e.committed_offset
"""


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing inside each partition of both topics."""
    offs = topic_offsets(spark, folder)
    prev = previous_row(offs, ["topic", "partition"], "offset", ["offset"])
    gaps = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


OFFSET_GAP_REPORT_SQL = f"""
WITH p AS (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM {_DUCK_OFFSETS})
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How evenly records spread over each topic's partitions.

    Per topic and partition: distinct records, their share of the topic, and
    the ratio to the topic's mean partition size (above 1 means hotter).
    """
    per = topic_offsets(spark, folder).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    topic = Window.partitionBy("topic")
    return per.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / F.sum("records").over(topic)).alias("share"),
        (F.col("records") / F.avg("records").over(topic)).alias("vs_mean"),
    )


PARTITION_BALANCE_SQL = f"""
WITH p AS (SELECT topic, partition, count(*) AS records FROM {_DUCK_OFFSETS} GROUP BY 1, 2)
SELECT topic, partition, records, records / sum(records) OVER (PARTITION BY topic) AS share,
  records / avg(records) OVER (PARTITION BY topic) AS vs_mean FROM p
"""


def commit_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far and how fast each group moved between consecutive commits of a partition.

    Commits of a group, topic and partition are ordered by time (ties by
    offset); for each commit after the first: offsets advanced (negative for
    a rewind), seconds since the previous commit, and offsets per second.
    The previous commit is found per hour of commits, with the last commit
    of the hour before carried in, so no partition is ordered in one task.
    """
    c = commits(spark, folder)
    prev = previous_row(
        c, ["group_id", "topic", "partition"], COMMIT_ORDER, COMMIT_ORDER, prefix="__p_", chunk=commit_chunk()
    ).where(F.col("__p_committed_offset").isNotNull())
    prev = prev.withColumnsRenamed({"__p_committed_offset": "__po", "__p_committed_at": "__pt"})
    seconds = (F.unix_micros("committed_at") - F.unix_micros("__pt")) / F.lit(1_000_000.0)
    advanced = F.col("committed_offset") - F.col("__po")
    return prev.select(
        "group_id", "topic", "partition", "committed_at", "committed_offset",
        advanced.alias("advanced"), seconds.alias("seconds"),
        F.when(seconds > 0, advanced / seconds).alias("offsets_per_second"),
    )


COMMIT_PROGRESS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
p AS (SELECT *, lag(committed_offset) OVER w AS po, lag(committed_at) OVER w AS pt FROM c
  WINDOW w AS (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset))
SELECT group_id, topic, partition, committed_at, committed_offset, committed_offset - po AS advanced,
  (epoch_us(committed_at) - epoch_us(pt)) / 1000000.0 AS seconds,
  CASE WHEN epoch_us(committed_at) > epoch_us(pt) THEN (committed_offset - po) / ((epoch_us(committed_at) - epoch_us(pt)) / 1000000.0) END AS offsets_per_second
FROM p WHERE po IS NOT NULL
"""


def consumer_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Every offset commit with the number of records read since the group's commit before, and the newest of them.

    All committed offsets cut a partition into pieces.  Records are summed up
    per piece once, and each commit adds up the pieces it moved over, so no
    record is paired with commits.  A commit that moves back reads nothing.
    """
    part = ["topic", "partition"]
    made = previous_row(commits(spark, folder), ["group_id", *part], COMMIT_ORDER, ["committed_offset"], chunk=commit_chunk())
    made = made.withColumnRenamed("prev_committed_offset", "previous_offset")
    cuts = made.select(*part, F.col("committed_offset").alias("offset")).distinct()
    cuts = running_sum(cuts.withColumn("one", F.lit(1).cast("long")), part, "offset", "one", "piece").drop("one")
    records = [unique_records(read_table(spark, folder, t), ["timestamp"]) for t in TOPIC_TABLES.values()]
    # Positions are doubled, so that a cut comes before the record at its offset, which opens the next piece.
    rows = records[0].unionByName(records[1]).select(*part, (F.col("offset") * 2 + 1).alias("at"), "timestamp", F.lit(None).cast("long").alias("piece"))
    rows = rows.unionByName(cuts.select(*part, (F.col("offset") * 2).alias("at"), F.lit(None).cast("timestamp").alias("timestamp"), "piece"))
    placed = prefix_max_before(rows, part, "at", "piece", "in_piece").where("piece IS NULL")
    pieces = placed.groupBy(*part, F.coalesce("in_piece", F.lit(0)).alias("piece")).agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("newest"))
    ends = made.join(cuts.select(*part, F.col("offset").alias("committed_offset"), (F.col("piece") - 1).alias("last")), [*part, "committed_offset"])
    starts = cuts.select(*part, F.col("offset").alias("previous_offset"), F.col("piece").alias("first"))
    ends = ends.join(starts, [*part, "previous_offset"], "left").withColumn("first", F.coalesce("first", F.lit(0).cast("long")))
    key = ["group_id", *part, "committed_at", "committed_offset"]
    moved = expand_range(ends.select(*key, "first", "last"), "first", "last", "piece", drop=("first", "last"))
    read = moved.join(pieces, [*part, "piece"]).groupBy(*key).agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
    return made.join(read, key, "left").select(*key, "previous_offset", F.coalesce("n", F.lit(0)).alias("records"), "newest")


CONSUMER_PROGRESS_SQL = """
WITH c AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset) AS previous_offset
           FROM (SELECT DISTINCT * FROM offset_commits)),
r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM line_records
      UNION SELECT DISTINCT topic, partition, "offset", timestamp FROM count_changelog)
SELECT c.group_id, c.topic, c.partition, c.committed_at, c.committed_offset, c.previous_offset,
       count(r."offset") AS records, max(r.timestamp) AS newest
FROM c LEFT JOIN r ON r.topic = c.topic AND r.partition = c.partition AND r."offset" < c.committed_offset
                  AND (c.previous_offset IS NULL OR r."offset" >= c.previous_offset)
GROUP BY ALL
"""

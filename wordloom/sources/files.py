"""Folders and small files on whatever file system a path names, and batches published to them once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return fs.exists(where)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, where = _located(spark, path)
    fs.mkdirs(where)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in a folder, but for hidden ones; none if it is missing."""
    fs, where = _located(spark, path)
    found = fs.listStatus(where) if fs.exists(where) else []
    return sorted(name for s in found if s.isDirectory() and not (name := s.getPath().getName()).startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a new name, in one step where the file system can."""
    fs, where = _located(spark, target)
    fs.mkdirs(where.getParent())
    if fs.exists(where) or not fs.rename(_located(spark, source)[1], where):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    fs, where = _located(spark, path)
    out = fs.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def publish_once(batch: DataFrame, batch_id: int, path: str) -> None:
    """Publish one micro-batch as the folder ``batch_id=N`` of a topic, all its rows at once and only once.

    The rows are written to a hidden folder, which is then renamed.  So a
    reader never sees part of a batch, and a batch that is retried after it
    was published leaves the topic as it is, also for a reader that has
    already read it.  Attempts that failed stay in ``_staged``, unread.
    """
    spark, path = batch.sparkSession, path.rstrip("/")
    published = f"{path}/batch_id={batch_id}"
    if exists(spark, published):
        # Its rows are computed all the same, since that brings the query's state up to this batch.
        batch.write.format("noop").mode("overwrite").save()
        return
    staged = f"{path}/_staged/{batch_id}-{uuid.uuid4().hex[:12]}"
    batch.write.parquet(staged)
    move(spark, staged, published)

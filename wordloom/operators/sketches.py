"""Bounded-memory summaries of a word stream: heavy hitters, count-min sketch, samples.

Each summary is built by Spark tasks over their own partitions and merged
with a shuffle, so its size is fixed by parameters, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(words: DataFrame, share: float, word: str = "word") -> DataFrame:
    """Words that make up about ``share`` of all or more, most frequent first, with estimated counts.

    Spark's frequent-items sketch keeps a fixed number of counters, chosen so
    that an estimate is wrong by less than a tenth of ``share``.  Every word
    of at least ``share`` is found, and none below four fifths of it.
    """
    counters = math.ceil(35 / share)  # the sketch is wrong by up to 3.5 / counters of all words
    found = words.agg(F.expr(f"approx_top_k({word}, {math.ceil(2 / share)}, {counters})").alias("top"), F.count(word).alias("n"))
    listed = found.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias(word), F.col("t.count").alias("count"))
    return listed.where(F.col("count") >= 0.9 * share * F.col("n")).select(word, "count")


def count_min_cells(word: Column, depth: int, width: int) -> Column:
    """The ``depth`` sketch cells (row, column) a word hashes to."""
    return F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), word), F.lit(width)).alias("col"))
                     for i in range(depth)])


def count_min_sketch(words: DataFrame, depth: int, width: int, word: str = "word") -> DataFrame:
    """A count-min sketch of a word column as a table of (row, col, count) cells."""
    cells = words.select(F.explode(count_min_cells(F.col(word), depth, width)).alias("c"))
    return cells.groupBy("c.row", "c.col").agg(F.count(F.lit(1)).alias("count"))


def count_min_estimates(sketch: DataFrame, keys: DataFrame, depth: int, width: int, word: str = "word") -> DataFrame:
    """Estimate every word of ``keys`` from the sketch: the least of its cells.

    The sketch has ``depth * width`` cells, fixed by its parameters, so it is
    broadcast to the tasks holding the words.
    """
    cells = keys.select(word, F.explode(count_min_cells(F.col(word), depth, width)).alias("c")).select(
        word, "c.row", "c.col"
    )
    joined = cells.join(F.broadcast(sketch), ["row", "col"])
    return joined.groupBy(word).agg(F.min("count").alias("est_count"))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """Sketch depth and width for error at most eps * N with probability 1 - delta per word."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def hash_sample(df: DataFrame, fraction: float, seed: int, *id_cols: str) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its id.

    The decision depends only on the id and the seed, so copies of a record
    are kept or dropped together, and a re-run or a retried task keeps the
    same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    u = h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))
    return df.where(u < F.lit(fraction))

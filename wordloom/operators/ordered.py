"""Order-dependent building blocks that stay parallel under skew.

A window partitioned by a topic partition (or a hot key) sends all of its
rows to one task.  The helpers here cut each group into fixed-width chunks
of the ordering column, compute within chunks, and carry what crosses a
chunk boundary through a small per-chunk summary.  The largest task is
then bounded by the chunk width, not by the size of the hottest group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunk(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def _order(order_col: str | list[str]) -> list[str]:
    return [order_col] if isinstance(order_col, str) else list(order_col)


def _chunk_of(order_col: str | list[str], width: int, chunk: Column | None) -> Column:
    if chunk is not None:
        return chunk
    if not isinstance(order_col, str):
        raise ValueError("several order columns need an explicit chunk expression")
    return _chunk(order_col, width)


def prefix_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str | list[str],
    value_col: str,
    out_col: str,
    chunk_width: int = DEFAULT_CHUNK,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among earlier rows of the group.

    Earlier means a lower ``order_col`` (an integer, unique within the group),
    or lower in the column list ``order_col`` when ``chunk`` is given: an
    expression, non-decreasing in that order, that names each row's chunk.
    The first row of a group gets null.
    """
    ck = "__chunk"
    order = _order(order_col)
    rows = df.withColumn(ck, _chunk_of(order_col, chunk_width, chunk))
    summary = rows.groupBy(*group_cols, ck).agg(F.max(value_col).alias("__cmax"))
    before = Window.partitionBy(*group_cols).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*group_cols, ck, F.max("__cmax").over(before).alias("__before"))
    within = Window.partitionBy(*group_cols, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__within", F.max(value_col).over(within))
    out = rows.join(summary, [*group_cols, ck], "left")
    return out.withColumn(out_col, F.greatest("__within", "__before")).drop(ck, "__within", "__before")


def previous_row(
    df: DataFrame,
    group_cols: list[str],
    order_col: str | list[str],
    cols: list[str],
    prefix: str = "prev_",
    chunk_width: int = DEFAULT_CHUNK,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the values of the previous row in the group.

    Rows are ordered by ``order_col`` (an integer, unique within the group),
    or by the column list ``order_col`` when ``chunk`` is given: an
    expression, non-decreasing in that order, that names each row's chunk.
    The first row of a group gets nulls.
    """
    ck = "__chunk"
    order = _order(order_col)
    rows = df.withColumn(ck, _chunk_of(order_col, chunk_width, chunk))
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    if all(c == order[0] for c in cols):
        # Only the leading order column is carried: the chunk's last value is its maximum, a hash
        # aggregation; the other order fields of the summary are never read.
        types = {f.name: f.dataType for f in df.schema.fields}
        last = F.struct(
            F.max(order[0]).alias("__o0"),
            *[F.lit(None).cast(types[c]).alias(f"__o{i}") for i, c in enumerate(order) if i],
            *[F.max(c).alias(c) for c in cols],
        )
    else:
        last = F.max_by(packed, F.struct(*order))
    summary = rows.groupBy(*group_cols, ck).agg(last.alias("__last"))
    by_chunk = Window.partitionBy(*group_cols).orderBy(ck)
    summary = summary.select(*group_cols, ck, F.lag("__last").over(by_chunk).alias("__carry"))
    within = Window.partitionBy(*group_cols, ck).orderBy(*order)
    rows = rows.withColumn("__lag", F.lag(packed).over(within))
    out = rows.join(summary, [*group_cols, ck], "left").withColumn("__prev", F.coalesce("__lag", "__carry"))
    for c in cols:
        out = out.withColumn(prefix + c, F.col("__prev")[c])
    return out.drop(ck, "__lag", "__carry", "__prev")


def expand_range(
    df: DataFrame,
    lo: str,
    hi: str,
    out: str,
    chunk: int = 1 << 14,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """One row per integer in [lo, hi] for each input row; none when hi < lo.

    Short ranges are exploded in place.  Long ranges are first cut into
    chunk starts, which are spread over tasks, and each chunk is then
    exploded, so no single row materialises an unbounded array.
    """
    cols = list(df.columns)
    keep = [c for c in cols if c not in drop]
    size = F.col(hi) - F.col(lo)
    valid = df.where(F.col(hi) >= F.col(lo))
    short = valid.where(size < chunk).select(*keep, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(out))
    starts = valid.where(size >= chunk).select(
        *cols, F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk).cast("long"))).alias("__start")
    )
    starts = starts.repartition("__start", *[c for c in keep if c not in (lo, hi)][:2])
    end = F.least(F.col("__start") + F.lit(chunk - 1), F.col(hi))
    long_ = starts.select(*keep, F.explode(F.sequence(F.col("__start"), end)).alias(out))
    return short.unionByName(long_)


def expand_in_order(df: DataFrame, lo: str, hi: str, out: str, chunk: int = 1 << 10) -> DataFrame:
    """One row per integer in [lo, hi] for each input row, sorted by the other columns and the integer.

    Ranges are cut into short pieces.  These are sorted and spread over the
    tasks, and only then expanded, so no task has to sort or hold the result.
    """
    others = [c for c in df.columns if c not in (lo, hi)]
    pieces = df.where(F.col(hi) >= F.col(lo)).select("*", F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk).cast("long"))).alias("__start"))
    # A given number of tasks: pieces are small, so that Spark would put too many of them together.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartitionByRange(parts, *others, "__start").sortWithinPartitions(*others, "__start")
    end = F.least(F.col("__start") + F.lit(chunk - 1), F.col(hi))
    return pieces.select(*others, F.explode(F.sequence(F.col("__start"), end)).alias(out))


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group and a
    hot group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_col: str | list[str],
    value_col: str,
    out_col: str,
    chunk_width: int = DEFAULT_CHUNK,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the group up to and including this one.

    Order and chunks are given as for :func:`previous_row`.
    """
    ck = "__chunk"
    order = _order(order_col)
    rows = df.withColumn(ck, _chunk_of(order_col, chunk_width, chunk))
    summary = rows.groupBy(*group_cols, ck).agg(F.sum(value_col).alias("__csum"))
    before = Window.partitionBy(*group_cols).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*group_cols, ck, F.sum("__csum").over(before).alias("__before"))
    within = Window.partitionBy(*group_cols, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__within", F.sum(value_col).over(within))
    out = rows.join(summary, [*group_cols, ck], "left")
    total = F.col("__within") + F.coalesce(F.col("__before"), F.lit(0))
    return out.withColumn(out_col, total).drop(ck, "__within", "__before")


def number_rows(df: DataFrame, order: list[str], out: str, folder: str) -> DataFrame:
    """Add ``out``: each row's place, 0 to n - 1, when all rows are sorted by ``order``.

    Rows are sorted by range and written once to the new folder ``folder``,
    each range from its own task.  The places of a range start after the rows
    of the ranges before it, so no task sees more than one range.
    """
    place, within = "__place", (1 << 33) - 1  # Spark numbers the rows of task k from k * 2**33
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn(place, F.monotonically_increasing_id()).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder).withColumn("__range", F.shiftright(place, 33))
    # One row per task that wrote, whatever the number of rows.
    sizes = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    numbered = rows.join(F.broadcast(starts), "__range")
    return numbered.withColumn(out, F.col("__start") + F.col(place).bitwiseAND(F.lit(within))).drop("__range", "__start", place)

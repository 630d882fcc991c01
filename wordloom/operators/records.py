"""Record-level stream operators: flat-map, re-key, null-key filter and peek.

Each takes a DataFrame (bounded or streaming) and returns one, keeping any
extra columns, so a job is a chain of ``DataFrame.transform`` calls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map_values(
    df: DataFrame,
    fn: Callable[[Column], Column],
    value: str = "value",
    pos: str = "pos",
) -> DataFrame:
    """Replace each record by one record per element of ``fn(value)``, keeping the key.

    ``pos`` is the element's 0-based index; a null or empty array gives no rows.
    """
    others = [c for c in df.columns if c not in (value, pos)]
    return df.select(*others, F.posexplode(fn(F.col(value))).alias(pos, value))


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the record key by an expression of the record."""
    return df.withColumn(name, key)


def drop_null_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Drop records whose key is null; the empty string is a key like any other."""
    return df.where(F.col(key).isNotNull())


def peek(df: DataFrame, name: str, *metrics: Column) -> DataFrame:
    """Observe aggregate metrics of the rows passing by without changing them.

    On a stream the metrics are reported per micro-batch in the query
    progress; on a table they are read from a ``pyspark.sql.Observation``
    passed as ``name``.
    """
    return df.observe(name, *metrics)

"""Byte encodings of the count topic: UTF-8 strings and 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_utf8(c: Column | str) -> Column:
    """String to its UTF-8 bytes; the empty string gives zero bytes, null stays null."""
    return F.encode(_col(c), "UTF-8")


def encode_long(c: Column | str) -> Column:
    """Bigint to exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def long_value_ok(c: Column | str) -> Column:
    """True when a value can be read as a long: null (a deletion) or exactly 8 bytes."""
    c = _col(c)
    return c.isNull() | (F.octet_length(c) == 8)


def decode_long(c: Column | str) -> Column:
    """8 big-endian bytes to a signed bigint; null for null or any other length."""
    c = _col(c)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))

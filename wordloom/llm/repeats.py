"""Finding long passages that occur again, by anchors that every copy of a passage shares.

A text is a sequence of symbols (words or bytes).  Each window of a given
length has one anchor: the short run of symbols with the least hash in it,
the first one on a tie.  Equal windows have equal anchors at equal places,
so only texts around anchors that occur again need a closer look.  The
windows of one anchor form a region; nearly all repeated text consists of
repeated regions, which aggregation finds without comparing texts in pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: BASE times this is 1 in 64 bits.
INVERSE = pow(BASE, -1, 1 << 64)
#: Symbols hashed at once, few enough to stay in a processor's cache.
BLOCK = 1 << 14
REGIONS = "array<struct<anchor:bigint,region:bigint>>"
REGION_ARROW = pa.struct([("anchor", pa.int64()), ("region", pa.int64())])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mixed((np.arange(1, 257, dtype=np.uint64)) * np.uint64(BASE))


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a 64-bit number, from 1."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def grams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols: a polynomial in BASE, as the difference of two running sums."""
    count = len(symbols) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    block = max(BLOCK, 2 * length)
    up, down = powers(BASE, block), powers(INVERSE, block)
    out = np.empty(count, np.uint64)
    for start in range(0, count, block - length + 1):
        part = symbols[start : start + block]
        sums = np.cumsum(part * down[: len(part)])
        found = out[start : start + len(part) - length + 1]
        found[:] = sums[length - 1 :]
        found[1:] -= sums[:-length]
        found *= up[length - 1 : len(part)]
    return out


def words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Words between ASCII white space, and their hashes."""
    found = text.split()
    return found, np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def single_bytes(text: bytes) -> tuple[bytes, np.ndarray]:
    return text, BYTE_SYMBOLS[np.frombuffer(text, np.uint8)]


@dataclass(frozen=True)
class Windows:
    """How texts are read, the length of a window and of its anchor, in symbols."""

    read: Callable
    length: int
    anchor: int

    def regions(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """(first window, anchor hash, region hash) of each region, and the hash of every window."""
        whole = grams(symbols, self.length)
        if not len(whole):
            return np.zeros(0, np.int64), whole, whole, whole
        hashes = mixed(grams(symbols, self.anchor))
        least, size, span = hashes, 1, self.length - self.anchor + 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(whole)], least[span - size : span - size + len(whole)])
        new = np.ones(len(whole), bool)
        new[1:] = (least[1:] != least[:-1]) | (hashes[: len(whole) - 1] == least[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(whole)) - 1
        # First and last window overlap, so together they fix all symbols between.
        region = mixed(mixed(whole[first]) + whole[last] * np.uint64(3) + (last - first).astype(np.uint64))
        return first, least[first], region, whole

    def text_regions(self, text: Column) -> Column:
        """Array of (anchor, region) hashes of a binary text."""

        def find(texts: pa.Array) -> pa.Array:
            anchors, regions, counts = [], [], [0]
            for text in texts.to_pylist():
                _, anchor, region, _ = self.regions(self.read(text or b"")[1])
                anchors.append(anchor), regions.append(region), counts.append(len(anchor))
            columns = [pa.array(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64)) for x in (anchors, regions)]
            return pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), pa.StructArray.from_arrays(columns, fields=list(REGION_ARROW)))

        return F.arrow_udf(find, REGIONS)(text)

    def region_windows(self, text: Column, wanted: Column) -> Column:
        """Hashes of all windows in the wanted regions of a text."""

        def find(texts: pa.Array, wanted: pa.Array) -> pa.Array:
            out = []
            for text, ids in zip(texts.to_pylist(), wanted.to_pylist()):
                first, _, region, whole = self.regions(self.read(text or b"")[1])
                chosen = np.isin(region.view(np.int64), np.array(ids or [], np.int64))
                out.append(whole[np.repeat(chosen, np.diff(np.append(first, len(whole))))].view(np.int64))
            return pa.array(out, pa.list_(pa.int64()))

        return F.arrow_udf(find, "array<bigint>")(text, wanted)

    def covered(self, symbols: np.ndarray, regions: list[int] | None, windows: list[int] | None) -> np.ndarray:
        """Which symbols lie in a window of the given regions or with one of the given hashes."""
        depth = np.zeros(len(symbols) + 1, np.int64)
        if regions or windows:
            first, _, region, whole = self.regions(symbols)
            hit = np.repeat(np.isin(region.view(np.int64), np.array(regions or [], np.int64)), np.diff(np.append(first, len(whole))))
            hit |= np.isin(whole.view(np.int64), np.array(windows or [], np.int64))
            at = np.flatnonzero(hit)
            depth[at] += 1
            depth[at + self.length] -= 1  # no two windows end at the same place
        return np.cumsum(depth[:-1]) > 0


def key_columns(doc_id: str, text: str) -> dict[str, Column]:
    """doc, digest and text: the digest tells rows with the same id apart; rows without an id come last."""
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    return {"doc": doc, "digest": F.xxhash64(text), "text": F.col(text).cast("binary")}


def with_marks(rows: DataFrame, regions: DataFrame, windows: DataFrame) -> DataFrame:
    """Join (doc, digest) rows with all their marked regions and windows, as arrays."""
    marks = regions.select("doc", "digest", "region", F.lit(None).cast("long").alias("window"))
    marks = marks.unionByName(windows.select("doc", "digest", F.lit(None).cast("long").alias("region"), "window"))
    marks = marks.groupBy("doc", "digest").agg(F.collect_set("region").alias("regions"), F.collect_set("window").alias("windows"))
    return rows.join(marks, ["doc", "digest"], "left")

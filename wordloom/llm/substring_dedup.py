"""Byte strings that occur more than once in a corpus, removed everywhere.

Anchors find the regions of text that may hold repeats.  A region found at
several places is a repeat as a whole.  Where an anchor stands in differing
regions, one copy of each goes to the task of that anchor, which merges
Burrows-Wheeler transforms of its regions to find the strings they share.
Anchors with more regions than a task can hold have every window of them
counted by its hash instead, which any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.bwt import repeated_starts
from wordloom.llm.repeats import Windows, grams, key_columns, single_bytes
from wordloom.llm.rows import carry, freed_shuffles, restore
from wordloom.session import checkpoint_root

LENGTH, ANCHOR, STRIDE = 200, 32, 50
#: Bytes of regions from which on transforms are merged, also the most that a single anchor may add, and bytes of a shard.
MERGE_BYTES, SHARD_BYTES = 2 << 20, 256 << 10
PIECES = "array<struct<anchor:bigint,region:bigint,piece:binary>>"
RANGE = "anchor long, region long, first int, last int"
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
KEPT = "struct<n_bytes:bigint,spans:array<struct<first:bigint,last:bigint>>,kept:binary>"
#: End of a range that covers its whole region.
WHOLE = (1 << 31) - 1


def region_pieces(windows: Windows, text: Column, wanted: Column) -> Column:
    """The bytes of the wanted regions of a text, each region once."""

    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, ids in zip(texts.to_pylist(), wanted.to_pylist()):
            first, anchor, region, whole = windows.regions(windows.read(text)[1])
            end = np.append(first[1:], len(whole)) + windows.length - 1
            chosen = {int(r): k for k, r in enumerate(region.view(np.int64).tolist())}
            anchor = anchor.view(np.int64)
            out.append([{"anchor": int(anchor[k]), "region": r, "piece": text[first[k] : end[k]]} for r in ids if (k := chosen.get(r)) is not None])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("region", pa.int64()), ("piece", pa.binary())])))

    return F.arrow_udf(cut, PIECES)(text, wanted)


def shared_ranges(windows: Windows):
    """For mapInArrow over regions sorted by anchor: the ranges of windows that also stand in another region."""

    def ranges(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows: list[tuple[int, int, int, int]] = []
        for (anchor, region, _), at in zip(held, repeated_starts([h[2] for h in held], windows.length, STRIDE, SHARD_BYTES)):
            edges = np.flatnonzero(np.diff(at) != 1)
            if len(at):
                rows += [(anchor, region, int(a), int(b)) for a, b in zip(at[np.append(0, edges + 1)], at[np.append(edges, len(at) - 1)])]
        columns = list(zip(*rows)) or [[], [], [], []]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "region", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size >= MERGE_BYTES and row[0] != held[-1][0]:
                    yield ranges(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield ranges(held)

    return run


def counted_ranges(windows: Windows, pieces: DataFrame) -> DataFrame:
    """The same ranges as ``shared_ranges`` finds, by counting the hashes of all windows."""

    def hashes(pieces: pa.Array) -> pa.Array:
        return pa.array([grams(windows.read(p)[1], windows.length).view(np.int64) for p in pieces.to_pylist()], pa.list_(pa.int64()))

    single = pieces.select("anchor", "region", F.posexplode(F.arrow_udf(hashes, "array<bigint>")("piece")).alias("at", "window")).checkpoint()
    again = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "region").orderBy("at"))
    runs = single.join(again, "window", "left_semi").select("anchor", "region", "at", run.alias("run")).groupBy("anchor", "region", "run")
    return runs.agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("run").checkpoint()


def remove_ranges(windows: Windows, text: Column, marks: Column) -> Column:
    """Struct of the byte count, the maximal removed spans [first, last), and the bytes left."""

    def remove(texts: pa.Array, marks: pa.Array) -> pa.Array:
        sizes, spans, kept = [], [], []
        for text, found in zip(texts.to_pylist(), marks.to_pylist()):
            text = text or b""
            depth = np.zeros(len(text) + 1, np.int64)
            if found:
                start, _, region, whole = windows.regions(windows.read(text)[1])
                count = np.diff(np.append(start, len(whole)))
                places = np.argsort(region.view(np.int64), kind="stable")
                sorted_regions = region.view(np.int64)[places]
                for mark in found:
                    low, high = np.searchsorted(sorted_regions, mark["region"]), np.searchsorted(sorted_regions, mark["region"], "right")
                    for k in places[low:high]:
                        depth[start[k] + mark["first"]] += 1
                        depth[start[k] + min(mark["last"], count[k] - 1) + windows.length] -= 1
            gone = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
            removed = list(zip(edges[::2], edges[1::2]))
            sizes.append(len(text))
            spans.append([{"first": a, "last": b} for a, b in removed])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(spans, SPANS), pa.array(kept, pa.binary())], names=["n_bytes", "spans", "kept"])

    return F.arrow_udf(remove, KEPT)(text, marks)


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add n_bytes, spans and kept to every row.

    ``kept`` holds the UTF-8 bytes outside any string of ``length`` bytes (a
    multiple of STRIDE) that also starts elsewhere, in the same text or
    another; strings may overlap and are judged on the input.  ``spans`` are
    the maximal removed runs.  A repeated row counts as another place, a null
    text as an empty one.  Columns of the result's names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    with freed_shuffles(docs.sparkSession):
        windows = Windows(single_bytes, length, anchor)
        rows = docs.select(*(c.alias(n) for n, c in key_columns(doc_id, text).items()))
        found = rows.select("doc", "digest", F.inline(windows.text_regions(F.col("text"))))
        crowded = F.col("n") * (2 * length - anchor) > MERGE_BYTES  # no region is longer
        again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", crowded.alias("crowded"))
        found = found.join(again, "anchor").checkpoint()

        regions = found.groupBy("anchor", "region", "crowded").agg(F.count("*").alias("n"), F.min(F.struct("doc", "digest")).alias("at"))
        differing = regions.groupBy("anchor").agg(F.min("region").alias("a"), F.max("region").alias("b")).where("a < b").select("anchor")

        def pieces(of: DataFrame) -> DataFrame:
            open_regions = of.join(differing, "anchor", "left_semi").select("at.doc", "at.digest", "region")
            wanted = open_regions.groupBy("doc", "digest").agg(F.collect_set("region").alias("wanted"))
            return rows.join(wanted, ["doc", "digest"]).select(F.inline(region_pieces(windows, F.col("text"), F.col("wanted"))))

        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shared = pieces(regions.where("NOT crowded")).repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(shared_ranges(windows), RANGE)
        if not found.where("crowded").isEmpty():
            shared = shared.unionByName(counted_ranges(windows, pieces(regions.where("crowded"))))

        whole = regions.where("n > 1").select("anchor", "region", F.lit(0).alias("first"), F.lit(WHOLE).alias("last"))
        ranges = whole.unionByName(shared.join(regions.where("n = 1").select("anchor", "region"), ["anchor", "region"]))
        marks = found.join(ranges, ["anchor", "region"]).groupBy("doc", "digest").agg(F.collect_set(F.struct("region", "first", "last")).alias("marks"))
        packed = carry(docs, **key_columns(doc_id, text)).join(marks, ["doc", "digest"], "left")
        cleaned = packed.select("row", remove_ranges(windows, F.col("text"), F.col("marks")).alias("out"))
        return restore(cleaned, n_bytes=F.col("out.n_bytes"), spans=F.col("out.spans"), kept=F.col("out.kept"))

"""Passages that an earlier document already holds, found by seed and extend.

Seeds are anchors that winnowing selects in more than one document.  Around
each seed the match is extended to the whole region of windows that share the
anchor: a region that an earlier document holds too is a repeat as a whole.
Where documents share a seed but differ in the region, the match is extended
to every single window.  Windows next to each other join to maximal repeats.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.repeats import Windows, key_columns, with_marks, words
from wordloom.llm.rows import carry, freed_shuffles, restore
from wordloom.session import checkpoint_root

LENGTH, SEED = 13, 4
KEPT = "struct<n_words:bigint,n_removed:bigint,kept:string>"


def remove_covered(windows: Windows, text: Column, regions: Column, marked: Column) -> Column:
    """Struct of the word count, the words removed, and the words left, joined by single spaces."""

    def remove(texts: pa.Array, regions: pa.Array, marked: pa.Array) -> pa.Array:
        out = []
        for text, r, w in zip(texts.to_pylist(), regions.to_pylist(), marked.to_pylist()):
            if not r and not w:
                found = (text or b"").split()
                out.append((len(found), 0, b" ".join(found)))
                continue
            found, symbols = windows.read(text)
            gone = windows.covered(symbols, r, w)
            out.append((len(found), int(gone.sum()), b" ".join(x for x, g in zip(found, gone.tolist()) if not g)))
        columns = [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2].decode() for x in out], pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_removed", "kept"])

    return F.arrow_udf(remove, KEPT)(text, regions, marked)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add n_words, n_removed and kept to every row.

    ``kept`` holds the words outside any window of ``length`` words that also
    starts in a row with a smaller id; all windows are judged on the input.
    Rows of the same id do not remove each other's words, rows without an id
    count as last, and a null text has no words.  Columns of the result's
    names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    with freed_shuffles(docs.sparkSession):
        windows = Windows(words, length, min(SEED, length))
        rows = docs.select(*(c.alias(n) for n, c in key_columns(doc_id, text).items()))
        found = rows.select("doc", "digest", F.inline(windows.text_regions(F.col("text"))))
        seeds = found.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
        found = found.join(seeds.select("anchor"), "anchor", "left_semi").checkpoint()

        regions = found.groupBy("anchor", "region").agg(F.min("doc").alias("first"))
        differing = regions.groupBy("anchor").agg(F.min("region").alias("a"), F.max("region").alias("b")).where("a < b").select("anchor", F.lit(True).alias("open"))
        judged = found.join(regions.join(differing, "anchor", "left"), ["anchor", "region"]).select("doc", "digest", "region", "first", "open")
        judged = judged.where("first < doc OR open").checkpoint()

        # A window's first document is the first of one of its regions, so only these are extended further.
        extend = judged.where("first = doc").groupBy("doc", "digest").agg(F.collect_set("region").alias("regions"))
        single = rows.join(extend, ["doc", "digest"]).select("doc", "digest", F.explode(F.array_distinct(windows.region_windows(F.col("text"), F.col("regions")))).alias("window")).checkpoint()
        earliest = single.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("window", "first")
        repeated = single.join(earliest, "window").where("first < doc")

        packed = carry(docs, **key_columns(doc_id, text))
        marked = with_marks(packed, judged.where("first < doc"), repeated)
        cleaned = marked.select("row", remove_covered(windows, F.col("text"), F.col("regions"), F.col("windows")).alias("out"))
        return restore(cleaned, n_words=F.col("out.n_words"), n_removed=F.col("out.n_removed"), kept=F.col("out.kept"))

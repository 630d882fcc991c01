"""Boilerplate lines: the same line on many sites, removed but for its first occurrence.

The spread of a line is the number of distinct sites that hold it.  It is
estimated with one HyperLogLog sketch per line, merged from partial sketches
by aggregation.  Lines whose estimate is near the threshold get an exact
distinct count.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import carry, let, restore
from wordloom.session import checkpoint_root

SITES = 10
#: Sketches of 2**12 registers err by 1.6 % (one standard deviation); estimates within this
#: share of the threshold are counted exactly.
REGISTERS, NEAR = 12, 0.1


def _lines(rows: DataFrame) -> DataFrame:
    """Lines with content, by hash: one row per line of each (doc, digest, site, text)."""
    lines = rows.select("doc", "digest", "site", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    line = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    return lines.select("doc", "digest", "site", "pos", line.alias("line")).where("line != ''").withColumn("line", F.xxhash64("line"))


def spread_lines(lines: DataFrame, sites: int) -> DataFrame:
    """(line, first) of lines on at least ``sites`` distinct sites; first is the least (doc, pos)."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("site", REGISTERS)).alias("estimate")
    spread = lines.groupBy("line").agg(sketch, F.min(F.struct("doc", "pos")).alias("first"))
    spread = spread.where(F.col("estimate") >= sites * (1 - NEAR)).checkpoint()
    near = spread.where(F.col("estimate") <= sites * (1 + NEAR)).select("line")
    exact = lines.select("line", "site").join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("exact"))
    return spread.join(exact, "line", "left").where(F.coalesce("exact", "estimate") >= sites).select("line", "first")


def without_boilerplate(docs: DataFrame, sites: int = SITES, text: str = "text", doc_id: str = "doc_id", site: str = "source") -> DataFrame:
    """Remove lines that stand on at least ``sites`` sites from every text, and add n_lines_removed.

    Lines are compared without white space around them; blank lines stay.
    The first occurrence of a line, by document id and position, stays too, so
    one of several copies of a document remains whole.  A null site is none,
    null ids come first, and a null text stays null.  Repeated rows are
    treated alike.  A column named n_lines_removed is replaced.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("digest"), F.col(site).cast("string").alias("site"), F.col(text).alias("text"))
    lines = _lines(rows)
    found = lines.join(spread_lines(lines, sites), "line").where(~F.struct("doc", "pos").eqNullSafe(F.col("first")))
    # The digest keeps texts apart that share an id; the id spreads the copies of a text.
    gone = found.groupBy(F.col("doc").alias("gone_doc"), F.col("digest").alias("gone_digest")).agg(F.collect_set("pos").alias("gone"))
    kept = carry(docs, doc=F.col(doc_id), digest=F.xxhash64(text), text=F.col(text))
    kept = kept.join(gone, F.col("doc").eqNullSafe(F.col("gone_doc")) & (F.col("digest") == F.col("gone_digest")), "left")
    # Bound once, so that the text is not split anew for every line.
    lines = let(F.split("text", "\n"), lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "gone"), lambda i: F.get(x, i)))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    out = restore(kept, **{text: cleaned, "n_lines_removed": F.coalesce(F.array_size("gone"), F.lit(0))})
    return out.select(*(f"`{c}`" for c in docs.columns if c.lower() != "n_lines_removed"), "n_lines_removed")

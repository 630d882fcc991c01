"""Groups of near-duplicate texts whose 64-bit fingerprints differ in few bits.

A fingerprint is cut into so few segments that, among fingerprints within
the allowed distance, one segment always differs by at most one bit.  Each
segment is indexed as it is and with every single bit wildcarded; equality
joins on these keys find all candidates, and the join keeps only pairs
within the distance.  Equal fingerprints are one node from the start, so
copies, however many, add no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.fingerprints import simhash
from wordloom.llm.rows import carry, restore
from wordloom.operators.graph import connected_components, undirected_edges
from wordloom.session import checkpoint_root

BITS = 64


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment: with s segments, 2 s - 1 differing bits leave one with at most one."""
    count = distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints within ``distance`` bits; a pair may come once per segment.

    ``fingerprints`` holds distinct, non-null values in the column ``fp``.
    """
    whole, wild = [], []
    for k, (first, width) in enumerate(segments(distance)):
        part = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        whole.append(F.struct(F.lit(k * BITS).alias("slot"), part.alias("value")))
        for bit in range(width):
            one = 1 << bit if bit < 63 else -(1 << 63)
            value = part.bitwiseAND(F.lit(~one))
            wild.append(F.struct(F.lit(k * BITS + bit).alias("slot"), value.alias("value"), (part != value).alias("on")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    same = fingerprints.select("fp", F.inline(F.array(*whole)))
    pairs = _joined(same, same, close & (F.col("a") < F.col("b")))
    variants = fingerprints.select("fp", F.inline(F.array(*wild)))
    return pairs.unionByName(_joined(variants.where("NOT on"), variants.where("on"), close))


def _joined(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    left = left.select("slot", "value", F.col("fp").alias("a"))
    right = right.select(F.col("slot").alias("slot2"), F.col("value").alias("value2"), F.col("fp").alias("b"))
    return left.join(right, (F.col("slot") == F.col("slot2")) & (F.col("value") == F.col("value2")) & condition).select("a", "b")


def with_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add fingerprint, group and component_id to every row.

    Rows are in one group if a chain of fingerprints, each within ``distance``
    bits of the next, connects them.  ``group`` is the group's least
    fingerprint and ``component_id`` its least document id (null only if no
    row of the group has one).  Null and word-less texts have fingerprint
    zero, linked like any other.  Repeated rows stay.  Columns of the
    result's names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    marked = carry(docs, fp=simhash(F.col(text), shingle))
    return _grouped(marked, F.col("row").getField(doc_id), distance)


def document_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Like ``with_groups``, without the other columns: (doc_id, fingerprint, group, component_id) per row.

    The fingerprints are checkpointed, so each text is read once.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.struct(F.col(doc_id)).alias("row"), simhash(F.col(text), shingle).alias("fp")).checkpoint()
    return _grouped(marked, F.col("row").getField(doc_id), distance)


def _grouped(marked: DataFrame, doc_id: Column, distance: int) -> DataFrame:
    least = marked.groupBy("fp").agg(F.min(doc_id).alias("doc")).checkpoint()
    links = near_pairs(least.select("fp"), distance)
    linked = connected_components(undirected_edges(links)).select(F.col("node").alias("fp"), F.col("component").alias("group"))
    nodes = least.join(linked, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    groups = nodes.groupBy("group").agg(F.min("doc").alias("component_id"))
    nodes = nodes.select("fp", "group").join(groups, "group")
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return restore(marked.join(nodes, "fp"), fingerprint=fingerprint, group=F.col("group"), component_id=F.col("component_id"))

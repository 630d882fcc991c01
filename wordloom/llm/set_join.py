"""Texts whose sets of word shingles are similar, found by signatures and joined to classes.

Similar sets share a signature (see ``set_signatures``).  Copies and near
copies share nearly all of theirs, so their pairs are not listed: within each
signature every set is first compared only with the most typical one.  Sets
linked this way form one class, and what remains are pairs between classes.
Parity bits drop most pairs that are not similar before their sets are read.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.repeats import mixed
from wordloom.llm.rows import freed_shuffles
from wordloom.llm.set_signatures import PARITY_LONGS, differing_bits, long_parities, parities, shingles, signatures
from wordloom.operators.graph import connected_components, undirected_edges
from wordloom.session import checkpoint_root

#: Sets sent to their partners at once, for each distinct set of the corpus: bounds what pairs take on disk.
SENT = 1.0
PARITIES = [f"p{i}" for i in range(PARITY_LONGS)]


def _name(elements: np.ndarray) -> int:
    """Hash that stands for a set of shingles."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([elements.sum(dtype=np.uint64) + np.uint64(len(elements))]))[0].view(np.int64))


def _sets(texts: pa.Array, length: int):
    for text in texts:
        yield shingles(text.as_buffer().to_pybytes() if text.is_valid else None, length)


def described(text: Column, length: int) -> Column:
    """Struct of size, name (``node``) and parity bits of the set of a binary text; ``more_bits`` only of a large set."""
    names = ["size", "node", *PARITIES]

    def describe(texts: pa.Array) -> pa.Array:
        rows = [(long_parities(s), len(s), _name(s), *parities(s).tolist()) for s in _sets(texts, length)]
        bits, *columns = zip(*rows) if rows else [()] * (len(names) + 1)
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(bits, pa.binary())], names=[*names, "more_bits"])

    return F.arrow_udf(describe, ", ".join(f"{c} long" for c in names) + ", more_bits binary")(text)


def _signed(text: Column, length: int, percent: int) -> Column:
    """Name and signatures of the set of a text."""

    def sign(texts: pa.Array) -> pa.Array:
        found = [(_name(s), signatures(s, percent).view(np.int64)) for s in _sets(texts, length)]
        lists = pa.array([f[1] for f in found], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), lists], names=["node", "signatures"])

    return F.arrow_udf(sign, "node long, signatures array<long>")(text)


def _elements(text: Column, length: int) -> Column:
    """Elements of the set of a text, packed as 64-bit integers."""
    return F.arrow_udf(lambda texts: pa.array([s.tobytes() for s in _sets(texts, length)], pa.binary()), "binary")(text)


def _common(a: Column, b: Column) -> Column:
    """Number of elements that two sets share."""

    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in pairs], pa.int64())

    return F.arrow_udf(count, "long")(a, b)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two described sets can be similar, by their sizes and parity bits."""
    differing = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITIES[1:]), F.bit_count(F.col(f"{a}.p0").bitwiseXOR(F.col(f"{b}.p0"))))
    least, most = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (100 * least >= percent * most) & ((100 + percent) * differing <= (100 - percent) * (least + most))


def _still_close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) without those of large sets that are not similar by their longer rows of parity bits."""

    def differing(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([differing_bits(x, y) if x and y else 0 for x, y in zip(left.to_pylist(), right.to_pylist())], pa.int64())

    large = nodes.where("more_bits IS NOT NULL").select("node", "size", "more_bits")
    both = pairs.join(large.toDF("a", "size_a", "bits_a"), "a", "left").join(large.toDF("b", "size_b", "bits_b"), "b", "left")
    both = both.withColumn("differing", F.arrow_udf(differing, "long")("bits_a", "bits_b"))
    close = (100 + percent) * F.col("differing") <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return both.where(F.coalesce(close, F.lit(True))).select("a", "b").checkpoint()


def _shared_signatures(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(signature, node) of signatures that several sets have."""
    rows = texts.select(_signed(F.col("text"), length, percent).alias("s")).select("s.node", F.explode("s.signatures").alias("signature"))
    same = Window.partitionBy("signature")
    rows = rows.select("*", F.min("node").over(same).alias("a"), F.max("node").over(same).alias("b")).where("a != b")
    # Few signatures are left here, so that copies are dropped from little.
    return rows.select("signature", "node").distinct()


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets that are similar, by their whole sets."""
    pairs = _still_close(pairs, nodes, percent)
    if pairs.isEmpty():
        return pairs
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node").select("node", F.col("row.doc_id").alias("doc"), F.col("row.digest").alias("digest"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("digest")))
    sets = found.dropDuplicates(["node"]).select("node", _elements(F.col("text"), length).alias("elements")).checkpoint()
    portions = max(1, math.ceil(pairs.count() / (SENT * max(1, nodes.count()))))

    def compared(portion: int) -> DataFrame:
        own = F.pmod(F.xxhash64("a"), F.lit(portions)) == portion
        some = pairs.where(own)
        partners = sets.toDF("b", "right").join(some.select("b"), "b", "left_semi")
        both = some.join(sets.toDF("a", "left").where(own), "a").join(partners, "b")
        sizes = (F.octet_length("left") + F.octet_length("right")) / 8
        shared = both.select("a", "b", sizes.alias("sizes"), _common(F.col("left"), F.col("right")).alias("common"))
        return shared.where((100 + percent) * F.col("common") >= percent * F.col("sizes")).select("a", "b").checkpoint()

    # A set goes to each of its partners, so many pairs are compared in portions, whose shuffles are freed in between.
    return reduce(DataFrame.unionByName, map(compared, range(portions)))


def _pairs_with_typical(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each set beside that set of every shared signature which shares most signatures with others."""
    typical = members.groupBy("node").agg(F.count("*").alias("shared"))
    first = F.max(F.struct("shared", "node")).over(Window.partitionBy("signature"))["node"]
    pairs = members.join(typical, "node").select(F.col("node").alias("a"), first.alias("b")).where("a != b").distinct()
    sides = [nodes.select(F.struct("node", "size", *PARITIES).alias(side)) for side in ("left", "right")]
    pairs = pairs.join(sides[0], F.col("a") == F.col("left.node")).join(sides[1], F.col("b") == F.col("right.node"))
    return pairs.where(_may_link("left", "right", percent)).select("a", "b")


def _pairs_between_classes(members: DataFrame, nodes: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Sets of different classes that share a signature and may be similar."""
    same = Window.partitionBy("signature")
    rows = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    rows = rows.select("*", F.min("class").over(same).alias("least"), F.max("class").over(same).alias("most"), F.count("*").over(same).alias("n"))
    # The only pair of two members has been compared.
    rows = rows.where("least != most AND n > 2").select("signature", "class", "node").join(nodes.select("node", "size", *PARITIES), "node")
    left, right = rows.alias("left"), rows.alias("right")
    may = (F.col("left.signature") == F.col("right.signature")) & (F.col("left.class") < F.col("right.class")) & _may_link("left", "right", percent)
    return left.join(right, may).select(F.col("left.node").alias("a"), F.col("right.node").alias("b")).distinct()


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(undirected_edges(links)).select("node", F.col("component").alias("class"))


def similarity_classes(docs: DataFrame, length: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, class, component_id) of every row.

    A text's set holds its distinct runs of ``length`` words, A-Z lower-cased;
    a text of fewer words is one run.  Texts link if their sets share at least
    ``percent`` percent of their union.  A class is what chains of links
    connect; ``component_id`` is its least document id, null only if no row of
    it has one, and ``class`` names its set of least hash.  Null texts and
    texts without words link with nothing: their class is null and their
    component is their own id.  Repeated rows stay and link like other copies.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    with freed_shuffles(spark):
        rows = texts.select("doc_id", F.xxhash64("text").alias("digest"), described(F.col("text"), length).alias("d")).select("doc_id", "digest", "d.*").checkpoint()
        first = [F.first(c).alias(c) for c in ["size", *PARITIES, "more_bits"]]
        nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc"), F.min(F.struct("doc_id", "digest")).alias("row"), *first).checkpoint()
        members = _shared_signatures(texts, length, percent).checkpoint()
        links = _links(_pairs_with_typical(members, nodes, percent).checkpoint(), nodes, texts, length, percent)
        classes = _classes(links)
        more = _links(_pairs_between_classes(members, nodes, classes, percent).checkpoint(), nodes, texts, length, percent)
        if not more.isEmpty():
            classes = _classes(links.unionByName(more))
        placed = nodes.select("node", "doc").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        placed = placed.join(placed.groupBy("class").agg(F.min("doc").alias("component_id")), "class").select("node", "class", "component_id").checkpoint()
    out = rows.select("doc_id", "size", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(placed, "node", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("size").alias("n_shingles"), "class", component.alias("component_id"))

"""Hard negatives: for an anchor and a similar item of its label, similar items of other labels.

Scores are exact inner products of quantised vectors.  All items stand in
blocks, and so do the anchors; every block of anchors meets every block of
items.  Within such a pair the components of several items are packed into
separate fields of one wide integer (Kronecker substitution), so that one
multiplication per component of the anchor serves all of them.  A bias keeps
fields from borrowing of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordered import top_k_per_group
from wordloom.session import checkpoint_root

#: Rows of a block, about, and anchors scored at once.
BLOCK_ROWS, ANCHORS_AT_ONCE = 1 << 15, 64
#: A double holds integers of this many bits exactly, so that packed products can use fast floating-point routines.
DOUBLE_BITS, LONG_BITS = 53, 62
PACKED = "part int, ids binary, labels binary, width int, vectors binary, wanted binary"
FOUND = pa.list_(pa.struct([("anchor", pa.int64()), ("slot", pa.int32()), ("item", pa.int64()), ("score", pa.int64())]))
FOUND_TYPE = "array<struct<anchor:bigint,slot:int,item:bigint,score:bigint>>"
#: Stands for no score.
NONE = -(1 << 63)


def packed_products(anchors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, several items to a multiplication."""
    if not anchors.size or not items.size:
        return np.zeros((len(anchors), len(items)), np.int64)
    bias_a, bias_i = (-min(int(m.min()), 0) for m in (anchors, items))
    largest = anchors.shape[1] * (int(anchors.max()) + bias_a) * (int(items.max()) + bias_i)
    width = max(largest.bit_length(), 1)
    if width > LONG_BITS:
        raise OverflowError("scores of these vectors do not fit into 62 bits")
    kind, fields = (np.float64, DOUBLE_BITS // width) if width <= DOUBLE_BITS else (np.int64, 1)
    count = -(-len(items) // fields)
    biased = np.zeros((count * fields, items.shape[1]), np.int64)
    biased[: len(items)] = items + bias_i
    places = np.int64(1) << (width * np.arange(fields))
    packed = (biased.reshape(count, fields, -1) * places[:, None]).sum(axis=1).astype(kind)
    products = ((anchors + bias_a).astype(kind) @ packed.T).astype(np.int64)
    unpacked = (products[:, :, None] >> (width * np.arange(fields))) & ((1 << width) - 1)
    scores = unpacked.reshape(len(anchors), -1)[:, : len(items)]
    return scores - bias_i * anchors.sum(axis=1)[:, None] - bias_a * items.sum(axis=1) - anchors.shape[1] * bias_a * bias_i


def first_by_score(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest allowed scores, in order; the first place on a tie."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _pack(table: pa.Table) -> pa.Table:
    """Rows (part, id, label, vector, wanted) as one row of arrays, ids ascending and vectors in the least type that holds them."""
    table = table.sort_by("id")
    lists, wanted = table["vector"].combine_chunks(), table["wanted"].to_pylist()
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), int(sizes.max())), np.int32)  # shorter vectors end in zeros
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    width = 2 if np.abs(vectors.astype(np.int64)).max(initial=0) < 1 << 15 else 4
    most = max(map(len, wanted))
    arrays = {
        "ids": table["id"].to_numpy(),
        "labels": table["label"].to_numpy(),
        "vectors": vectors.astype(f"<i{width}"),
        "wanted": np.array([w + [NONE] * (most - len(w)) for w in wanted], "<i8"),
    }
    packed = {n: pa.array([v.tobytes()], pa.binary()) for n, v in arrays.items()}
    packed |= {"part": table["part"].slice(0, 1), "width": pa.array([width], pa.int32())}
    return pa.table({n: packed[n] for n in ("part", "ids", "labels", "width", "vectors", "wanted")})


class Block:
    """A packed row read back."""

    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], f"<i{row['width']}").astype(np.int64).reshape(len(self.ids), -1)
        self.wanted = np.frombuffer(row["wanted"], "<i8").reshape(len(self.ids), -1)

    def padded(self, size: int) -> np.ndarray:
        return np.pad(self.vectors, ((0, 0), (0, size - self.vectors.shape[1])))


def _packed(rows: DataFrame, parts: int) -> DataFrame:
    """One packed row for each of about ``parts`` parts of the rows (id, label, vector, wanted); equal ids are one item."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition(parts, "part")
    # Dealt by part, so that neither this aggregation nor the packing shuffles again.
    items = dealt.groupBy("part", "id").agg(F.min(F.struct("label", "vector", "wanted")).alias("v"))
    return items.select("part", "id", "v.*").groupBy("part").applyInArrow(_pack, PACKED)


def _best(anchors: DataFrame, items: DataFrame, parts: int, count: int, choose) -> DataFrame:
    """Best items of each slot of each anchor: rows (anchor, slot, item, score, rank).

    ``choose(a, i, b, scores)`` yields the slots of anchor i of block a, each
    with the places of its best items in block b.
    """

    def scan(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b, found = Block(a.as_py()), Block(b.as_py()), []
            size = max(a.vectors.shape[1], b.vectors.shape[1])
            vectors, others = a.padded(size), b.padded(size)
            for start in range(0, len(vectors), ANCHORS_AT_ONCE):
                for i, scores in enumerate(packed_products(vectors[start : start + ANCHORS_AT_ONCE], others), start):
                    for slot, places in choose(a, i, b, scores):
                        found += [{"anchor": a.ids[i], "slot": slot, "item": b.ids[p], "score": scores[p]} for p in places]
            out.append(found)
        return pa.array(out, FOUND)

    everywhere = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.struct(*anchors.columns[1:]).alias("a"))
    pairs = everywhere.repartition(parts, "part").join(items.select("part", F.struct(*items.columns[1:]).alias("b")).repartition(parts, "part"), "part")
    found = pairs.select(F.arrow_udf(scan, FOUND_TYPE)("a", "b").alias("found")).select(F.inline("found"))
    return top_k_per_group(found, ["anchor", "slot"], [F.desc("score"), F.asc("item")], count)


def hard_negatives(
    items: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    highest: int = 100,
    scale: int = 256,
    item_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the ids that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down.  An anchor's
    positives are the best ``positives`` other items of its label.  For each,
    those items of other labels compete whose score is between ``lowest`` and
    ``highest`` percent of the positive's; the best ``negatives`` are returned.
    Higher scores come first, then smaller ids.  Anchors without positives and
    positives without negatives have no row.

    Rows with a null id, label, vector or component, or with a component that
    is not finite, take no part.  Rows that repeat an id are one item, with
    the least label and vector.  Shorter vectors are filled up with zeros, and
    other columns are ignored.  Scaled components of over 31 bits and scores of
    over 62 bits raise an error.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    columns = {"id": F.col(item_id).cast("long"), "label": F.col(label).cast("long"), "vector": steps, "chosen": anchors}
    rows = items.where(whole).select(*(c.alias(n) for n, c in columns.items())).where("id IS NOT NULL AND label IS NOT NULL")
    rows = rows.withColumn("wanted", F.array().cast("array<bigint>"))
    at_once = spark.sparkContext.defaultParallelism
    parts = max(-(-items.count() // BLOCK_ROWS), at_once)
    blocks = _packed(rows.drop("chosen"), parts).checkpoint()
    chosen = rows.where("chosen").drop("chosen")
    anchor_parts = -(-chosen.count() // BLOCK_ROWS) or 1

    def same_label(a: Block, i: int, b: Block, scores: np.ndarray):
        yield 0, first_by_score(scores, (b.labels == a.labels[i]) & (b.ids != a.ids[i]), positives)

    def other_labels(a: Block, i: int, b: Block, scores: np.ndarray):
        other = b.labels != a.labels[i]
        for slot, score in enumerate(a.wanted[i].tolist()):
            if score != NONE:
                yield slot, first_by_score(scores, other & (100 * scores >= lowest * score) & (100 * scores <= highest * score), negatives)

    near = _best(_packed(chosen, anchor_parts), blocks, parts, positives, same_label).checkpoint()
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    wanted = near.groupBy(F.col("anchor").alias("id")).agg(scores.alias("wanted"))
    far = _best(_packed(chosen.drop("wanted").join(wanted, "id"), anchor_parts), blocks, parts, negatives, other_labels)
    near = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("item").alias("positive_id"), F.col("score").alias("positive_score"))
    out = far.join(near, ["anchor", "slot"])
    return out.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("item").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

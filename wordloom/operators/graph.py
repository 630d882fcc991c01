"""Graph algorithms on DataFrames: weighted PageRank and connected components.

Both iterate joins and aggregations until they converge.  Each iteration's
result is checkpointed to the session's checkpoint folder, so lineage and
plans stay short and a lost executor recomputes one iteration at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root


def undirected_edges(pairs: DataFrame, a: str = "a", b: str = "b", weight: str | None = None) -> DataFrame:
    """Undirected weighted edges (src, dst, weight), both directions, self-loops dropped."""
    w = F.col(weight) if weight else F.lit(1).cast("long")
    p = pairs.where(F.col(a) != F.col(b)).select(F.col(a).alias("x"), F.col(b).alias("y"), w.alias("w"))
    both = p.select(F.col("x").alias("src"), F.col("y").alias("dst"), "w").unionByName(
        p.select(F.col("y").alias("src"), F.col("x").alias("dst"), "w")
    )
    return both.groupBy("src", "dst").agg(F.sum("w").alias("weight"))


def _step(df: DataFrame, change: Column, name: str) -> tuple[DataFrame, float]:
    """Checkpoint one iteration's result and return it with its change, in a single job."""
    obs = Observation(name)
    kept = df.observe(obs, F.coalesce(F.sum(change), F.lit(0)).cast("double").alias("change")).checkpoint()
    return kept, obs.get["change"]


@contextmanager
def _kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Within the block, checkpointed tables keep their partitioning and order, which adaptive plans forget."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_by(df: DataFrame, column: str) -> DataFrame:
    """Checkpoint rows partitioned and sorted by a column, so that later joins on it leave them where they are."""
    with _kept_partitioning(df.sparkSession):
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(parts, column).sortWithinPartitions(column).checkpoint()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 500) -> DataFrame:
    """Weighted PageRank over directed (src, dst, weight) edges; every node needs an in-edge and an out-edge.

    Each node passes its score to its out-neighbours in proportion to edge
    weight, plus a uniform (1 - damping) / N to every node, until the L1
    change of the scores falls below ``tol``.  One checkpointed Spark job per
    iteration computes the new scores and their change together.  Returns (node, score).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
    with _kept_partitioning(spark):
        # Edges stay partitioned and sorted by source and scores by node, so each
        # iteration shuffles only the (pre-aggregated) contributions.
        trans = checkpoint_by(trans, "src")
        ranks = trans.select(F.col("src").alias("node")).distinct().checkpoint()
        n = ranks.count()
        base = (1.0 - damping) / n
        ranks = ranks.select("node", F.lit(1.0 / n).alias("score"))
        for step in range(1, max_iter + 1):
            contrib = trans.join(ranks, trans["src"] == ranks["node"]).select(
                F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("c")
            )
            summed = contrib.groupBy("node").agg(F.sum("c").alias("c"))
            new = summed.join(ranks.withColumnRenamed("score", "old"), "node").select(
                "node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("score"), "old"
            )
            new, delta = _step(new, F.abs(F.col("score") - F.col("old")), f"pagerank-{step}")
            ranks = new.select("node", "score")
            if delta < tol:
                return ranks
    raise RuntimeError(f"PageRank still changes by {delta} after {max_iter} iterations")


def connected_components(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Label every node of an undirected (src, dst) edge list by the least node of its component.

    Labels spread to neighbours by taking minima; after each round a node
    also takes its label's label, which shortens long chains.  Stops when
    no label changes.  Returns (node, component).
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("src", "dst").checkpoint()
    labels = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
    labels = labels.select("node", F.least("m", "node").alias("component")).checkpoint()
    for step in range(1, max_iter + 1):
        nbr = e.join(labels, e["src"] == labels["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.min("component").alias("nbr")
        )
        spread = labels.join(nbr, "node", "left").select(
            "node", F.least("component", F.coalesce("nbr", "component")).alias("component"), F.col("component").alias("old")
        )
        hop = spread.alias("s").join(
            spread.select(F.col("node").alias("t_node"), F.col("component").alias("t_comp")),
            F.col("s.component") == F.col("t_node"),
            "left",
        ).select(
            "node", F.least(F.col("component"), F.coalesce("t_comp", F.col("component"))).alias("component"), "old"
        )
        hop, changed = _step(hop, (F.col("component") != F.col("old")).cast("long"), f"components-{step}")
        labels = hop.select("node", "component")
        if changed == 0:
            return labels
    raise RuntimeError(f"{int(changed)} component labels still change after {max_iter} iterations")

"""Graphs of words that appear next to each other: keyword rank and word groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import word_tokens
from wordloom.operators.counts import count_by
from wordloom.operators.graph import connected_components, pagerank, undirected_edges
from wordloom.plans import duck
from wordloom.plans.words import lines

DAMPING = 0.85
TOLERANCE = 1e-9
MIN_LINK = 5


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (a, b) consecutive non-empty tokens within records, a != b."""
    t = F.filter(word_tokens("value"), lambda x: x != "")
    recs = lines(spark, folder, "value").select(t.alias("t")).where(F.size("t") > 1)
    n = F.size("t")
    pairs = recs.select(
        F.explode(F.arrays_zip(F.slice("t", 1, n - 1).alias("a"), F.slice("t", 2, n - 1).alias("b"))).alias("p")
    ).select("p.a", "p.b").where(F.col("a") != F.col("b"))
    return count_by(pairs, "a", "b", name="n")


def keyword_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of words over the weighted graph of adjacent words."""
    edges = undirected_edges(adjacent_pairs(spark, folder), weight="n")
    ranks = pagerank(edges, DAMPING, TOLERANCE)
    return ranks.select(F.col("node").alias("word"), "score")


def word_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of words linked by at least five adjacencies (either order)."""
    edges = undirected_edges(adjacent_pairs(spark, folder), weight="n").where(F.col("weight") >= MIN_LINK)
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("word"), "component")


KEYWORD_RANK_EDGES_SQL = f"""
WITH recs AS (SELECT list_filter({duck.tokens(duck.lower(duck.decode('value')))}, lambda x: x <> '') AS ws FROM {duck.distinct_lines()}),
pairs AS (SELECT unnest(list_transform(range(1, len(ws)), lambda i: struct_pack(a := ws[i], b := ws[i + 1]))) AS p FROM recs WHERE len(ws) > 1)
SELECT least(p.a, p.b) AS x, greatest(p.a, p.b) AS y, count(*) AS n FROM pairs WHERE p.a <> p.b GROUP BY 1, 2
"""

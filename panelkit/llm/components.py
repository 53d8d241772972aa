"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges(a, b)`` to the smallest node reachable from it.

    Returns ``node, component`` for nodes that have an edge; self-links and
    repeated edges are harmless. Every step hangs a node's neighbours on the
    smallest of them, so the number of edges never grows, long chains halve at
    each round, and a node with very many neighbours is a grouped minimum and a
    join, never a collected list.
    """
    stars = cut(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = cut(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Every node's larger neighbours hang on the smallest node next to it."""
    both = stars.union(stars.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours hang on the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("least"))
    moved = stars.join(least, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("a", F.col("least").alias("b")))
        .filter("a != b")
        .distinct()
    )

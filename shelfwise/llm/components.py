"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.catalog import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node id reachable from every node that has an edge.

    edges has two long columns, (a, b); direction, repeats and self-loops do
    not matter. Returns (node, component).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger and then to its smaller neighbours. Each
    step is a minimum per node (combined before the shuffle) and a join, so a
    node with very many edges is never gathered in one task. The number of
    rounds grows with the logarithm of the longest path.
    """
    links = _downward(edges)
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    below = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return below.union(roots).distinct()


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger id to the smaller."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _downward(both.filter("b > a").join(smallest, "a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(smallest.select("a", F.col("m").alias("b"))))

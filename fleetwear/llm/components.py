"""Connected components of a graph by alternating large-star and small-star steps.

The joins are left to adaptive execution: it broadcasts the smallest neighbours while they are few,
and later splits the rows of nodes with very many neighbours over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.session import stage_table


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """``a`` and ``low``: the smallest node among ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = both.filter("b > a").join(_smallest_neighbours(both), "a")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lows = _smallest_neighbours(down)
    moved = down.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lows.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the smallest node.

    The edges are written after every round, so lineage stays short. Rounds end when each
    node is tied to the smallest of its component and nothing moves any more.
    """
    edges = stage_table(edges.filter("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("b") % (1 << 31)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
        edges = stage_table(_small_star(_large_star(edges)), "edges")
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return tied.union(tied.select(F.col("root").alias("node"), "root").distinct())

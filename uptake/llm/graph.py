"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, component), one row per node that has an edge to another
    node.  Alternating star contractions: every node hangs its larger
    neighbours under its smallest one, then itself and its smaller neighbours,
    until each component is a star around its smallest node.  The number of
    rounds grows with the logarithm of the longest chain; each round is
    written to the shared folder, and only a count and a checksum reach the
    driver.  An empty table of edges gives an empty result.
    """
    edges = stored(edges.select("a", "b").where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "graph-edges")
    state = _state(edges)
    while state[0]:
        edges = stored(_hang_smaller(_hang_larger(edges)), "graph-stars")
        before, state = state, _state(edges)
        if before == state:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    hung = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.union(least.select("a", "low")).distinct()

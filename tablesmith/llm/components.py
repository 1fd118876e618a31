"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.sources.tables import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (two bigint columns); a component is its smallest node.

    Each pass replaces the edges by edges nearer to a star around the smallest node, so the
    number of passes grows with the logarithm of the longest path. Nodes stay in tables
    throughout. Edges from a node to itself and repeated edges are harmless.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    given = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    loops, edges = given.where("a = b").select(F.col("a").alias("node")), given.where("a != b")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, edges = now, _small_star(_large_star(edges)).checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node")).union(loops).distinct().join(members, "node", "left_anti")
    return members.union(roots.select("node", F.col("node").alias("component")))

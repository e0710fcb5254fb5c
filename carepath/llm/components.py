"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import Scratch


def _roots(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace every parent by the end of its chain, halving the chains each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = scratch.store(
            parents.join(above, "parent", "left")
            .select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved"))
        )
        moved = parents.filter("moved").limit(1).count()
        parents = parents.drop("moved")
        if not moved:
            return parents


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a long, b long).

    Returns (node, component) for every node that has an edge to another node and is not itself
    the smallest of its component; nodes that are absent are their own component. Each pass
    hangs every node under its smallest neighbour and contracts the graph to the nodes left on
    top, so the edge table shrinks by at least half a pass and stars end after one. Minima are
    combined before the shuffle, so a node with very many edges costs one row a task.
    """
    edges = scratch.store(edges.select("a", "b").filter("a <> b").distinct())
    found = None
    while edges.limit(1).count():
        ends = edges.union(edges.select("b", "a"))
        parents = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).filter("parent < node")
        parents = _roots(scratch.store(parents), scratch)
        if found is None:
            found = parents
        else:
            on_top = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            moved = found.join(on_top, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))
            found = scratch.store(moved.union(parents))
        for end in ("a", "b"):
            top = parents.select(F.col("node").alias(end), "parent")
            edges = edges.join(top, end, "left").withColumn(end, F.coalesce("parent", end)).drop("parent")
        edges = scratch.store(edges.select("a", "b").filter("a <> b").distinct())
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("parent").alias("component"))

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph: ``node`` and ``component``, the smallest node it can reach.

    ``edges`` has non-null columns ``a`` and ``b``. Every node joins the neighbour, or itself, that comes
    first in a pseudorandom order; the nodes joined to are the graph of the next round, which has a
    fraction of the nodes, so that a chain of any length takes few rounds. Each round is a written table.
    The result has a row for each node with an edge to another; loops are ignored.
    """
    rank = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("node"))
    left = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    joined = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        parent = both.groupBy("a").agg(F.min(rank("b")).alias("near")).select(
            F.col("a").alias("node"), F.least(rank("a"), F.col("near"))["node"].alias("parent"))
        joined.append(materialize(parent, "parents"))
        parent = joined[-1]
        left = (left.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("_a")), "a")
                .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("_b")), "b")
                .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).where("a <> b").distinct())
        left = materialize(left, "edges")
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:  # from the last round back to the first, follow parents to their roots
        step = joined.pop()
        up = roots.select(F.col("node").alias("parent"), F.col("parent").alias("_root"))
        roots = step.join(up, "parent", "left").select("node", F.coalesce("_root", "parent").alias("parent"))
    roots = materialize(roots, "roots")
    return roots.join(roots.groupBy("parent").agg(F.min("node").alias("component")), "parent").select("node", "component")

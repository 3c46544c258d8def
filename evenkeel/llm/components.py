"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Every node is replaced by its smallest neighbour, or stays if it is smaller itself; the edges
    between the remaining nodes form a smaller graph with the same components, and the smallest
    node of each survives. This repeats until no edge is left, then the replacements are followed
    back. Nodes with many edges only meet in sums and joins that Spark can split.
    """
    steps = []
    edges = materialize(edges.where("a <> b").distinct())
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = materialize(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("to"))
        )
        steps.append(chosen)
        first = chosen.select(F.col("node").alias("a"), F.col("to").alias("from_a"))
        second = chosen.select(F.col("node").alias("b"), F.col("to").alias("from_b"))
        moved = edges.join(first, "a").join(second, "b")
        edges = materialize(
            moved.select(
                F.greatest("from_a", "from_b").alias("a"), F.least("from_a", "from_b").alias("b")
            ).where("a <> b").distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("to"), F.col("to").alias("last"))
        labels = steps.pop().join(later, "to", "left").select(
            "node", F.coalesce("last", "to").alias("to")
        )
    return materialize(labels.select("node", F.col("to").alias("component")))

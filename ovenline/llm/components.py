"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root stands for the component.

    In each round every node joins its smallest neighbour and the edges are
    rewritten between the merged nodes, so at least half of the nodes that still
    have edges vanish. The steps are then followed back from the last
    round to the first. Minima are combined before the shuffle, so hubs are
    harmless, and nothing but the emptiness of the edge list reaches the driver.
    """
    steps = []
    edges = stored(edges.where("a <> b").distinct())
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
        steps.append(step)
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", f"to_{end}")
        edges = stored(edges.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return earlier.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(follow, reversed(steps))

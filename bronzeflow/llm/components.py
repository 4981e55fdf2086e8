"""Connected components of a large graph, by alternating star contractions.

Each round links every node to the least node it has seen among its neighbours. Rounds
needed grow with the logarithm of the graph's size, and no step gathers a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """From ``edges`` (a, b) to one row (node, root) per node, root being the least node reachable."""
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        higher = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        higher = higher.distinct()
        least = higher.groupBy("a").agg(F.min("b").alias("least"))
        lower = higher.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(lower.unionAll(least.toDF("a", "b")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a lower node that has none itself."""
    end = lambda node, down: F.struct(F.col(node).alias("node"), F.lit(down).alias("down"))
    ends = edges.select(F.explode(F.array(end("a", 1), end("b", 0))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.min("end.down").alias("least"))
    return nodes.where("down > 1 or down > least").agg(F.count(F.lit(1))).first()[0] == 0

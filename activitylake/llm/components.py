"""Connected components of a large graph, by repeatedly re-hanging edges on smaller neighbours.

Two steps alternate until nothing changes: every node hands its larger
neighbours to its smallest one, then hands its smaller neighbours to the
smallest of them. Edges turn into stars around each component's smallest node
after a number of rounds that grows with the logarithm of the graph. Each step
is an aggregate and a join, so a node with very many edges is never gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.sources import files


def _rehang(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (a, b) with a > b; returns edges of the same kind, each once."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node: the smallest node that it is connected to, itself included.

    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored. Nodes without a link to another are not returned.
    """
    spark = links.sparkSession
    linked = links.where(F.col(a) != F.col(b))
    edges = linked.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = files.materialize(spark, edges.distinct(), "component_edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = files.materialize(spark, _rehang(_rehang(edges, True), False), "component_edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

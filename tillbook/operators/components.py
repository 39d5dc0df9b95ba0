"""Connected components of a graph held as a table, however large a component is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sinks.intermediate import written


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours, and in turn the node itself, to the least node around it."""
    least = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b")).withColumn("_m", F.least("_a", "_b"))
    around = edges.join(least, F.col("a") == F.col("_a"))
    if larger_only:
        return around.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return around.where("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b")).union(
        least.select(F.col("_a").alias("a"), F.col("_m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; a component is named by its least node.

    Links are redrawn in rounds, first from each node's larger neighbours and then from its smaller ones to the least
    node around, until every component is a star. The number of rounds grows with the logarithm of the graph's size.
    Each round is written, so no lineage builds up. Null ends and links of a node to itself say nothing.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_to_least(_to_least(both, True).distinct(), False).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import stored



def _hang_on_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node.

    ``edges`` holds each edge in both directions.  With ``larger``, the
    neighbours above the node move, else those below it and the node itself.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = edges.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        below = joined.where("b < a")
        moved = below.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            below.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (id, component).

    ``links`` has (a, b) in any direction.  Nodes move to ever smaller
    neighbours in two alternating steps, until all of a component hang on its smallest node;
    that takes few rounds even for long chains.  Groups with very many links are
    summed in the tasks that hold them and never gathered in one place.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        edges = stored(_hang_on_smallest(_both_ways(_hang_on_smallest(_both_ways(edges), True)), False), "links")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import stored


class Forest:
    """Groups of the numbers below ``size`` that grow together as links are added."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, i: int, j: int) -> bool:
        """Join the groups of ``i`` and ``j``; false if they were one already."""
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i
        return i != j


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``component`` reachable from each ``node``, for links with columns ``a`` and ``b``.

    Only nodes with a link to another node are returned; null ends are ignored.
    Each round points the larger neighbours of every node, then the node
    itself, at the smallest neighbour, which turns every component into a star
    after a few rounds, about the logarithm of its longest path.  The links are written to shared
    storage after each round, never collected.
    """
    graph = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = graph.union(graph.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        pointed = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = pointed.groupBy("a").agg(F.min("b").alias("low"))
        rest = pointed.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        graph = stored(lowest.toDF("a", "b").union(rest).distinct(), "links")
        before, state = state, graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return graph.union(graph.select("b", "b").distinct()).toDF("node", "component")

"""Connected components of a graph given as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import Workspace


def connected_components(space: Workspace, links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for all nodes of ``links`` (columns a and b, of one sortable type).

    Repeats two steps until every component is a star around its smallest node: every node's larger neighbours, then
    its smaller ones, are linked to its smallest neighbour instead. The number of rounds grows with the logarithm of the
    longest path. Each node's smallest neighbour is a written table, so that Spark can split the links of a node that has
    very many when it joins the two. That table also tells whether a node is linked to several smaller ones, or to both
    smaller and larger ones; if none is, all are stars. Links of a node to itself and null ends are ignored.
    """
    real = links.where("a is not null and b is not null and a <> b")
    edges = space.table(real.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other"), F.lit(1).alias("smaller")).union(
            edges.select("low", "high", F.lit(0)))
        smaller = F.sum("smaller")
        least = space.table(both.groupBy("node").agg(
            F.least("node", F.min("other")).alias("least"),
            ((smaller > 1) | ((smaller > 0) & (smaller < F.count("*")))).alias("unsettled")))
        if least.where("unsettled").isEmpty():
            space.drop(least)
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        large = space.table(edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low")))
        first = space.table(large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")))
        small = large.join(first, large["high"] == first["node"])
        after = space.table(small.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                            .union(first).distinct())
        for table in (edges, least, large, first):
            space.drop(table)
        edges = after

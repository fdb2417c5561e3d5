"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), with the smallest node as the component's name.

    Each round hooks every node's neighbours to its smallest neighbour and keeps
    the new, shorter links, until all links lead to a component's smallest node.
    Counts of links stay bounded by the input, and a node with very many
    neighbours is reduced map-side first.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Every neighbour that is larger than the node hooks to the node's smallest neighbour (or itself).
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every neighbour that is smaller than the node, and the node, hook to the smallest.
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        small = materialize(small)
        if small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty():
            break
        links = small
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

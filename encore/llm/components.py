"""Connected components of a graph of links, wholly in distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.store import save


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: node and component, its smallest node.

    ``links`` holds pairs a, b in any order; repeats do no harm, and nodes
    without links are absent from the result. Alternating star steps connect
    every node to the smallest neighbour known so far, until each component
    is a star. Neighbours are summed up before they are joined back, so a
    node with very many links is shared among tasks.
    """
    edges = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links"
    )
    while True:
        # Connect the larger neighbours of every node to the smallest of them all.
        both = edges.select(F.col("node").alias("at"), F.col("to").alias("other")).union(edges.select("to", "node"))
        least = save(both.groupBy("at").agg(F.least("at", F.min("other")).alias("least")), "link_least")
        large = save(both.where("other > at").join(least, "at").select(F.col("other").alias("node"), F.col("least").alias("to")).distinct(), "links")
        # Connect the smaller neighbours of every node, and itself, to the smallest.
        least = save(large.groupBy("node").agg(F.min("to").alias("least"), F.count("*").alias("n")), "link_least")
        moved = large.join(least.where("n > 1"), "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = save(moved.union(least.select("node", "least")).distinct(), "links")
        parents = edges.select(F.col("to").alias("node")).distinct()
        if edges.join(parents, "node", "left_semi").isEmpty():
            return edges.groupBy("node").agg(F.min("to").alias("component"))

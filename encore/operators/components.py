"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_table


def connected_components(links: DataFrame, node: Column | str, other: Column | str) -> DataFrame:
    """One row (``node``, ``component``) for each node that has a link; nodes share a component if links join them.

    Each round moves every node to whichever of itself and its neighbours comes first in an order drawn afresh, and
    drops links that then lie inside one node.  At least a fixed share of the linked nodes is expected to vanish each
    time, however long the chains are, so the rounds grow with the logarithm of the graph.  A node with very many
    links costs no more than the links themselves: minima are combined before they are shuffled.
    """
    links = scratch_table(links.select(F.col(node).alias("a"), F.col(other).alias("b")).where("a <> b").distinct())
    labels = None
    step = 0
    while not links.isEmpty():
        step += 1
        near = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        moves = scratch_table(near.groupBy(F.col("a").alias("node"))
                              .agg(F.min_by("b", F.struct(F.xxhash64("b", F.lit(step)), "b")).alias("to")))
        labels = scratch_table(moves.withColumnRenamed("to", "component") if labels is None else
                               labels.join(moves.withColumnRenamed("node", "component"), "component", "left")
                               .select(labels["node"], F.coalesce("to", "component").alias("component")))
        links = scratch_table(links.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
                              .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels if labels is not None else links.toDF("node", "component")

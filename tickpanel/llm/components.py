"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpanel.sources.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach, as ``(node, component)``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats, loops and nulls don't
    matter. Nodes without a link to another node are not in the result. Alternates the
    large-star step (a node's larger neighbours move to its smallest neighbour) with
    the small-star step (its smaller neighbours do), until every node stands next to the
    smallest of its component. That needs a number of rounds that grows with the logarithm
    of the longest chain, and none for links that are given that way. Every round is
    checkpointed.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _settled(edges):
        # Both directions in one reading: a union would double the tasks of every round.
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        # The smallest neighbour keeps its link to the node, every other neighbour takes the node's place.
        moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        edges = cut_lineage(larger.join(least, "a").select(moved.alias("a"), F.col("m").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link."""
    end = lambda column, up: F.struct(F.col(column).alias("node"), F.lit(up).alias("up"))
    ends = edges.select(F.inline(F.array(end("a", 1), end("b", 0))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()

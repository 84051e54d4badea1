"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one comparable type, in any direction, repeats
    allowed.  Returns ``node`` and ``component``; a node without links has no
    row.  Nodes are tied to the smallest neighbour in two alternating steps
    (large star, small star) until every component is a star around its
    smallest node, which takes a number of rounds logarithmic in the longest
    chain.  A node's links are never gathered: joins spread a hub over tasks.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    before = None
    while (mark := _fingerprint(edges)) != before:
        before = mark
        edges = _small_star(_large_star(edges))
    children = edges.select("node", F.col("to").alias("component"))
    return children.unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _fingerprint(edges: DataFrame):
    return edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = stored(both.groupBy("node").agg(F.min("to").alias("least"))
                   .select("node", F.least("node", "least").alias("least")), "least")
    tied = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return stored(tied.distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("node").agg(F.min("to").alias("least")), "least")
    tied = edges.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return stored(tied.unionByName(least.withColumnRenamed("least", "to")).distinct(), "links")

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(smallest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _towards_parent(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    linked = edges.join(smallest, "src")
    return (linked.where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(smallest.select("src", F.col("low").alias("dst"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node that can be reached, the node itself
    included. Edges have no direction; loops and edges with a null end are
    ignored, a node with no other edge does not appear.

    Two steps alternate until nothing changes: neighbours move to the smallest
    node around, first over larger, then over smaller neighbours. The number
    of edges never grows, and a node with very many edges needs only its
    minimum, which is aggregated before the shuffle.
    """
    current = staged(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "links")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = staged(_towards_parent(_towards_smallest(current)), "links")
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)

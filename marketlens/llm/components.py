"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the edges ``(a, b)``; a component is its smallest node.

    Each pass ties the larger neighbours of every node to its smallest neighbour,
    then the smaller ones, until each node hangs directly on the smallest node of
    its component. The number of passes grows with the logarithm of the nodes.
    Only counts reach the driver. Rows with a null end and loops are ignored.
    """
    links = (
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .distinct()
    )
    state = None
    while True:
        links = checkpointed(links)
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(seen) == state or seen[0] == 0:
            break
        state = tuple(seen)
        links = _towards_smallest(_larger_neighbours(links))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low"), F.col("low")).distinct()
    )


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(smallest, "high")
        .where("low <> least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(smallest.select("high", "least"))
        .distinct()
    )

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each step
    keeps the components and about halves the distances in them, so the number
    of rounds grows with the logarithm of the longest chain. A node's
    neighbours are never gathered in one row or task: minima are combined
    before each shuffle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).withColumnRenamed("a", "v")
        wide = both.join(smallest, F.col("a") == F.col("v")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.where("a <> b").distinct()
        smallest = wide.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "v")
        near = wide.join(smallest, F.col("a") == F.col("v")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = near.union(smallest.select("v", "m")).where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))

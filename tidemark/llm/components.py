"""Connected components: of large graphs with Spark, of small ones with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """Add ``low``, the smallest neighbour of ``a``; a busy node's rows can spread over tasks."""
    return edges.join(edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("low")), F.col("a") == F.col("_a")).drop("_a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b), NULL-free; a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node that it knows, until only stars are left; the number of
    rounds follows the logarithm of the longest path.  Rounds are checkpointed,
    so a lost executor costs one round at most.
    """
    def tidy(found: DataFrame) -> DataFrame:
        return found.where("a > b").distinct()

    edges = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        small = _smallest(large)
        edges = tidy(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        ).checkpoint()


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest one reachable over the links a-b."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new

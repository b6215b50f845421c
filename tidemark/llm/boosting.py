"""Gradient-boosted trees as plain values, to score where Spark ML's transformers don't fit."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Rows go ``left`` if the feature is at most ``threshold``."""

    feature: int
    threshold: float
    left: Split | float
    right: Split | float


def _tree(node, weight: float) -> Split | float:
    if node.subtreeDepth() == 0:
        return 2 * weight * node.prediction()  # twice the margin is the log-odds
    split = node.split()
    return Split(split.featureIndex(), split.threshold(), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight))


def fit_trees(
    spark: SparkSession, rows: list[list[float]], labels: list[bool], rounds: int = 10, depth: int = 3
) -> list[Split | float]:
    """Trees whose sum is the log-odds of the label; the rows are a bounded sample that the caller holds."""
    names = [f"f{i}" for i in range(len(rows[0]))]
    sample = spark.createDataFrame(
        [(*map(float, row), float(label)) for row, label in zip(rows, labels, strict=True)],
        ", ".join(f"{n} double" for n in [*names, "label"]),
    ).coalesce(1)
    sample = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=5).fit(sample)
    return [_tree(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]


def score_column(trees: list[Split | float], feature: Callable[[int], Column]) -> Column:
    """The log-odds as a column expression."""

    def value(node: Split | float) -> Column:
        if not isinstance(node, Split):
            return F.lit(float(node))
        return F.when(feature(node.feature) <= node.threshold, value(node.left)).otherwise(value(node.right))

    total = F.lit(0.0)
    for tree in trees:
        total += value(tree)
    return total


def scores(trees: list[Split | float], rows: np.ndarray) -> np.ndarray:
    """The log-odds of each row of a matrix."""
    total = np.zeros(len(rows))

    def add(node: Split | float, at: np.ndarray) -> None:
        if not isinstance(node, Split):
            total[at] += node
            return
        low = rows[at, node.feature] <= node.threshold
        add(node.left, at[low])
        add(node.right, at[~low])

    for tree in trees:
        add(tree, np.arange(len(rows)))
    return total


def calibrated_threshold(log_odds: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest log-odds at which the held-out rows at or above it reach the precision."""
    order = np.argsort(-log_odds, kind="stable")
    reached = np.cumsum(labels[order]) / np.arange(1, len(order) + 1) >= precision
    last = np.flatnonzero(reached & np.append(np.diff(log_odds[order]) < 0, True))
    return float(log_odds[order][last[-1]]) if len(last) else math.inf

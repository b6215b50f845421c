"""Mining hard negatives: rows of other labels that score almost like an anchor's positives.

Scores are inner products of whole numbers, so they are the same on every machine.
Anchors and rows meet in blocks.  In a block a tree joins each anchor to a near
one.  An anchor's scores differ from its parent's by at most the distance between
the two times a row's length, and only rows that this leaves in question are scored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most anchors, and about as many rows, that one task compares at a time.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1024, 16_384
LOWEST, HIGHEST = -(1 << 62), 1 << 62
EXACT = 1 << 53
FOUND = "anchor long, wish int, row long, score long"


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimum spanning tree: the points' order from the root, their parents, the distances to these."""
    count = len(points)
    parent, distance = np.full(count, -1), np.full(count, np.inf)
    squares, waiting, order, at = (points * points).sum(1), np.ones(count, bool), [], 0
    while True:
        order.append(at)
        waiting[at] = False
        if not waiting.any():
            return order, parent, distance
        apart = np.sqrt(np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0))
        nearer = waiting & (apart < distance)
        parent[nearer], distance[nearer] = at, apart[nearer]
        at = int(np.argmin(np.where(waiting, distance, np.inf)))


def best_in_windows(
    anchors: np.ndarray, wishes: list[tuple[np.ndarray, list[tuple[int, int, int]]]], rows: np.ndarray, ids: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """For each anchor and each of its wishes: the best rows as (anchor's place, wish, row's id, score).

    An anchor's wishes are the rows it may take, and for each wish the lowest
    and highest score and how many rows are wanted.
    """
    if not len(anchors) or not len(rows):
        return []
    points = anchors.astype(float)
    largest = np.abs(points).max(initial=0) * np.abs(rows.astype(float)).max(initial=0) * rows.shape[1]
    exact = rows.astype(float) if largest < EXACT else rows
    lengths = np.sqrt((rows.astype(float) ** 2).sum(1))
    order, parent, distance = spanning_tree(points)
    children = np.bincount(parent[parent >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    for at in order:
        if parent[at] < 0:
            low = np.full(len(rows), -np.inf)
            high = np.full(len(rows), np.inf)
        else:
            low, high = bounds[parent[at]]
            # A little more than the bound, for rounding.
            slack = distance[at] * lengths * (1 + 1e-9) + 1e-9 * np.maximum(np.abs(low), np.abs(high)) + 1
            low, high = low - slack, high + slack
            children[parent[at]] -= 1
            if not children[parent[at]]:
                del bounds[parent[at]]
        allowed, windows = wishes[at]
        needed = np.zeros(len(rows), bool)
        for lowest, highest, count in windows:
            certain = low[allowed & (low >= lowest) & (high <= highest)]
            least = max(lowest, np.partition(certain, -count)[-count]) if len(certain) >= count else lowest
            needed |= (high >= least) & (low <= highest)
        if children[at] and parent[at] < 0:
            needed[:] = True  # the root's scores are the first bounds
        else:
            needed &= allowed
        chosen = np.flatnonzero(needed)
        scores = exact[chosen] @ anchors[at].astype(exact.dtype)
        low[chosen] = high[chosen] = scores
        if children[at]:
            bounds[at] = low, high
        open_to, scores = allowed[chosen], scores.astype(np.int64)
        for wish, (lowest, highest, count) in enumerate(windows):
            inside = np.flatnonzero(open_to & (scores >= lowest) & (scores <= highest))
            if len(inside) > count:
                edge = np.partition(scores[inside], -count)[-count]
                inside = inside[scores[inside] >= edge]
            best = inside[np.lexsort((ids[chosen[inside]], -scores[inside]))][:count]
            found += [(at, wish, int(ids[chosen[i]]), int(scores[i])) for i in best]
    return found


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1) if len(table) else np.zeros((0, 1), np.int64)


def _searcher(same_label: bool, count: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = (rows.column(c).to_numpy() for c in ("_id", "_label"))
        wishes = []
        for anchor, label, windows in zip(*(anchors.column(c).to_pylist() for c in ("_id", "_label", "_windows")), strict=True):
            allowed = (labels == label) & (ids != anchor) if same_label else labels != label
            wishes.append((allowed, [(w["low"], w["high"], count) for w in windows]))
        own = anchors.column("_id").to_pylist()
        found = best_in_windows(_numbers(anchors, "_vector"), wishes, _numbers(rows, "_vector"), ids)
        columns = list(zip(*((own[at], *rest) for at, *rest in found), strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "wish", "row", "score"])

    return search


def _best(anchors: DataFrame, rows: DataFrame, blocks: int, cells: int, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each anchor and each of its windows: anchor, wish, row, score, rank."""

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("_id", F.lit(own)), F.lit(parts))
        side = side.select(*[F.col(c).alias(c) for c in side.columns])  # both sides come from one table
        return side.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))

    keys = ["_block", "_cell", "_size"]
    pairs = dealt(anchors, "_block", blocks, "_cell", cells).groupBy(*keys).cogroup(dealt(rows, "_cell", cells, "_block", blocks).groupBy(*keys))
    order = Window.partitionBy("anchor", "wish").orderBy(F.col("score").desc(), "row")
    found = pairs.applyInArrow(_searcher(same_label, count), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _hundredths(number: Column) -> Column:
    """A whole number divided by 100, rounded down."""
    return ((number - F.pmod(number, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components are multiplied by ``scale`` and rounded down; the score is the inner
    product.  An anchor's positives are its best rows of the same label.  A
    negative has another label and a score of ``low_percent`` to ``high_percent`` of
    the positive's.  The highest scores come first, then the smallest ids.

    Rows take no part if their id, label or vector is NULL or any component is NULL
    or not finite, and anchors meet only vectors of their own length.  A repeated id
    counts once; where its rows differ, any one stands for it.
    """
    usable = F.forall("_given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    scaled = F.transform("_given", lambda x: F.floor(x * F.lit(float(scale))))
    rows = (
        vectors.select(
            F.col(id_column).cast("long").alias("_id"), F.col(label_column).alias("_label"),
            F.col(vector_column).cast("array<double>").alias("_given"), F.coalesce(is_anchor, F.lit(False)).alias("_anchor"),
        )
        .where(F.col("_id").isNotNull() & F.col("_label").isNotNull() & (F.size("_given") > 0) & usable)
        .select("_id", "_label", "_anchor", F.size("_given").alias("_size"), scaled.alias("_vector"))
        .dropDuplicates(["_id"])
        .checkpoint()
    )
    anchors = rows.where("_anchor").drop("_anchor")
    rows = rows.drop("_anchor")
    counts = (max(1, -(-rows_.count() // at_once)) for rows_, at_once in ((anchors, ANCHORS_AT_ONCE), (rows, ROWS_AT_ONCE)))
    blocks, cells = counts
    window = F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    chosen = _best(anchors.withColumn("_windows", F.array(window)), rows, blocks, cells, True, positives).checkpoint()
    # Rounded towards the inside of the window, in whole numbers.
    ends = F.struct(
        "rank",
        (-_hundredths(-low_percent * F.col("score"))).alias("low"),
        _hundredths(high_percent * F.col("score")).alias("high"),
    )
    windows = chosen.groupBy(F.col("anchor").alias("_id")).agg(F.array_sort(F.collect_list(ends)).alias("_windows"))
    found = _best(anchors.join(windows, "_id"), rows, blocks, cells, False, negatives)
    pairs = chosen.select("anchor", (F.col("rank") - 1).alias("wish"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "wish"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

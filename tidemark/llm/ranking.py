"""Running totals and row numbers over groups of any size.

A window over a whole group puts the group in one task.  Here rows fall into
buckets that follow the wanted order; a window runs inside each bucket, and a
second one over the per-bucket sums, which are few, supplies what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time.
BUCKET_ROWS = 20_000


def buckets_for(rows: int) -> int:
    """How many buckets keep each near BUCKET_ROWS rows."""
    return max(1, -(-rows // BUCKET_ROWS))


def shuffled(bucket_count: int, seed: int, *keys: str) -> dict[str, Column]:
    """Columns ``_bucket`` and ``_draw`` that put rows in a seeded random order."""
    draw = F.xxhash64(F.lit(seed), *keys)
    return {"_draw": draw, "_bucket": F.pmod(F.xxhash64(F.lit(seed + 1), *keys), F.lit(bucket_count))}


def running_total(
    rows: DataFrame, name: str, value: Column, within: list[str], buckets: list[str], order: list[str]
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``within`` names the group's columns (none: the whole table), ``buckets``
    the columns that order its buckets, ``order`` those that order a bucket's
    rows.  NULL groups count as a group of their own.
    """
    keys = [*within, *buckets]
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*([f"_of_{k}" for k in within] or [F.lit(0)])).orderBy(
        *[f"_of_{k}" for k in buckets]
    ).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(own), F.lit(0)))
        .join(sums, same)
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_earlier", "_inside", *[f"_of_{k}" for k in keys])
    )

"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, each descending, NULLs last.

    All NULL keys form one group.  Written as ``row_number() = 1`` so Spark
    plans a partial per-partition top-1 ahead of the shuffle: a hot key sends
    at most one row per input partition across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")

"""Event-time interval join: each left row with every right row shortly before it.

A left row matches a right row with an equal key when
``right.ts <= left.ts <= right.ts + within`` (both bounds inclusive).  NULL
keys and NULL times never match, and every matching pair gives one row.

The equi-key alone would put all rows of a hot key in one task and test each
left row against every right row of that key.  The join therefore also keys
on a time bucket as wide as ``within``: a left row lives in the bucket of its
time, a right row is copied into the bucket of its time and the next one,
which are the only buckets its matches can fall in.  Each pair still meets in
exactly one bucket, so the result is unchanged while hot keys spread over
many tasks and candidate pairs are limited to about two intervals.  The
range predicate stays on the original time columns, which lets a streaming
join derive its state clean-up from the watermarks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_micros(within: str) -> int:
    """``"1 hour"`` -> 3_600_000_000."""
    m = re.fullmatch(r"\s*(\d+)\s+(second|minute|hour|day)s?\s*", within, re.IGNORECASE)
    if not m:
        raise ValueError(f"unsupported interval {within!r}; use '<n> second|minute|hour|day'")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2).lower()] * 1_000_000


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_ts: str = "timestamp",
    right_ts: str = "timestamp",
    within: str = "1 hour",
    right_columns: Sequence[str] = (),
    bucketed: bool = True,
    crowded: bool = False,
) -> DataFrame:
    """Inner join; returns left's columns followed by ``right_columns``.

    Works on batch and on watermarked streaming inputs alike.  ``crowded`` suits
    batch inputs with many rows of a key in a window: a window's end is computed
    once a row, not once a candidate pair.  Streams need it in the join's
    condition, to release state.
    """
    width = interval_micros(within)
    r = right.select(
        F.col(key).alias("__r_key"),
        F.col(right_ts).alias("__r_ts"),
        *[F.col(c).alias(f"__r_{c}") for c in right_columns],
    ).where(F.col("__r_key").isNotNull() & F.col("__r_ts").isNotNull())
    until = F.col("__r_ts") + F.expr(f"INTERVAL {within}")
    if crowded:
        r = r.withColumn("__r_until", until)
        until = F.col("__r_until")
    cond = (F.col(key) == F.col("__r_key")) & (F.col(left_ts) >= F.col("__r_ts")) & (F.col(left_ts) <= until)
    lf = left
    if bucketed:
        lf = left.withColumn("__bucket", F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width)))
        first = F.floor(F.unix_micros(F.col("__r_ts")) / F.lit(width))
        r = r.withColumn("__r_bucket", F.explode(F.array(first, first + 1)))
        cond = cond & (F.col("__bucket") == F.col("__r_bucket"))
    joined = lf.join(r, cond, "inner")
    return joined.select(*[F.col(c) for c in left.columns], *[F.col(f"__r_{c}").alias(c) for c in right_columns])


def interval_join_size(left: DataFrame, right: DataFrame, *, key: str, ts: str = "timestamp", within: str = "1 hour") -> DataFrame:
    """Per key, the ``pairs`` that the join would give, and the timed ``left_rows`` and ``right_rows``.

    No pair is made.  A left row at time t meets the right rows from t - within
    to t.  Those lie in t's own bucket up to t, and in the bucket before from
    t - within on, so running counts inside each bucket give their number.
    """
    width = interval_micros(within)
    at = F.unix_micros(F.col(ts))

    def events(rows: DataFrame, place: int, back: int = 0) -> DataFrame:
        timed = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        return timed.select(F.col(key), (at - back).alias("__at"), F.lit(place).alias("__place"))

    # At equal times a window's start comes before the right rows and its end after them.
    start, row, end = 0, 1, 2
    line = events(left, start, width).unionByName(events(right, row)).unionByName(events(left, end))
    line = line.withColumn("__bucket", F.floor(F.col("__at") / F.lit(width)))
    so_far = Window.partitionBy(key, "__bucket").orderBy("__at", "__place").rowsBetween(Window.unboundedPreceding, 0)
    counted = line.withColumn("__seen", F.count_if(F.col("__place") == row).over(so_far))

    def seen(place: int) -> Column:
        return F.sum(F.when(F.col("__place") == place, F.col("__seen")).otherwise(0))

    rows, starts, ends = (F.count_if(F.col("__place") == place) for place in (row, start, end))
    return (
        counted.groupBy(key, "__bucket")
        .agg((seen(end) + starts * rows - seen(start)).alias("__pairs"), ends.alias("__left"), rows.alias("__right"))
        .groupBy(key)
        .agg(F.sum("__pairs").alias("pairs"), F.sum("__left").alias("left_rows"), F.sum("__right").alias("right_rows"))
    )

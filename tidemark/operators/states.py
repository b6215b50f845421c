"""How orders and tiers changed over time: history tables and reports as of earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import latest_per_key
from tidemark.operators.merge import rewrite_partitions
from tidemark.schemas import TableSpec
from tidemark.sources.tables import scan
from tidemark.sources.versions import Report

STATE_VALUES = ("order_owner", "order_value", "membership")
#: Which of an order's rows of the same time counts, greatest first.
TIE_ORDER = ("membership", "order_value", "order_owner")


def history_table(path: str) -> TableSpec:
    """All counting rows of each order; those with ``begins`` start a new state.

    The others are kept because a late row between two equal ones makes the second
    a state of its own.  Orders are dealt over ``bucket`` partitions.
    """
    schema = "order_id int, order_owner string, order_value int, membership string, valid_from timestamp, valid_to timestamp, begins boolean, bucket string"
    return TableSpec(path, T.StructType.fromDDL(schema), ("bucket",))


def with_states(rows: DataFrame) -> DataFrame:
    """Each order's counting rows in time, and when the state that a row begins ended.

    ``rows`` have order_id, the state's values and ``valid_from``; rows without an id
    or a time have no place in a history.
    """
    known = rows.where(F.col("order_id").isNotNull() & F.col("valid_from").isNotNull())
    counting = latest_per_key(known.select("order_id", "valid_from", *STATE_VALUES), ["order_id", "valid_from"], TIE_ORDER)
    line = Window.partitionBy("order_id").orderBy("valid_from")
    values = F.struct(*STATE_VALUES)
    later = line.rowsBetween(1, Window.unboundedFollowing)
    marked = counting.withColumn("begins", ~F.coalesce(values.eqNullSafe(F.lag(values).over(line)), F.lit(False)))
    return marked.withColumn("valid_to", F.min(F.when(F.col("begins"), F.col("valid_from"))).over(later))


def merge_history(spark: SparkSession, table: TableSpec, rows: DataFrame, applied_id: str, buckets: int = 64) -> Report:
    """Merge rows (order_id, the state's values, ``timestamp``) into a history, however late they come.

    Only buckets with an order of the batch are rewritten.  ``buckets`` must stay the
    same for the table's lifetime.
    """
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("string")
    batch = rows.where("order_id IS NOT NULL AND timestamp IS NOT NULL").withColumn("bucket", bucket).withColumnRenamed("timestamp", "valid_from")
    return rewrite_partitions(
        spark,
        table,
        lambda _: batch.select("bucket"),
        lambda old: with_states(old.unionByName(batch, allowMissingColumns=True)).withColumn("bucket", bucket),
        applied_id=applied_id,
        operation="history",
    )


def order_states(spark: SparkSession, table: TableSpec) -> DataFrame:
    """One row per state of an order: its values, ``valid_from``, and ``valid_to``, NULL for the last."""
    return scan(spark, table).where("begins").select("order_id", *STATE_VALUES, "valid_from", "valid_to")


def _known_by_day(rows: DataFrame, key: str, newest: Column, last: dt.date) -> DataFrame:
    """What was known of each key from a day (``since``) to before another (``until``): ``known``, the greatest ``newest``."""
    days = Window.partitionBy(key).orderBy("day")
    best = rows.groupBy(key, "day").agg(F.max(newest).alias("known"))
    return best.select(
        key,
        F.max("known").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("known"),
        F.col("day").alias("since"),
        F.coalesce(F.lead("day").over(days), F.lit(last + dt.timedelta(1))).alias("until"),
    )


def value_by_tier(orders: DataFrame, members: DataFrame, last: dt.date) -> DataFrame:
    """Orders and their value per tier at the end of each day on which orders arrived, up to ``last``.

    Both inputs have ``arrival_ts``, and only what had arrived by a day counts for
    it.  Orders of one owner that were valid over the same days are added up before
    they meet the owner's tiers, so a busy owner has a row for a span of days, not
    for an order.
    """
    arrived = F.to_date("arrival_ts").alias("day")
    dated = orders.where("order_id IS NOT NULL AND timestamp IS NOT NULL").select("*", arrived)
    newest = F.struct("timestamp", "order_value", "order_owner")
    spans = (
        _known_by_day(dated, "order_id", newest, last)
        .groupBy(F.col("known.order_owner").alias("order_owner"), "since", "until")
        .agg(F.count("*").alias("orders"), F.count("known.order_value").alias("valued"), F.sum("known.order_value").alias("value"))
    )
    named = members.where("order_owner IS NOT NULL AND timestamp IS NOT NULL").select("*", arrived)
    tiers = _known_by_day(named, "order_owner", F.struct("timestamp", "membership"), last)
    # Before its first message an owner has no tier.
    first = tiers.groupBy("order_owner").agg(F.min("since").alias("until")).select("order_owner", F.lit(None).cast("string").alias("membership"), F.date_from_unix_date(F.lit(-700_000)).alias("since"), "until")
    held = tiers.select("order_owner", "known.membership", "since", "until").unionByName(first)
    t = held.select(F.col("order_owner").alias("__owner"), "membership", F.col("since").alias("__since"), F.col("until").alias("__until"))
    overlap = (F.col("order_owner") == F.col("__owner")) & (F.col("since") < F.col("__until")) & (F.col("__since") < F.col("until"))
    pieces = spans.join(t, overlap, "left").select(
        "membership", "orders", "valued", "value", F.greatest("since", "__since").alias("since"), F.least("until", "__until").alias("until")
    )
    totals = [F.sum(c).alias(c) for c in ("orders", "valued", "value")]
    return (
        pieces.groupBy("membership", "since", "until").agg(*totals)
        .withColumn("report_day", F.explode(F.sequence("since", F.date_sub("until", 1))))
        .join(dated.select(F.col("day").alias("report_day")).distinct(), "report_day", "left_semi")
        .groupBy("report_day", "membership").agg(*totals)
        .select("report_day", "membership", "orders", F.when(F.col("valued") > 0, F.col("value")).alias("total_value"))
    )

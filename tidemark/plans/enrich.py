"""Batch jobs over the raw tables: backfill enrich, newest rows, skew and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.operators.enrich import BATCH_ORDER, ENRICH_WINDOW
from tidemark.operators.interval_join import interval_join, interval_join_size, interval_micros
from tidemark.operators.latest import latest_per_key
from tidemark.plans import inputs
from tidemark.operators.decode import raw_member_rows, raw_order_rows
from tidemark.schemas import INGEST_HOUR, RAW_ORDER_COLUMNS, STATE_COLUMNS, raw_order_table, state_table
from tidemark.session import new_run_dir
from tidemark.sources.tables import scan, write

DEFAULT_PARTITION_PREDICATE = "year = '24' AND month = '03' AND day = '10'"


def enrich_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Batch enrich of the raw tables, written as the curated table and read back."""
    spec = state_table(f"{new_run_dir(spark, 'enrich_backfill')}/curated")
    write(inputs.curated(spark, folder), spec, mode="errorifexists")
    return scan(spark, spec)


def latest_row_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Newest raw order row per order id."""
    order = ("timestamp", "order_value", "order_owner") + INGEST_HOUR
    return latest_per_key(inputs.raw_orders(spark, folder), "order_id", list(order))


def latest_member_tier_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact owner string's most recent tier."""
    members = inputs.decoded_members(spark, folder).where(F.col("order_owner").isNotNull())
    latest = latest_per_key(members, "order_owner", ["timestamp", "membership"])
    return latest.select("order_owner", "membership", "timestamp")


def latest_order_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's latest value and the tier that applied, from the two topics alone."""
    return latest_per_key(inputs.curated(spark, folder), "order_id", list(BATCH_ORDER))


def unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows with no tier in range, which the curated table loses."""
    orders = inputs.raw_orders(spark, folder)
    members = inputs.raw_members(spark, folder)
    return _unmatched(orders, members).select(*RAW_ORDER_COLUMNS)


def _unmatched(orders: DataFrame, members: DataFrame) -> DataFrame:
    # Same bucketed join as the enrich, as an anti join: an order's possible
    # matches all sit in its own hour bucket.
    width = interval_micros(ENRICH_WINDOW)
    m = members.select(F.col("order_owner").alias("__k"), F.col("timestamp").alias("__ts")).where(
        F.col("__k").isNotNull() & F.col("__ts").isNotNull()
    )
    first = F.floor(F.unix_micros(F.col("__ts")) / F.lit(width))
    m = m.withColumn("__b", F.explode(F.array(first, first + 1)))
    # Rows without owner or time can match nothing; they skip the join so a
    # third of all rows being NULL-keyed cannot pile into one task.
    joinable = F.col("order_owner").isNotNull() & F.col("timestamp").isNotNull()
    o = orders.where(joinable).withColumn("__ob", F.floor(F.unix_micros(F.col("timestamp")) / F.lit(width)))
    cond = (
        (F.col("order_owner") == F.col("__k"))
        & (F.col("__ob") == F.col("__b"))
        & (F.col("timestamp") >= F.col("__ts"))
        & (F.col("timestamp") <= F.col("__ts") + F.expr(f"INTERVAL {ENRICH_WINDOW}"))
    )
    return o.join(m, cond, "left_anti").drop("__ob").unionByName(orders.where(~joinable))


def join_fanout_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: enrich pairs and the non-NULL-time rows on each side."""
    sizes = interval_join_size(
        inputs.raw_orders(spark, folder), inputs.raw_members(spark, folder), key="order_owner", within=ENRICH_WINDOW
    )
    return sizes.where("pairs > 0").toDF("order_owner", "pairs", "order_rows", "member_rows")


def late_pair_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Curated pairs with a late order or member row, which the stream may miss."""
    decoded = inputs.decoded_both(spark, folder)
    late = audit.late_messages(decoded, {"order": "2 hours", "member": "3 hours"})

    def flagged(df: DataFrame, topic: str, flag: str) -> DataFrame:
        keys = late.where(F.col("topic") == topic).select(
            "topic_partition", "msg_offset", F.lit(True).alias(flag)
        )
        joined = df.join(keys, ["topic_partition", "msg_offset"], "left")
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    orders = raw_order_rows(flagged(inputs.decoded_orders(spark, folder), "order", "__late_o"), ("__late_o",))
    members = raw_member_rows(
        flagged(inputs.decoded_members(spark, folder), "member", "__late_m"), ("__late_m",)
    )
    pairs = interval_join(
        orders, members, key="order_owner", within=ENRICH_WINDOW, right_columns=["membership", "__late_m"]
    )
    return pairs.where(F.col("__late_o") | F.col("__late_m")).select(*STATE_COLUMNS)


def rows_per_ingest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct orders and timeless rows per ingest-hour partition."""
    return (
        inputs.raw_orders(spark, folder)
        .groupBy(*INGEST_HOUR)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("order_id").alias("orders"),
            F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_times"),
        )
    )


def write_raw_orders(spark: SparkSession, folder: str, path: str) -> None:
    write(inputs.raw_orders(spark, folder), raw_order_table(path), mode="errorifexists")


def partition_filtered_read(
    spark: SparkSession, folder: str, predicate: str = DEFAULT_PARTITION_PREDICATE
) -> DataFrame:
    """Raw order rows of the partitions matching a partition predicate (pruned scan)."""
    path = f"{new_run_dir(spark, 'partition_filtered_read')}/raw/order"
    write_raw_orders(spark, folder, path)
    return scan(spark, raw_order_table(path)).where(predicate)

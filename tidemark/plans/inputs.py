"""Inputs shared by the jobs, derived from the exported tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.decode import decode_members, decode_orders, raw_member_rows, raw_order_rows
from tidemark.operators.enrich import dedup_batch, enrich
from tidemark.schemas import STATE, TableSpec
from tidemark.session import table_path
from tidemark.sources.tables import conform
from tidemark.sources.topics import distinct_messages, read_topic_export

ORDER_TOPIC = "order_msgs"
MEMBER_TOPIC = "member_msgs"
TOPIC_LABELS = {"order": ORDER_TOPIC, "member": MEMBER_TOPIC}


def messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Distinct messages of one exported topic."""
    return distinct_messages(read_topic_export(spark, table_path(folder, topic)))


def labelled_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages of both topics with a ``topic`` label ('order' or 'member')."""
    parts = [
        messages(spark, folder, name).withColumn("topic", F.lit(label)) for label, name in TOPIC_LABELS.items()
    ]
    return parts[0].unionByName(parts[1])


def decoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(messages(spark, folder, ORDER_TOPIC))


def decoded_members(spark: SparkSession, folder: str) -> DataFrame:
    return decode_members(messages(spark, folder, MEMBER_TOPIC))


def decoded_both(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages of both topics: topic, partition, offset, owner, timestamp, arrival."""
    cols = ["topic_partition", "msg_offset", "order_owner", "timestamp", "arrival_ts"]
    o = decoded_orders(spark, folder).select(F.lit("order").alias("topic"), *cols)
    m = decoded_members(spark, folder).select(F.lit("member").alias("topic"), *cols)
    return o.unionByName(m)


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the order ingest lands in the raw order table."""
    return raw_order_rows(decoded_orders(spark, folder))


def raw_members(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the member ingest lands in the raw member table."""
    return raw_member_rows(decoded_members(spark, folder))


def curated(spark: SparkSession, folder: str) -> DataFrame:
    """The batch enrich (backfill) of the two raw tables."""
    return enrich(raw_orders(spark, folder), raw_members(spark, folder))


def upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All curated rows as one batch, deduplicated per order."""
    return dedup_batch(curated(spark, folder))


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The exported current-state table, columns in table order."""
    spec = TableSpec("", STATE)
    return conform(spark.read.parquet(table_path(folder, "order_state")), spec)

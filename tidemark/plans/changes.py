"""Jobs that follow changes of the current-state and curated tables, and correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.decode import decode_orders
from tidemark.operators.enrich import BATCH_ORDER
from tidemark.operators.history import change_feed, row_versions, write_amplification
from tidemark.operators.merge import correct_table, delete_from_table
from tidemark.operators.order_messages import message_outcomes, tombstoned_orders
from tidemark.operators.repair import curated_corrections
from tidemark.plans import inputs
from tidemark.plans.publish import upserted
from tidemark.schemas import INGEST_HOUR, state_table
from tidemark.session import new_run_dir
from tidemark.sources.tables import scan, write

HOURLY = {"key": "order_id", "batch_by": INGEST_HOUR, "order_by": BATCH_ORDER}


def upsert_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each hourly upsert inserts or replaces in the current-state table.

    A downstream copy follows the table by removing a batch's ``update_before``
    rows and adding its others.
    """
    feed = change_feed(inputs.order_state(spark, folder), inputs.curated(spark, folder), **HOURLY)
    return feed.withColumn("batch", F.concat_ws("/", "batch.*"))


def merge_write_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rewritten for each row that an hourly upsert changes, by whole partitions or by files.

    Files are those of a layout with ten to a partition, by the order id's last digit.
    """
    versions = row_versions(inputs.order_state(spark, folder), inputs.curated(spark, folder), **HOURLY)
    digit = F.coalesce(F.abs(F.col("order_id").cast("long")) % 10, F.lit(0))
    return write_amplification(versions, partition_by=INGEST_HOUR, file=digit)


def apply_order_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted current-state table without orders whose last message is a tombstone."""
    run = upserted(spark, folder, "apply_order_deletes")
    deleted = tombstoned_orders(inputs.messages(spark, folder, inputs.ORDER_TOPIC))
    delete_from_table(spark, run.target, deleted, applied_id="order-deletes")
    return scan(spark, run.target)


def trace_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each order message, to explain missing or outdated orders."""
    orders = decode_orders(inputs.messages(spark, folder, inputs.ORDER_TOPIC), decodable="decodable")
    return message_outcomes(orders, inputs.raw_members(spark, folder))


def replay_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows added and removed by repairing numbers and times sent in another form.

    The corrections are kept beside the curated table and applied to it.
    """
    root = new_run_dir(spark, "replay_quarantined_messages")
    curated = state_table(f"{root}/curated")
    write(inputs.curated(spark, folder), curated, mode="errorifexists")
    found = curated_corrections(*(inputs.messages(spark, folder, t) for t in (inputs.ORDER_TOPIC, inputs.MEMBER_TOPIC)))
    found.write.parquet(f"{root}/corrections")
    corrections = spark.read.parquet(f"{root}/corrections")
    correct_table(spark, curated, corrections, applied_id="repaired-messages")
    return corrections

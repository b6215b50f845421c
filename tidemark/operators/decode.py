"""Turning topic messages into typed order and membership rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.payload import decode_payload, epoch_to_timestamp
from tidemark.functions.time import ingest_hour_values
from tidemark.schemas import INGEST_HOUR, MEMBER_WIRE, ORDER_FIELDS, ORDER_WIRE


def _parsed(messages: DataFrame, wire_schema: StructType) -> DataFrame:
    """The payload's fields as one column of its own: taken from the expression, each would parse the payload again."""
    fields = decode_payload(F.col("payload"), wire_schema)
    return messages.select("topic_partition", "msg_offset", F.col("broker_ts").alias("arrival_ts"), fields.alias("fields"))


def decode_orders(messages: DataFrame, time_unit: str = "ms", decodable: str | None = None) -> DataFrame:
    """One typed order row per message; undecodable payloads give NULL fields.

    Columns: topic_partition, msg_offset, order_id, order_owner, order_value,
    timestamp, arrival_ts (the broker's append time).  ``decodable`` names a
    further column that tells whether the payload is a JSON object.
    """
    p = F.col("fields")
    return _parsed(messages, ORDER_WIRE).select(
        "topic_partition",
        "msg_offset",
        p["order_id"].alias("order_id"),
        p["order_owner"].alias("order_owner"),
        p["order_value"].alias("order_value"),
        epoch_to_timestamp(p["timestamp"], time_unit).alias("timestamp"),
        "arrival_ts",
        *([p.isNotNull().alias(decodable)] if decodable else []),
    )


def decode_members(messages: DataFrame, time_unit: str = "ms") -> DataFrame:
    """One typed membership row per message, tier spelling kept as sent."""
    p = F.col("fields")
    return _parsed(messages, MEMBER_WIRE).select(
        "topic_partition",
        "msg_offset",
        p["order_owner"].alias("order_owner"),
        p["membership"].alias("membership"),
        epoch_to_timestamp(p["timestamp"], time_unit).alias("timestamp"),
        "arrival_ts",
    )


def stamp_ingest_hour(df: DataFrame, clock: Column) -> DataFrame:
    """Add the two-digit ``year, month, day, hour`` strings of ``clock`` (UTC)."""
    return df.withColumns(ingest_hour_values(clock))


def raw_order_rows(decoded_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the raw order table: the order fields plus the ingest hour of arrival.

    ``keep`` carries extra columns through (for audits).
    """
    stamped = stamp_ingest_hour(decoded_orders, F.col("arrival_ts"))
    return stamped.select(*ORDER_FIELDS, *INGEST_HOUR, *keep)


def raw_member_rows(decoded_members: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the raw member table as they read back from its owner partitions.

    Partition directories cannot tell an empty string from NULL, so an empty
    owner reads back as NULL; the batch form applies the same rule.
    """
    return decoded_members.select(
        "membership",
        "timestamp",
        F.when(F.col("order_owner") != "", F.col("order_owner")).alias("order_owner"),
        *keep,
    )

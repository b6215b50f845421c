"""Corrections of the curated table for messages whose numbers or times can still be read.

Decoding leaves a field NULL, or far off, when a producer sent a number as text
or a time in seconds or as ISO text.  Here such fields are repaired, and only
the pairs that the repairs add or remove are worked out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import decode_payload, epoch_to_timestamp
from tidemark.operators.audit import MAX_EVENT_MILLIS, MIN_EVENT_MILLIS
from tidemark.operators.decode import stamp_ingest_hour
from tidemark.operators.enrich import ENRICH_WINDOW
from tidemark.operators.interval_join import interval_join
from tidemark.schemas import MEMBER_WIRE, ORDER_WIRE, STATE_COLUMNS

DIGITS = r"^-?[0-9]+\z"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _repaired_time(number: Column, text: Column) -> Column:
    seconds = (number >= MIN_EVENT_MILLIS // 1000) & (number < MAX_EVENT_MILLIS // 1000)
    return (
        F.when(seconds, epoch_to_timestamp(number, "s"))
        .when(number.isNotNull(), epoch_to_timestamp(number))
        .when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    )


def decoded_and_repaired(messages: DataFrame, wire: T.StructType) -> DataFrame:
    """Each message's arrival and its fields twice: structs ``read`` (as decoded) and ``repaired``.

    Repairs: a time that only makes sense as seconds is seconds; ISO text with
    an offset is that instant; text of digits is a number if it fits 32 bits.
    """
    numbers = [f.name for f in wire if f.dataType == T.IntegerType()]
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in (*numbers, "timestamp")])
    parsed = messages.select("broker_ts", "payload", decode_payload(F.col("payload"), wire).alias("__wire"))
    # Only payloads with a number or time missing are parsed again.
    lacking = reduce(Column.__or__, [F.col(f"__wire.{name}").isNull() for name in as_text.names])
    parsed = parsed.withColumn("__text", decode_payload(F.when(lacking, F.col("payload")), as_text))

    def repaired(name: str) -> Column:
        sent, text = F.col(f"__wire.{name}"), F.col(f"__text.{name}")
        if name == "timestamp":
            return _repaired_time(sent, text)
        if name in numbers:
            return F.coalesce(sent, F.when(text.rlike(DIGITS), text.try_cast("int")))
        return sent

    def read(name: str) -> Column:
        sent = F.col(f"__wire.{name}")
        return epoch_to_timestamp(sent) if name == "timestamp" else sent

    return parsed.select(
        F.col("broker_ts").alias("arrival_ts"),
        F.struct(*[read(name).alias(name) for name in wire.names]).alias("read"),
        F.struct(*[repaired(name).alias(name) for name in wire.names]).alias("repaired"),
    )


def _changed(rows: DataFrame) -> DataFrame:
    """Repaired rows with ``count`` 1 and what they replace with -1."""
    versions = F.array(
        F.struct(F.lit(-1).alias("count"), F.col("read").alias("row")),
        F.struct(F.lit(1).alias("count"), F.col("repaired").alias("row")),
    )
    return rows.where(~F.col("read").eqNullSafe(F.col("repaired"))).select("arrival_ts", F.inline(versions)).select(
        "arrival_ts", "count", "row.*"
    )


def curated_corrections(order_messages: DataFrame, member_messages: DataFrame) -> DataFrame:
    """Curated rows to ``add`` and to ``remove`` so that the table reflects the repairs.

    With O and M the rows as decoded and dO and dM their changes, the pairs
    change by dO x (M + dM) and O x dM, so only repaired rows are joined.
    """
    orders = decoded_and_repaired(order_messages, ORDER_WIRE)
    members = decoded_and_repaired(member_messages, MEMBER_WIRE)

    def owned(rows: DataFrame) -> DataFrame:  # the raw table reads an empty owner back as NULL
        return rows.where("order_owner != ''")

    by_orders = interval_join(
        _changed(orders),
        owned(members.select("repaired.*")),
        key="order_owner",
        within=ENRICH_WINDOW,
        right_columns=["membership"],
    )
    by_members = interval_join(
        orders.select("arrival_ts", "read.*"),
        owned(_changed(members)),
        key="order_owner",
        within=ENRICH_WINDOW,
        right_columns=["membership", "count"],
    )
    pairs = stamp_ingest_hour(by_orders.unionByName(by_members), F.col("arrival_ts"))
    net = pairs.groupBy(*STATE_COLUMNS).agg(F.sum("count").alias("count")).where("count != 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("count")))
    return net.select(
        F.when(F.col("count") > 0, "add").otherwise("remove").alias("action"), *STATE_COLUMNS, copies.alias("__copy")
    ).drop("__copy")

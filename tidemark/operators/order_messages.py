"""What single messages of the order topic led to: their outcome, and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import decode_payload
from tidemark.operators.decode import stamp_ingest_hour
from tidemark.operators.enrich import ENRICH_WINDOW, dedup_batch
from tidemark.operators.interval_join import interval_join
from tidemark.operators.latest import latest_per_key
from tidemark.schemas import STATE_COLUMNS
from tidemark.sources.topics import MESSAGE_KEY

KEY_WIRE = T.StructType([T.StructField("order_id", T.IntegerType())])


def tombstoned_orders(messages: DataFrame) -> DataFrame:
    """``order_id`` of each order whose last message has no payload at all.

    The message key names the order.  An empty or broken payload deletes nothing.
    """
    keyed = messages.select(
        decode_payload(F.col("msg_key"), KEY_WIRE)["order_id"].alias("order_id"),
        F.col("payload").isNull().alias("__deletes"),
        "broker_ts",
        "msg_offset",
        "topic_partition",
    ).where("order_id IS NOT NULL")
    last = latest_per_key(keyed, "order_id", ["broker_ts", "msg_offset", "topic_partition"])
    return last.where("__deletes").select("order_id")


def message_outcomes(orders: DataFrame, members: DataFrame) -> DataFrame:
    """What became of each order message on its way to the current-state table.

    ``orders`` are decoded with ``decodable``.  The outcome is the first that
    applies: ``undecodable``, ``incomplete`` (no owner or time), ``unmatched``
    (no tier in range), ``current`` (one of its curated rows is its order's
    newest) or ``superseded``.
    """
    stamped = stamp_ingest_hour(orders, F.col("arrival_ts"))
    pairs = interval_join(stamped, members, key="order_owner", within=ENRICH_WINDOW, right_columns=["membership"])
    newest = dedup_batch(pairs.select(*STATE_COLUMNS)).select(
        *[F.col(c).alias(f"__n_{c}") for c in STATE_COLUMNS], F.lit(True).alias("__newest")
    )
    # Comparing whole rows spreads the messages of an order, and those without an id.
    equal = [F.col(c).eqNullSafe(F.col(f"__n_{c}")) for c in STATE_COLUMNS]
    matched = (
        pairs.join(newest, equal, "left")
        .groupBy(*MESSAGE_KEY)
        .agg(F.when(F.max("__newest"), "current").otherwise("superseded").alias("__matched"))
    )
    outcome = (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.col("order_owner").isNull() | F.col("timestamp").isNull(), "incomplete")
        .otherwise(F.coalesce("__matched", F.lit("unmatched")))
    )
    return orders.join(matched, list(MESSAGE_KEY), "left").select(*MESSAGE_KEY, "order_id", outcome.alias("outcome"))

"""The pipeline's own compositions: enrich orders with tiers, deduplicate a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.interval_join import interval_join
from tidemark.operators.latest import latest_per_key
from tidemark.schemas import INGEST_HOUR, STATE_COLUMNS

# Allowed lateness of each raw stream and the enrich window.
ORDER_LATENESS = "2 hours"
MEMBER_LATENESS = "3 hours"
ENRICH_WINDOW = "1 hour"

# Dedup order inside one upsert batch: newest event first; ties by the
# greater tier, value, owner and ingest hour (each descending, NULLs last).
BATCH_ORDER = ("timestamp", "membership", "order_value", "order_owner") + INGEST_HOUR


def enrich(raw_orders: DataFrame, raw_members: DataFrame, within: str = ENRICH_WINDOW) -> DataFrame:
    """Curated rows: each raw order with every tier of its owner in the hour before it.

    Owners compare as exact strings; an order with several tiers in range
    gives several rows and one with none gives no row.
    """
    joined = interval_join(
        raw_orders,
        raw_members,
        key="order_owner",
        within=within,
        right_columns=["membership"],
    )
    return joined.select(*STATE_COLUMNS)


def dedup_batch(curated: DataFrame, order_by=BATCH_ORDER) -> DataFrame:
    """One row per order_id (NULL ids form one group), newest first."""
    return latest_per_key(curated, "order_id", list(order_by))

"""Jobs over the past of orders: their history, tiers day by day, and upserts taken back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators.history import undo_corrections
from tidemark.operators.maintenance import write_manifests
from tidemark.operators.merge import correct_table
from tidemark.operators.states import history_table, merge_history, order_states, value_by_tier
from tidemark.plans import inputs
from tidemark.plans.changes import HOURLY
from tidemark.plans.publish import SERVING_NAMESPACE, merged_hourly
from tidemark.schemas import INGEST_HOUR, state_table
from tidemark.session import new_run_dir, new_run_id
from tidemark.sources.tables import create_empty_if_absent, scan, write

FIRST_FAULTY, LAST_FAULTY = "24/03/10/00", "24/03/10/23"


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's states with their time spans; the curated rows are merged into those of the current-state table."""
    table = history_table(f"{new_run_dir(spark, 'order_history')}/history")
    create_empty_if_absent(spark, table)
    merge_history(spark, table, inputs.order_state(spark, folder), "state")
    merge_history(spark, table, inputs.curated(spark, folder), "curated")
    return order_states(spark, table)


def value_by_tier_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders and how much value each tier held at the end of each day, as known then."""
    last = inputs.messages(spark, folder, inputs.ORDER_TOPIC).agg(F.max(F.to_date("broker_ts"))).first()[0]
    orders, members = inputs.decoded_orders(spark, folder), inputs.decoded_members(spark, folder)
    return value_by_tier(orders, members, last or date.today())


def undo_bad_upsert(spark: SparkSession, folder: str, first: str = FIRST_FAULTY, last: str = LAST_FAULTY) -> DataFrame:
    """The current-state table without the hourly upserts from ``first`` to ``last`` (year/month/day/hour).

    Upserts before and after them stay.  The batches stay marked as merged, so later
    runs don't bring them back.  Readers of the catalog's view change with its table.
    """
    root = new_run_dir(spark, "undo_bad_upsert")
    target = state_table(f"{root}/processed")
    # The merged rows are read many times below, so they are joined once and kept.
    inputs.curated(spark, folder).write.parquet(f"{root}/merged")
    before, merged = inputs.order_state(spark, folder), spark.read.parquet(f"{root}/merged")
    write(merged_hourly(before, merged), target, mode="errorifexists")
    write_manifests(spark, target)
    view = f"{SERVING_NAMESPACE}.{new_run_id('processed').replace('-', '_')}"
    catalog.create_namespace(spark, SERVING_NAMESPACE)
    faulty = F.concat_ws("/", *INGEST_HOUR).between(first, last)
    corrections = undo_corrections(before, merged, faulty, **HOURLY).checkpoint()
    undo = f"undo-{first}-{last}".replace("/", "")
    for _ in range(2):  # asking twice changes nothing
        correct_table(spark, target, corrections, applied_id=undo, refresh_manifests=True)
    catalog.serve(spark, view, target)
    return scan(spark, target)

"""Jobs that maintain and serve the current-state (processed) table.

The hourly publish upserts new curated rows once, refreshes the
manifests of the touched partitions, syncs the catalog's partitions and
serves the table through the catalog.  Each job here runs on its own copy of
the exported current-state table, under a fresh folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.functions.encode import encode_keyed_json
from tidemark.operators.enrich import dedup_batch
from tidemark.operators.latest import latest_per_key
from tidemark.operators.maintenance import manifest_scan as read_through_manifests
from tidemark.operators.maintenance import write_manifests
from tidemark.operators.merge import merge_actions, merge_rows, partition_changes, upsert_into_table
from tidemark.plans import inputs
from tidemark.schemas import INGEST_HOUR, MESSAGE, STATE_COLUMNS, TableSpec, state_table
from tidemark.session import new_run_dir
from tidemark.sources.tables import create_empty_if_absent, scan, stream, write
from tidemark.sources.topics import publish_messages
from tidemark.streaming.runner import await_all, run_until_caught_up
from tidemark.streaming.upsert import start_upsert

SERVING_NAMESPACE = "tidemark_serving"


@dataclass
class StateRun:
    """One run's folder, its copy of the current-state table and its curated table."""

    root: str
    target: TableSpec
    curated: TableSpec
    reports: list = field(default_factory=list)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def prepare(spark: SparkSession, folder: str, name: str, root: str | None = None) -> StateRun:
    """Copy the current-state table and write the curated rows for one run, under ``root`` if given."""
    root = root or new_run_dir(spark, name)
    run = StateRun(root, state_table(f"{root}/processed"), state_table(f"{root}/curated"))
    write(inputs.order_state(spark, folder), run.target, mode="errorifexists")
    write(inputs.curated(spark, folder), run.curated, mode="errorifexists")
    return run


def run_upsert(
    spark: SparkSession,
    run: StateRun,
    *,
    name: str = "upsert",
    max_files_per_trigger: int | None = None,
    on_batch=None,
    **options,
) -> None:
    """The run-once upsert of all new curated rows (T4 over T8)."""

    def record(report):
        run.reports.append(report)
        if on_batch is not None:
            on_batch(report)

    q = start_upsert(
        spark,
        stream(spark, run.curated, max_files_per_trigger),
        run.target,
        run.checkpoint(name),
        name=name,
        trigger="available-now",
        on_batch=record,
        **options,
    )
    await_all(spark, [q])


def upserted(spark: SparkSession, folder: str, name: str, **options) -> StateRun:
    run = prepare(spark, folder, name)
    run_upsert(spark, run, **options)
    return run


def upsert_run_once(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all curated rows, deduplicated per order, into the current-state table once."""
    run = upserted(spark, folder, "upsert_run_once")
    return scan(spark, run.target)


def merge_only_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert that replaces a current row only with a strictly newer one."""
    return scan(spark, upserted(spark, folder, "merge_only_if_newer", only_if_newer=True).target)


def merge_drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert that discards incoming rows without an order id."""
    return scan(spark, upserted(spark, folder, "merge_drop_null_keys", drop_null_keys=True).target)


def merge_replay_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The same deduplicated batch merged twice; only the NULL-id row is not idempotent."""
    run = upserted(spark, folder, "merge_replay_twice")
    batch = dedup_batch(scan(spark, run.curated))
    upsert_into_table(spark, run.target, batch, applied_id="replay-of-upsert-0")
    return scan(spark, run.target)


def merge_action_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id of the merge: updated, inserted or kept."""
    return merge_actions(inputs.order_state(spark, folder), inputs.upsert_batch(spark, folder))


def merge_affected_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions the upsert created, removed, changed or left the same."""
    run = upserted(spark, folder, "merge_affected_partitions")
    return partition_changes(inputs.order_state(spark, folder), scan(spark, run.target), list(INGEST_HOUR))


def upsert_restart_after_failure(spark: SparkSession, folder: str, steps: int = 1) -> DataFrame:
    """The run-once upsert interrupted after some steps, then rerun from its checkpoint."""
    run = prepare(spark, folder, "upsert_restart_after_failure")
    try:
        run_upsert(spark, run, interrupt_after=steps)
    except Exception as exc:
        if "interrupted" not in str(exc):
            raise
    run_upsert(spark, run)
    return scan(spark, run.target)


def rate_limited_upsert_catchup(spark: SparkSession, folder: str, files_per_batch: int = 50) -> DataFrame:
    """Catch up from the curated table in several capped run-once batches."""
    run = prepare(spark, folder, "rate_limited_upsert_catchup")
    run_upsert(spark, run, max_files_per_trigger=files_per_batch)
    return scan(spark, run.target)


def stream_upsert_continuous(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous upsert from the curated stream, one merge per micro-batch."""
    run = prepare(spark, folder, "stream_upsert_continuous")
    q = start_upsert(
        spark,
        stream(spark, run.curated, 50),
        run.target,
        run.checkpoint("continuous"),
        name="continuous",
        trigger="5 seconds",
    )
    run_until_caught_up([q])
    return scan(spark, run.target)


def hourly_upsert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Final state after applying the curated rows hour batch by hour batch."""
    return merged_hourly(inputs.order_state(spark, folder), inputs.curated(spark, folder))


def merged_hourly(table: DataFrame, curated: DataFrame) -> DataFrame:
    """``table`` after the hourly upserts of ``curated``.

    Equivalent to merging each ingest-hour batch in ascending order, in one
    pass: a non-NULL id ends with its newest row of the latest hour holding
    it; each hour contributes its newest NULL-id row; other rows stay.
    """
    hour_first = list(INGEST_HOUR) + ["timestamp", "membership", "order_value", "order_owner"]
    # NULL ids are grouped per hour batch; non-NULL ids across all batches.
    group = F.when(F.col("order_id").isNull(), F.concat_ws("/", *INGEST_HOUR))
    winners = latest_per_key(curated.withColumn("__nullgroup", group), ["order_id", "__nullgroup"], hour_first)
    winners = winners.drop("__nullgroup").select(*STATE_COLUMNS)
    return merge_rows(table, winners)


def bootstrap_processed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the empty current-state table if absent; an existing one is left as it is."""
    root = new_run_dir(spark, "bootstrap_processed_table")
    spec = state_table(f"{root}/processed")
    write(inputs.order_state(spark, folder), spec, mode="errorifexists")
    create_empty_if_absent(spark, spec)
    return scan(spark, spec)


def published(spark: SparkSession, folder: str, name: str, *, register: bool = True) -> tuple[StateRun, str]:
    """Run-once upsert, manifests of the touched partitions, then a synced catalog table."""
    run = prepare(spark, folder, name)
    write_manifests(spark, run.target)
    run_upsert(
        spark,
        run,
        on_batch=lambda r: write_manifests(spark, run.target, partitions=r.replaced, removed=r.removed),
    )
    table = f"{SERVING_NAMESPACE}.processed_{uuid.uuid4().hex[:12]}"
    if register:
        catalog.create_namespace(spark, SERVING_NAMESPACE, f"{run.root}/catalog")
        catalog.serve(spark, table, run.target)
    return run, table


def publish_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly publish job; returns every row selected through the catalog table."""
    _, table = published(spark, folder, "publish_processed")
    return catalog.select_all(spark, table)


def register_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Serving namespace and external table over the upserted table, all partitions registered."""
    return publish_processed(spark, folder)


def serving_id_value(spark: SparkSession, folder: str) -> DataFrame:
    """Order id and value of every current order, read through the serving table."""
    _, table = published(spark, folder, "serving_id_value")
    return spark.sql(f"SELECT order_id, order_value FROM {table}")


def serving_value_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders, total and mean value per stored tier spelling."""
    _, table = published(spark, folder, "serving_value_by_tier")
    return spark.sql(
        f"SELECT membership, count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS total_value, "
        f"avg(order_value) AS avg_value FROM {table} GROUP BY membership"
    )


def serving_narrow_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table served through a narrow declaration: no tier, owner as VARCHAR(20)."""
    run, _ = published(spark, folder, "serving_narrow_table", register=False)
    table = f"{SERVING_NAMESPACE}.processed_narrow_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, SERVING_NAMESPACE, f"{run.root}/catalog")
    narrow = {c: f"`{c}`" for c in ("order_id", "order_owner", "order_value", "timestamp", *INGEST_HOUR)}
    catalog.serve(spark, table, run.target, columns=narrow | {"order_owner": "CAST(left(order_owner, 20) AS VARCHAR(20))"})
    return catalog.select_all(spark, table)


def view_all_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted table as a temporary view, every row selected."""
    run = upserted(spark, folder, "view_all_processed")
    return catalog.sql_over_view(scan(spark, run.target), f"processed_{uuid.uuid4().hex[:12]}")


def add_one_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Register only the partition holding the most rows and read it."""
    run = upserted(spark, folder, "add_one_partition")
    table = f"{SERVING_NAMESPACE}.processed_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, SERVING_NAMESPACE, f"{run.root}/catalog")
    biggest = (
        scan(spark, run.target)
        .groupBy(*INGEST_HOUR)
        .count()
        .orderBy(F.col("count").desc(), *[F.col(c).asc() for c in INGEST_HOUR])
        .first()
    )
    chosen = [tuple(biggest[c] for c in INGEST_HOUR)] if biggest else []
    catalog.serve(spark, table, run.target, partitions=chosen)
    return catalog.select_all(spark, table)


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted table read only through its manifests."""
    run, _ = published(spark, folder, "manifest_scan", register=False)
    return read_through_manifests(spark, run.target)


def auto_refresh_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition read through manifests refreshed after the upsert's batch."""
    run, _ = published(spark, folder, "auto_refresh_manifests", register=False)
    return read_through_manifests(spark, run.target).groupBy(*INGEST_HOUR).agg(F.count(F.lit(1)).alias("rows"))


def publish_keyed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state rows published as keyed JSON messages, written as a topic export."""
    run = upserted(spark, folder, "publish_keyed_json")
    rows = scan(spark, run.target)
    msgs = encode_keyed_json(rows, ["order_id"], ["order_id", "order_owner", "order_value", "timestamp", "membership"])
    path = f"{run.root}/published/processed_msgs.parquet"
    # Messages of one key land in one topic partition, as a keyed producer does.
    publish_messages(msgs.repartition("msg_key"), path=path)
    return spark.read.schema(MESSAGE).parquet(path).select("msg_key", "payload")

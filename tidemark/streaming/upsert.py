"""Streaming upsert: curated stream -> current-state table.

Every micro-batch is deduplicated to one row per order and merged into the
target with :func:`tidemark.operators.merge.upsert_into_table`.  The merge is
keyed by the streaming query's id, which belongs to its checkpoint, and the
batch id.  A new checkpoint's batches are therefore its own, while a batch replayed after a failure is
skipped if it was applied and finished if it was interrupted mid-swap.  Run
with ``trigger="available-now"`` it is the hourly run-once job.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.enrich import dedup_batch
from tidemark.operators.merge import upsert_into_table
from tidemark.schemas import TableSpec
from tidemark.sources.tables import create_empty_if_absent
from tidemark.streaming.runner import apply_trigger


def start_upsert(
    spark: SparkSession,
    curated: DataFrame,
    target: TableSpec,
    checkpoint: str,
    *,
    name: str = "upsert",
    trigger: str | None = "available-now",
    only_if_newer: bool = False,
    drop_null_keys: bool = False,
    interrupt_after: int | None = None,
    on_batch=None,
) -> StreamingQuery:
    """Start the upsert stream; the target is created empty if absent, never overwritten.

    ``on_batch(report)`` is called after each batch (for example to refresh the
    touched partitions' manifests), also after one that was applied before a
    failure: what follows the merge may not have been done then.
    """
    create_empty_if_absent(spark, target)

    started: Future[StreamingQuery] = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("order_id IS NOT NULL") if drop_null_keys else batch
        report = upsert_into_table(
            spark,
            target,
            dedup_batch(rows),
            applied_id=f"{started.result().id}-{batch_id}",
            only_if_newer=only_if_newer,
            interrupt_after=interrupt_after,
        )
        if on_batch is not None:
            on_batch(report)

    writer = (
        curated.writeStream.foreachBatch(apply)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    query = apply_trigger(writer, trigger).start()
    started.set_result(query)
    return query

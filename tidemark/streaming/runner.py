"""Starting and supervising streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import few_listing_tasks, settings


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``"available-now"``, ``"once"`` or a processing-time interval such as ``"60 seconds"``."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


# Input bytes per state partition when a stateful query is sized from its input.
BYTES_PER_STATE_PARTITION = 128 * 1024 * 1024


def state_partitions_for(spark: SparkSession, input_bytes: int) -> int:
    """State partitions for a new stateful query reading about ``input_bytes``.

    One per 128 MiB, at least the cluster's default parallelism and at most
    the session's shuffle partitions.  The count is fixed for the lifetime of
    the query's checkpoint, so it is chosen once, from the input at hand.
    """
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = min(ceiling, spark.sparkContext.defaultParallelism)
    wanted = -(-input_bytes // BYTES_PER_STATE_PARTITION)
    return max(floor, min(ceiling, wanted))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_partitions(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str | None,
    partitions: int | None,
    rocksdb: bool = False,
):
    """Start ``writer``; ``partitions`` fixes the state/shuffle partitions of a new query.

    A query copies the session's settings when it starts and keeps the number
    of state partitions in its checkpoint for good, so it must be chosen for
    the data the query will see, before its first start.  ``rocksdb`` keeps
    state in RocksDB on executor disk instead of the JVM heap, for large
    join state.
    """
    values = few_listing_tasks(spark)
    if partitions is not None:
        values["spark.sql.shuffle.partitions"] = str(partitions)
    if rocksdb:
        values["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    with settings(spark, values):
        return writer.start(path) if path else writer.start()


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query ends; the first failure stops the others and is raised."""
    pending = list(queries)
    try:
        while pending:
            done = [q for q in pending if not q.isActive]
            for q in done:
                pending.remove(q)
                if q.exception() is not None:
                    raise q.exception()
            if pending:
                pending[0].awaitTermination(1 if timeout_s is None else min(1, timeout_s))
    except BaseException:
        for q in pending:
            if q.isActive:
                q.stop()
        raise


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """For continuously triggered queries: process everything available, then stop."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()

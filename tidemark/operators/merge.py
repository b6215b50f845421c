"""Keyed upsert (MERGE) of a batch into a current-state table.

Semantics, per key of the deduplicated batch (one row per key):

* a target row with the same non-NULL key is replaced in every column,
  partition columns included, so a row can move between partitions;
* a batch row whose key matches nothing is inserted;
* target rows whose key is absent from the batch are kept;
* NULL keys never match: a NULL-key batch row is always inserted and NULL-key
  target rows always stay;
* nothing is ever deleted.

``only_if_newer`` limits replacement to batch rows strictly newer than the
target row (or a target row without a time).

On disk (:func:`upsert_into_table`) only the *affected* partitions are
rewritten: those that receive batch rows and those holding a matched key.
All of them change in one step (:mod:`tidemark.sources.versions`), which also
records the batch, so a replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.maintenance import check_no_log, write_manifests
from tidemark.schemas import TableSpec
from tidemark.sources import versions
from tidemark.sources.tables import conform, scan, write
from tidemark.sources.versions import Report


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str = "order_id",
    *,
    only_if_newer: bool = False,
    ts: str = "timestamp",
) -> DataFrame:
    """The merged table as a DataFrame (``source`` holds at most one row per non-NULL key).

    NULL keys never match.
    """
    cols = target.columns
    source = source.select(*cols)
    # Rows without a key join on a hash of themselves as well, which spreads them.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*cols)).otherwise(F.lit(0))
    target = target.withColumn("__spread", spread)
    if not only_if_newer:
        # Target rows of keys not in the batch, plus the whole batch.  Only the
        # batch's keys travel to the target side, so a small batch is
        # broadcast and the target is not shuffled.
        replaced = source.where(F.col(key).isNotNull()).select(key, F.lit(0).cast("long").alias("__spread"))
        return target.join(replaced, [key, "__spread"], "left_anti").select(*cols).unionByName(source)
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], "__spread", F.lit(True).alias("__t"))
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols], spread.alias("__s_spread"), F.lit(True).alias("__s"))
    same = (F.col(f"__t_{key}") == F.col(f"__s_{key}")) & (F.col("__spread") == F.col("__s_spread"))
    newer = F.col(f"__s_{ts}").isNotNull() & (
        F.col(f"__t_{ts}").isNull() | (F.col(f"__s_{ts}") > F.col(f"__t_{ts}"))
    )
    use_source = F.col("__s").isNotNull() & (F.col("__t").isNull() | newer)
    return t.join(s, same, "full_outer").select(
        *[F.when(use_source, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in cols]
    )


def merge_actions(target: DataFrame, source: DataFrame, key: str = "order_id") -> DataFrame:
    """Each non-NULL key of target or batch: ``updated``, ``inserted`` or ``kept``."""
    t = target.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("__t", F.lit(True))
    s = source.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("__s", F.lit(True))
    j = t.join(s, key, "full_outer")
    action = (
        F.when(F.col("__t").isNotNull() & F.col("__s").isNotNull(), "updated")
        .when(F.col("__s").isNotNull(), "inserted")
        .otherwise("kept")
    )
    return j.select(F.col(key), action.alias("action"))


def partition_changes(before: DataFrame, after: DataFrame, partition_by: list[str]) -> DataFrame:
    """Per partition: rows before and after and whether it was created, removed or changed.

    ``changed`` means a different multiset of rows; both directions of
    ``exceptAll`` are exact multiset differences with NULL-safe equality.
    """
    counts_b = before.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows_before"))
    counts_a = after.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows_after"))
    diff = (
        before.exceptAll(after)
        .unionByName(after.exceptAll(before))
        .select(*partition_by)
        .distinct()
        .withColumn("__diff", F.lit(True))
    )
    j = counts_b.join(counts_a, partition_by, "full_outer").join(diff, partition_by, "left")
    status = (
        F.when(F.col("rows_before").isNull(), "created")
        .when(F.col("rows_after").isNull(), "removed")
        .when(F.col("__diff").isNotNull(), "changed")
        .otherwise("same")
    )
    return j.select(
        *partition_by,
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
        status.alias("status"),
    )


def upsert_into_table(
    spark: SparkSession,
    spec: TableSpec,
    batch: DataFrame,
    *,
    applied_id: str,
    key: str = "order_id",
    only_if_newer: bool = False,
    ts: str = "timestamp",
    interrupt_after: int | None = None,
    refresh_manifests: bool = False,
) -> Report:
    """Merge an already deduplicated ``batch`` into the table at ``spec.path``.

    ``applied_id`` names the batch (for a stream: query id and batch id).
    ``interrupt_after`` raises after that many steps, for recovery drills.  See :func:`rewrite_partitions` for replays and manifests.
    """
    parts = list(spec.partition_by)
    src = conform(batch, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch_keys = src.select(key).where(F.col(key).isNotNull())
        return rewrite_partitions(
            spark,
            spec,
            lambda table: _partitions_of(table, batch_keys, parts).union(src.select(*parts)),
            lambda old: merge_rows(old, src, key, only_if_newer=only_if_newer, ts=ts),
            applied_id=applied_id,
            operation="merge",
            interrupt_after=interrupt_after,
            refresh_manifests=refresh_manifests,
        )
    finally:
        src.unpersist()


def _partitions_of(table: DataFrame, keys: DataFrame, parts: list[str]) -> DataFrame:
    """Partition values of the rows whose key is in ``keys``; reads no other columns."""
    (key,) = keys.columns
    return table.select(key, *parts).join(keys, key, "left_semi").select(*parts)


def delete_from_table(
    spark: SparkSession, spec: TableSpec, keys: DataFrame, *, applied_id: str, refresh_manifests: bool = False
) -> Report:
    """Delete all rows whose key is in ``keys`` (one column); NULL keys match nothing."""
    (key,) = keys.columns
    return rewrite_partitions(
        spark,
        spec,
        lambda table: _partitions_of(table, keys, list(spec.partition_by)),
        lambda old: old.join(keys, key, "left_anti"),
        applied_id=applied_id,
        operation="delete",
        refresh_manifests=refresh_manifests,
    )


def correct_table(
    spark: SparkSession, spec: TableSpec, corrections: DataFrame, *, applied_id: str, refresh_manifests: bool = False
) -> Report:
    """Add and remove whole rows; ``corrections`` has an ``action`` and the table's columns.

    Each ``remove`` takes away one equal row, however many there are.
    """

    def corrected(old: DataFrame) -> DataFrame:
        removed, added = (corrections.where(F.col("action") == a).select(*spec.columns) for a in ("remove", "add"))
        return old.exceptAll(removed).unionByName(added)

    return rewrite_partitions(
        spark,
        spec,
        lambda _: corrections.select(*spec.partition_by),
        corrected,
        applied_id=applied_id,
        operation="correct",
        refresh_manifests=refresh_manifests,
    )


def rewrite_partitions(
    spark: SparkSession,
    spec: TableSpec,
    touched: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], DataFrame],
    *,
    applied_id: str,
    operation: str,
    interrupt_after: int | None = None,
    refresh_manifests: bool = False,
) -> Report:
    """Replace the rows of some partitions by ``change`` of them, once per ``applied_id``.

    ``touched`` takes the table and gives the partition values of those to rewrite.

    An operation already applied is skipped, so a replay never inserts a row
    without a key twice, but its manifests are refreshed again.  Only the list
    of touched partitions reaches the driver.  ``refresh_manifests`` rewrites
    the manifests of replaced partitions and removes those of emptied ones.
    """
    if not spec.partition_by:
        raise ValueError("whole partitions are rewritten; the table must be partitioned")
    check_no_log(spec.format)
    report = versions.applied(spark, spec.path, applied_id)
    if report is None:
        versions.settle(spark, spec)
        table = scan(spark, spec)
        affected = [tuple(r) for r in touched(table).distinct().collect()]

        def write_rows(path: str) -> None:
            write(change(table.where(versions.partition_in(spec.partition_by, affected))), spec, mode="errorifexists", path=path)

        note = {"operation": operation, "data_change": True}
        report = versions.replace_partitions(
            spark, spec, applied_id, affected, write_rows, note=note, interrupt_after=interrupt_after
        )
    else:
        versions.settle(spark, spec)
    if refresh_manifests:
        write_manifests(spark, spec, partitions=report.replaced, removed=report.removed)
    return report

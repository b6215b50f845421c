"""What a sequence of merges does to a table, without running them one by one.

Batches hold rows of the table and are told apart by some of its columns, such
as the ingest hour.  Merged in ascending order, each batch replaces the rows of
its keys, so a row lasts from its own batch to the next one with its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key


def _successors(table: DataFrame, merged: DataFrame, key: str, batch_by: Sequence[str], order_by: Sequence[str]):
    """Keyed table rows and batch rows with ``began`` (NULL: held from the start), and a key's window, newest first."""
    newest = latest_per_key(merged.select(*table.columns), [key, *batch_by], order_by)
    keyed = table.where(F.col(key).isNotNull())
    rows = newest.withColumn("began", F.struct(*batch_by)).unionByName(keyed, allowMissingColumns=True)
    # A row without a key replaces nothing and is never replaced: it is alone in its window.
    alone = F.when(F.col(key).isNull(), F.col("began"))
    return rows, Window.partitionBy(key, alone).orderBy(F.col("began").desc_nulls_last())


def _replaced_by(line) -> Column:
    # Several rows of the table can share a key; the first batch replaces them all.
    return F.min("began").over(line.rowsBetween(Window.unboundedPreceding, -1))


def row_versions(
    table: DataFrame, merged: DataFrame, *, key: str, batch_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Every row the table ever holds, with the batches that ``began`` and ``ended`` it.

    Both are structs of ``batch_by``.  ``began`` is NULL for rows held from the
    start, ``ended`` for rows that stay.  ``order_by`` picks a batch's row for a
    key, greatest first.
    """
    rows, line = _successors(table, merged, key, batch_by, order_by)
    versions = rows.withColumn("ended", _replaced_by(line))
    return versions.unionByName(table.where(F.col(key).isNull()), allowMissingColumns=True)


def change_feed(
    table: DataFrame, merged: DataFrame, *, key: str, batch_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rows that each batch inserts or replaces: ``batch``, ``change_type`` and the table's columns.

    ``change_type`` is ``insert``, ``update_before`` for each replaced row or
    ``update_after`` for the row in its place.  A key whose only row is replaced
    by an equal one is left out.
    """
    rows, line = _successors(table, merged, key, batch_by, order_by)
    row = F.struct(*table.columns)
    held = F.col("began").isNull()
    first, last = F.lag(held).over(line) == F.lit(False), F.lead(held).over(line).isNull()
    only_older = F.lead(held).over(line) & F.lead(held, 2).over(line).isNull()
    unchanged = F.when(held, first & last & row.eqNullSafe(F.lag(row).over(line))).otherwise(
        only_older & row.eqNullSafe(F.lead(row).over(line))
    )
    changes = F.array(
        F.struct(F.col("began").alias("batch"), F.when(last, "insert").otherwise("update_after").alias("change_type")),
        F.struct(_replaced_by(line).alias("batch"), F.lit("update_before").alias("change_type")),
    )
    # A replaced batch row still ends: only the step between the two equal rows is no change.
    steps = rows.select("*", unchanged.alias("__same"), changes.alias("__changes")).select(
        *table.columns, "__same", "began", F.explode("__changes").alias("__change")
    )
    same = F.coalesce("__same", F.lit(False)) & (
        F.col("began").isNull() | (F.col("__change.change_type") != "update_before")
    )
    return steps.where(F.col("__change.batch").isNotNull() & ~same).select("__change.*", *table.columns)


def write_amplification(versions: DataFrame, *, partition_by: Sequence[str], file: Column) -> DataFrame:
    """Per batch, the rows changed and the rows of the partitions and files they lie in.

    ``versions`` comes from :func:`row_versions`; ``file`` tells a partition's
    files apart.  ``partition_rows`` and ``file_rows`` are what a rewrite of the
    touched partitions, or files, writes.  Equal rows that come and go cancel out.
    """
    columns = [c for c in versions.columns if c not in ("began", "ended")]
    moves = F.array(
        F.struct(F.col("began").alias("batch"), F.lit(1).alias("rows")),
        F.struct(F.col("ended").alias("batch"), F.lit(-1).alias("rows")),
    )
    moved = versions.select(*columns, F.inline(moves)).where("batch IS NOT NULL OR rows = 1")
    net = moved.groupBy("batch", *columns).agg(F.sum("rows").alias("rows"))
    # Each row counts for its file and, as file NULL, for its partition.
    units = net.select("batch", "rows", *partition_by, F.explode(F.array(file, F.lit(None))).alias("file"))
    steps = units.groupBy("batch", *partition_by, "file").agg(
        F.sum("rows").alias("__growth"),
        F.sum(F.greatest("rows", F.lit(0))).alias("__gained"),
        F.count_if(F.col("rows") != 0).alias("__touched"),
    )
    so_far = Window.partitionBy(*partition_by, "file").orderBy(F.col("batch").asc_nulls_first())
    held = steps.withColumn("__held", F.sum("__growth").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))

    def total(value: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(value)).otherwise(0))

    whole, touched = F.col("file").isNull(), F.col("__touched") > 0
    sums = held.where("batch IS NOT NULL").groupBy("batch").agg(
        total("__gained", whole).alias("rows_changed"),
        total("__held", whole & touched).alias("partition_rows"),
        total("__held", ~whole & touched).alias("file_rows"),
    )
    changed = F.nullif("rows_changed", F.lit(0))
    return sums.select(
        "batch.*",
        "rows_changed",
        "partition_rows",
        "file_rows",
        (F.col("partition_rows") / changed).alias("partition_factor"),
        (F.col("file_rows") / changed).alias("file_factor"),
    )


def undo_corrections(
    table: DataFrame, merged: DataFrame, faulty: Column, *, key: str, batch_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Whole rows to ``remove`` from and ``add`` to the table after all merges, so that the ``faulty`` ones never were.

    ``table`` is as before the first merge, ``merged`` all batches.  Only orders that
    a faulty batch touched are worked out again.
    """
    bad = F.coalesce(faulty, F.lit(False))
    touched = merged.where(bad).select(F.col(key).alias("__key")).distinct()
    before, batches = (rows.join(touched, F.col(key).eqNullSafe(F.col("__key")), "left_semi") for rows in (table, merged))
    order = {"key": key, "batch_by": batch_by, "order_by": order_by}

    def left(rows: DataFrame) -> DataFrame:
        return row_versions(before, rows, **order).where("ended IS NULL").select(*table.columns)

    with_all, without = left(batches), left(batches.where(~bad))
    parts = (("remove", with_all.exceptAll(without)), ("add", without.exceptAll(with_all)))
    first, second = (rows.select(F.lit(action).alias("action"), "*") for action, rows in parts)
    return first.unionByName(second)

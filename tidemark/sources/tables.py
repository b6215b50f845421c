"""Reading and writing path-addressed, partitioned tables.

Reads always pass the table's schema: inference would turn partition values
such as ``"03"`` into integers.  Columns come back in the spec's order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.schemas import TableSpec
from tidemark.session import few_listing_tasks, settings
from tidemark.sources.versions import current_parts


def scan(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Current contents of a table; partition filters prune directories."""
    parts = [rows.select(*spec.columns) for rows in current_parts(spark, spec)]
    return reduce(DataFrame.unionByName, parts)


def stream(spark: SparkSession, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's existing rows, then each later append."""
    reader = spark.readStream.schema(spec.schema).format(spec.format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with settings(spark, few_listing_tasks(spark)):  # loading lists the whole table once
        return reader.load(spec.path).select(*spec.columns)


def conform(df: DataFrame, spec: TableSpec, *further: str) -> DataFrame:
    """Select and cast ``df``'s columns by name into the spec's schema; ``further`` columns stay as they are."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields], *further)


def write(df: DataFrame, spec: TableSpec, mode: str = "append", path: str | None = None) -> None:
    """Batch write, one directory level per partition column.

    Rows are first clustered by the partition columns with a REBALANCE hint,
    so each partition is written by few tasks (few, larger files) while
    adaptive execution still splits a hot partition over several tasks
    instead of giving it to one.
    """
    out = conform(df, spec)
    if spec.partition_by:
        out = out.hint("rebalance", *spec.partition_by)
    (
        out.write.mode(mode)
        .format(spec.format)
        .partitionBy(*spec.partition_by)
        .save(path or spec.path)
    )


def clustered(df: DataFrame, spec: TableSpec, files: int | None = None) -> DataFrame:
    """Rows of a stream dealt by partition, so that a micro-batch writes few files to each.

    Adaptive execution gives a busy partition as many tasks as its rows need, and
    quiet ones share a task.  It doesn't work on streams with state; for those,
    ``files`` says how many tasks write a partition.
    """
    if files is None:
        return df.hint("rebalance", *spec.partition_by)
    return df.repartition(*[F.col(c) for c in spec.partition_by], F.pmod(F.xxhash64(*df.columns), F.lit(files)))


def holds_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` already holds a table (files or a completed empty write)."""
    return fs.exists(spark, path) and bool(fs.list_names(spark, path))


def create_empty_if_absent(spark: SparkSession, spec: TableSpec) -> bool:
    """Create a zero-row table at ``spec.path`` unless one is there.

    Never overwrites: an existing table is left exactly as it is.  Returns
    True when the table was created.
    """
    if holds_table(spark, spec.path):
        return False
    empty = spark.createDataFrame([], spec.schema)
    empty.write.mode("errorifexists").format(spec.format).partitionBy(*spec.partition_by).save(
        spec.path
    )
    return True

"""Compaction jobs over the raw order table and over a whole lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.maintenance import compact, compact_into
from tidemark.plans.publish import prepare, run_upsert
from tidemark.plans.streams import ingest_into
from tidemark.schemas import INGEST_HOUR, STATE_COLUMNS, TableSpec
from tidemark.session import new_run_id
from tidemark.sources.tables import scan
from tidemark.sources.versions import Interrupted

DEFAULT_PREDICATE = "year = '24' AND month = '03' AND day = '10'"


def compact_table(spark: SparkSession, spec: TableSpec, num_files: int = 10) -> DataFrame:
    """Compact a batch-written table in place and read it back."""
    compact(spark, spec, num_files=num_files)
    return scan(spark, spec)


def compact_where(
    spark: SparkSession, spec: TableSpec, predicate: str = DEFAULT_PREDICATE, num_files: int = 10
) -> DataFrame:
    """Compact the partitions matching ``predicate`` in place; returns the whole table."""
    compact(spark, spec, num_files=num_files, where=predicate)
    return scan(spark, spec)


def compact_stream_table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The stream-written raw order table compacted into a separate destination."""
    root, specs = ingest_into(spark, folder, ["order"], "compact_stream_table_copy")
    copy = compact_into(spark, specs["order"], f"{root}/compacted/raw/order")
    return scan(spark, copy)


def maintain_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all tables of a lake; rows and files of each partition as readers find them afterwards."""
    root, _ = ingest_into(spark, folder, ["order", "member"], "maintain_lake")
    run_upsert(spark, prepare(spark, folder, "maintain_lake", root))
    served = jobs.maintain_job(spark, root, new_run_id("lake").replace("-", "_"))

    def partitions(name: str, rows: DataFrame) -> DataFrame:
        by = ("order_owner",) if name == "raw/member" else INGEST_HOUR
        values = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in (*INGEST_HOUR, "order_owner")]
        return (
            rows.select(F.lit(name).alias("table_name"), *values, F.input_file_name().alias("__file"))
            .groupBy("table_name", *INGEST_HOUR, "order_owner")
            .agg(F.count("*").alias("row_count"), F.countDistinct("__file").alias("file_count"))
        )

    return reduce(DataFrame.unionByName, [partitions(*table) for table in served.items()])


#: A table and after how many steps on it a maintenance run stops.
KILLS = (("raw/member", 1), ("processed", 3), ("processed", 1))


def recover_killed_maintenance(spark: SparkSession, folder: str, kills: Sequence[tuple[str, int]] = KILLS) -> DataFrame:
    """All rows that readers find after maintenance runs were stopped midway and the next hourly upsert ran.

    A further maintenance run completes the compaction.
    """
    root, _ = ingest_into(spark, folder, ["order", "member"], "recover_killed_maintenance")
    run = prepare(spark, folder, "recover_killed_maintenance", root)
    namespace = new_run_id("lake").replace("-", "_")
    for table, steps in kills:
        try:
            jobs.maintain_job(spark, root, namespace, interrupt={table: steps})
        except Interrupted:
            continue
    run_upsert(spark, run)
    tables = {name: rows.withColumn("table_name", F.lit(name)) for name, rows in jobs.read_lake(spark, root, namespace).items()}
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables.values())
    return everything.select("table_name", *STATE_COLUMNS)

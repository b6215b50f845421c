"""Jobs over the lake tables' commit logs and the serving catalog's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import commit_log as log
from tidemark.operators.manifest_files import write_manifest_files
from tidemark.schemas import INGEST_HOUR
from tidemark.session import new_run_dir, table_path
from tidemark.sources.commit_log import read_file_actions

SERVED_TABLE_SUFFIXES = ("/curated", "/processed")


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_file_actions(spark, table_path(folder, "file_actions"))


def live_file_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's live data files after replaying its commit log."""
    return log.live_files(_actions(spark, folder)).drop("part")


def expired_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files removed over a week before their table's last commit, to delete from storage."""
    return log.expired_files(_actions(spark, folder))


def generate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests of every partition of every table, written under a fresh lake root."""
    entries = log.manifest_entries(log.live_files(_actions(spark, folder)))
    root = new_run_dir(spark, "generate_manifests")
    write_manifest_files(spark, entries, root)
    return entries


def compaction_plan_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: live files and bytes and the file count for ~1 GiB files."""
    return log.compaction_plan(log.live_files(_actions(spark, folder)))


def small_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: live files, bytes, small files (<128 MiB or unknown) and partitions."""
    return log.small_file_report(log.live_files(_actions(spark, folder)))


def commit_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: commits, adds, removes, rewrite-only commits, bytes added, last commit."""
    return log.commit_summary(_actions(spark, folder))


def _served(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for suffix in SERVED_TABLE_SUFFIXES:
        cond = cond | F.col("table_path").endswith(suffix)
    return df.where(cond)


def _part_columns() -> list:
    return [F.col(f"part.{c}").alias(c) for c in INGEST_HOUR]


def partition_sync(live: DataFrame, registered: DataFrame) -> DataFrame:
    """Partitions to add (live, unregistered) and drop (registered, no live file)."""
    have = _served(live).select("table_path", *_part_columns()).distinct()
    reg = _served(registered).select("table_path", *_part_columns()).distinct()
    adds = have.subtract(reg).withColumn("action", F.lit("add"))
    drops = reg.subtract(have).withColumn("action", F.lit("drop"))
    return adds.unionByName(drops)


def apply_partition_sync(registered: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog's partition list after applying ``changes``."""
    key = ["table_path", *INGEST_HOUR]
    flat = registered.select("table_path", *_part_columns(), "location", "registered_at")
    drops = changes.where(F.col("action") == "drop").select(*key)
    kept = flat.join(drops, [flat[c].eqNullSafe(drops[c]) for c in key], "left_anti")
    adds = changes.where(F.col("action") == "add").select(
        *key,
        F.concat_ws(
            "/",
            F.col("table_path"),
            F.lit("_symlink_format_manifest"),
            *[F.concat(F.lit(f"{c}="), F.col(c)) for c in INGEST_HOUR],
        ).alias("location"),
        F.current_timestamp().alias("registered_at"),
    )
    out = kept.unionByName(adds)
    return out.select(
        "table_path",
        F.struct(*[F.col(c) for c in INGEST_HOUR], F.lit(None).cast("string").alias("order_owner")).alias("part"),
        "location",
        "registered_at",
    )


def repair_catalog_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions to add and to drop so the catalog matches the live files; the
    synced partition list is written and a second sync against it is empty."""
    live = log.live_files(_actions(spark, folder))
    registered = spark.read.parquet(table_path(folder, "catalog_partitions"))
    changes = partition_sync(live, registered)
    synced = apply_partition_sync(registered, changes)
    synced.write.mode("errorifexists").parquet(f"{new_run_dir(spark, 'catalog_partitions')}/catalog_partitions")
    return changes

"""Replaying commit logs: live files, manifests, audits and compaction plans.

A file of a table is live when the action at its highest version is an add;
a remove in the same version as an add wins.  Replay is one aggregation per
(table, file), partial on the map side, so it scales with the log and never
gathers a table's log in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.commit_log import distinct_actions

SMALL_FILE_BYTES = 128 * 1024 * 1024
TARGET_FILE_BYTES = 1 << 30


def partition_dir(file_path) -> F.Column:
    """A file's partition directory: its path up to the last '/' ('' at the root)."""
    return F.regexp_extract(file_path, r"^(.*)/[^/]*$", 1)


def live_files(actions: DataFrame) -> DataFrame:
    """One row per live file: table_path, file_path, size_bytes, num_records, version, part."""
    # Ordering (version, is_remove): at equal versions the remove sorts last.
    # Actions that the log holds twice don't change a maximum.
    latest = actions.groupBy("table_path", "file_path").agg(
        F.max(
            F.struct(
                F.col("version"),
                (F.col("action") == "remove").alias("is_remove"),
                F.col("action"),
                F.col("size_bytes"),
                F.col("num_records"),
                F.col("part"),
            )
        ).alias("last")
    )
    return latest.where(F.col("last.action") == "add").select(
        "table_path",
        "file_path",
        F.col("last.size_bytes").alias("size_bytes"),
        F.col("last.num_records").alias("num_records"),
        F.col("last.version").alias("version"),
        F.col("last.part").alias("part"),
    )


def expired_files(actions: DataFrame, retention_hours: int = 168) -> DataFrame:
    """Files removed at least ``retention_hours`` before their table's last commit.

    Returns (table_path, file_path, removed_at, size_bytes); the size is that
    of the latest add, or else of the remove.  Their data can be deleted: no
    reader of a version inside the retention time needs it.
    """
    files = actions.groupBy("table_path", "file_path").agg(
        F.max(F.struct("version", (F.col("action") == "remove").alias("removed"), "commit_ts", "size_bytes")).alias("last"),
        F.max(F.when(F.col("action") == "add", F.struct("version", "size_bytes"))).alias("added"),
    )
    tables = actions.groupBy("table_path").agg(F.max("commit_ts").alias("newest"))
    limit = F.col("newest") - F.make_dt_interval(hours=F.lit(retention_hours))
    return (
        files.where("last.removed")
        .join(tables, "table_path")
        .where(F.col("last.commit_ts") <= limit)
        .select(
            "table_path",
            "file_path",
            F.col("last.commit_ts").alias("removed_at"),
            F.coalesce("added.size_bytes", "last.size_bytes").alias("size_bytes"),
        )
    )


def url_decode(path) -> F.Column:
    """Decode %XX escapes as UTF-8 bytes; '+' stays a plus sign.

    A path with a malformed escape is kept as stored rather than failing.
    """
    return F.coalesce(F.try_url_decode(F.regexp_replace(path, r"\+", "%2B")), path)


def manifest_entries(live: DataFrame) -> DataFrame:
    """Per table and partition directory: the sorted, decoded paths of its live files."""
    rows = live.select(
        "table_path",
        partition_dir(F.col("file_path")).alias("partition_dir"),
        F.concat_ws("/", F.col("table_path"), url_decode(F.col("file_path"))).alias("path"),
    )
    grouped = rows.groupBy("table_path", "partition_dir").agg(
        F.array_sort(F.collect_list("path")).alias("files")
    )
    manifest_dir = F.concat(F.col("table_path"), F.lit("/_symlink_format_manifest/"), F.col("partition_dir"))
    return grouped.select(
        "table_path",
        manifest_dir.alias("manifest_dir"),
        "files",
        F.size("files").cast("int").alias("file_count"),
    )


def compaction_plan(live: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Files each partition should be rewritten into, aiming at ``target_bytes`` per file."""
    g = live.groupBy("table_path", partition_dir(F.col("file_path")).alias("partition_dir")).agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("long").alias("live_bytes"),
    )
    target = F.greatest(F.lit(1), F.ceil(F.col("live_bytes") / F.lit(target_bytes))).cast("long")
    return g.select(
        "table_path",
        "partition_dir",
        "live_files",
        "live_bytes",
        target.alias("target_files"),
        (F.col("live_files") > target).alias("needs_compaction"),
    )


def small_file_report(live: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    return live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("long").alias("live_bytes"),
        F.count(
            F.when(F.col("size_bytes").isNull() | (F.col("size_bytes") < small_bytes), 1)
        ).alias("small_files"),
        F.countDistinct(partition_dir(F.col("file_path"))).alias("partitions"),
    )


def commit_summary(actions: DataFrame) -> DataFrame:
    """Per table: commits, adds, removes, rewrite-only commits, bytes added, last commit."""
    acts = distinct_actions(actions)
    per_version = acts.groupBy("table_path", "version").agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("removes"),
        F.bool_and(~F.col("data_change")).alias("rewrite_only"),
        F.sum(F.when(F.col("action") == "add", F.coalesce(F.col("size_bytes"), F.lit(0)))).alias(
            "bytes_added"
        ),
        F.max("commit_ts").alias("commit_ts"),
    )
    return per_version.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum("adds").cast("long").alias("adds"),
        F.sum("removes").cast("long").alias("removes"),
        F.count(F.when(F.col("rewrite_only"), 1)).alias("rewrite_commits"),
        F.coalesce(F.sum("bytes_added"), F.lit(0)).cast("long").alias("bytes_added"),
        F.max("commit_ts").alias("last_commit"),
    )

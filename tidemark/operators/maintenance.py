"""Table maintenance: compaction and symlink manifests.

Compaction rewrites a table's (or some partitions') rows into fewer files
without changing them.  Each partition gets as many files as its size calls for,
numbered in advance: a large partition is written by one task per file, and small
partitions share tasks.  Readers change from the old files to the new ones in one
step (:mod:`tidemark.sources.versions`); the log says ``data_change: false``.

A table written by a streaming file sink keeps its list of committed files
in ``_spark_metadata``; rewriting its files in place would make readers of
that log lose rows, and streams tailing it would see every row again.  Such
tables keep their files.  A compacted copy grows with them, and a view serves it
together with the rows that have landed since.

Manifests list, per partition, the data files an external SQL engine should
read, one path per line under ``<table>/_symlink_format_manifest/``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import catalog, fs
from tidemark.operators.commit_log import url_decode
from tidemark.schemas import INGEST_HOUR, TableSpec
from tidemark.sources import versions
from tidemark.sources.tables import conform, scan

MANIFEST_DIR = "_symlink_format_manifest"
GIB = 1 << 30
#: A copy's partition is rewritten when it consists of this many runs' files.
MOST_RUNS = 5


def check_no_log(table_format: str) -> None:
    """Refuse formats whose own log names the live files; replacing files behind it would damage them."""
    if table_format.lower() in ("delta", "iceberg", "hudi"):
        raise ValueError(f"{table_format} tables keep their own log: use the format's MERGE and compaction")


def is_stream_written(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_spark_metadata")


def check_partition_predicate(spark: SparkSession, spec: TableSpec, predicate: str) -> None:
    """Refuse predicates that read data columns: a replace-where on them would
    drop the rows it filters out of the rewritten partitions."""
    probe = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in spec.partition_by))
    try:
        probe.where(predicate).schema
    except Exception as exc:
        raise ValueError(
            f"compaction predicate must use only partition columns {spec.partition_by}: {predicate!r}"
        ) from exc


#: Rows per file aimed at when no size in bytes is given.
ROWS_PER_FILE = 1_000_000


def _loads(spark: SparkSession, spec: TableSpec, rows: DataFrame, target_bytes: int | None, where: str | None) -> DataFrame:
    """Each partition's size in files, as a fraction: from its files' bytes, or from its rows."""
    if target_bytes:
        load = F.sum("file_size") / F.lit(target_bytes)
        return versions.files(spark, spec, where).groupBy(*spec.partition_by).agg(load.alias("load"))
    return rows.groupBy(*spec.partition_by).agg((F.count("*") / F.lit(ROWS_PER_FILE)).alias("load"))


def _write_compacted(rows: DataFrame, spec: TableSpec, path: str, loads: DataFrame, most: int | None = None) -> None:
    """Write ``rows`` with ceil(load) files for each partition, ``most`` at the most.

    A partition of several files has a task for each.  The others fill tasks up to
    the size of a file, but all of the cluster's cores get some.
    """
    spark = rows.sparkSession
    parts = [F.col(c) for c in spec.partition_by]
    wanted = F.greatest(F.lit(1), F.ceil("load"))
    sizes = loads.withColumn("__files", (F.least(F.lit(most), wanted) if most else wanted).cast("int"))
    total = sizes.agg(F.count("*").alias("partitions"), F.sum(F.when(F.col("__files") > 1, F.col("__files"))).alias("own")).first()
    own, share = total.own or 0, spark.sparkContext.defaultParallelism / max(1, total.partitions)
    # One row for each partition: their places in order are a running sum over metadata.
    before = Window.orderBy("__several", *parts).rowsBetween(Window.unboundedPreceding, -1)
    several = F.col("__files") > 1
    weight = F.when(several, F.col("__files")).otherwise(F.greatest(F.col("load"), F.lit(share)))
    placed = sizes.withColumn("__several", ~several).withColumn("__first", F.coalesce(F.floor(F.sum(weight).over(before)), F.lit(0)))
    places = placed.select(*[c.alias(f"__p{i}") for i, c in enumerate(parts)], "__files", "__first")
    same = [c.eqNullSafe(F.col(f"__p{i}")) for i, c in enumerate(parts)]
    number = F.col("__first") + F.pmod(F.col("__spread"), F.col("__files"))
    tasks = own + spark.sparkContext.defaultParallelism + int(sizes.agg(F.sum(F.when(~several, F.col("load")))).first()[0] or 0) + 1
    (
        rows.join(F.broadcast(places), same, "left")
        .repartitionById(tasks, F.coalesce(number, F.lit(0)).cast("int"))
        .select(*spec.columns)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 0)
        .format(spec.format)
        .partitionBy(*spec.partition_by)
        .save(path)
    )


def _spreadable(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows with a number that spreads them evenly, equal rows too: their place in their file."""
    place = F.xxhash64("_metadata.file_name", F.expr("_metadata.row_index") if spec.format == "parquet" else F.struct(*spec.columns))
    spread = rows.select(*spec.columns, place.alias("__spread"))
    return conform(spread, spec, "__spread")


def compact(
    spark: SparkSession,
    spec: TableSpec,
    *,
    num_files: int = 10,
    where: str | None = None,
    op_id: str | None = None,
    target_bytes: int | None = None,
    refresh_manifests: bool = False,
    interrupt_after: int | None = None,
) -> versions.Report:
    """Rewrite the table in place into few files per partition.

    ``where`` limits the rewrite to partitions matching a predicate on
    partition columns; other partitions' files are not touched.  With
    ``target_bytes`` each partition gets files of about that size, such as
    1 GiB; otherwise file counts follow row counts, up to ``num_files``.
    ``refresh_manifests`` rewrites the manifests of the compacted partitions,
    whose file names changed.  ``interrupt_after`` raises after that many steps,
    for recovery drills.
    """
    if is_stream_written(spark, spec.path):
        raise ValueError(
            f"{spec.path} is written by a stream (it has _spark_metadata); "
            "compact it into a separate destination with compact_into"
        )
    check_no_log(spec.format)
    if where:
        check_partition_predicate(spark, spec, where)
    op_id = op_id or f"compact-{uuid.uuid4().hex[:12]}"
    report = versions.applied(spark, spec.path, op_id)
    versions.settle(spark, spec)
    if report is None:
        parts = [_spreadable(rows.where(where) if where else rows, spec) for rows in versions.current_parts(spark, spec)]
        rows = reduce(DataFrame.unionByName, parts)
        loads = _loads(spark, spec, rows, target_bytes, where).persist()
        partitions = [tuple(r) for r in loads.select(*spec.partition_by).collect()]
        report = versions.replace_partitions(
            spark,
            spec,
            op_id,
            partitions,
            lambda path: _write_compacted(rows, spec, path, loads, None if target_bytes else num_files),
            note={"operation": "compact", "data_change": False, "where": where},
            interrupt_after=interrupt_after,
        )
        loads.unpersist()
    if refresh_manifests:
        write_manifests(spark, spec, partitions=report.replaced, removed=report.removed)
    return report


def compact_into(
    spark: SparkSession, spec: TableSpec, dest: str, *, num_files: int = 10, where: str | None = None
) -> TableSpec:
    """Compacted copy of a table (for tables a stream writes or tails); the source is untouched."""
    if where:
        check_partition_predicate(spark, spec, where)
    if dest.rstrip("/") == spec.path.rstrip("/"):
        raise ValueError("destination must differ from the source table")
    rows = reduce(DataFrame.unionByName, [_spreadable(r.where(where) if where else r, spec) for r in versions.current_parts(spark, spec)])
    _write_compacted(rows, spec, dest, _loads(spark, spec, rows, None, where), num_files)
    return TableSpec(dest, spec.schema, spec.partition_by, spec.format)


def _landed_since(note: dict) -> Column:
    """Whether a row's file was not there yet when a copy with this note was made.

    Batches are appended one after another, so later files have later times.
    Those of the very last instant are told apart by name.
    """
    if "until" not in note:
        return F.lit(True)
    return F.expr(catalog.landed_since(note["until"], note["names"]))


def compact_appended(
    spark: SparkSession, spec: TableSpec, dest: str, *, target_bytes: int = GIB, interrupt_after: int | None = None
) -> TableSpec:
    """Bring the compacted copy at ``dest`` of an append-only table up to date; the table stays as it is.

    Only files that landed since the last run are read.  A partition made of
    :data:`MOST_RUNS` runs is then rewritten.  Which files the copy covers is
    recorded in the same step that shows their rows.
    """
    copy = TableSpec(dest, spec.schema, spec.partition_by, spec.format)
    versions.settle(spark, copy)
    fs.mkdirs(spark, dest)
    before = versions.latest(spark, dest)
    covered = before.note if before else {}
    listed = spark.read.schema(spec.schema).format(spec.format).load(spec.path)  # one listing for all that follows
    later = listed.where(_landed_since(covered))
    file = later.select("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("at"), *spec.partition_by)
    found = file.distinct().persist()
    newest = found.agg(F.max("at")).first()[0]
    if newest is not None:
        names = [r.file_path for r in found.where(F.col("at") == newest).select("file_path").distinct().collect()]
        names += covered["names"] if covered.get("until") == newest else []
        loads = found.groupBy(*spec.partition_by).agg((F.sum("file_size") / F.lit(target_bytes)).alias("load"))
        partitions = [tuple(r) for r in loads.select(*spec.partition_by).collect()]
        versions.replace_partitions(
            spark,
            copy,
            f"append-{uuid.uuid4().hex[:12]}",
            partitions,
            lambda path: _write_compacted(_spreadable(later, spec), spec, path, loads),
            note={"operation": "append", "data_change": False, "until": newest, "names": names},
            add=True,
            interrupt_after=interrupt_after,
        )
    found.unpersist()
    version = versions.latest(spark, dest)
    runs = Counter(values for held in version.folders.values() for values in held) if version else {}
    if crowded := [values for values, count in runs.items() if count >= MOST_RUNS]:
        _rewrite_whole(spark, copy, crowded, target_bytes, version.note)
    return copy


def _rewrite_whole(spark: SparkSession, copy: TableSpec, partitions: list[tuple], target_bytes: int, note: dict) -> None:
    chosen = versions.partition_in(copy.partition_by, partitions)
    rows = reduce(DataFrame.unionByName, [_spreadable(r.where(chosen), copy) for r in versions.current_parts(spark, copy)])
    loads = versions.files(spark, copy).where(chosen).groupBy(*copy.partition_by).agg((F.sum("file_size") / F.lit(target_bytes)).alias("load"))
    versions.replace_partitions(
        spark, copy, f"compact-{uuid.uuid4().hex[:12]}", partitions,
        lambda path: _write_compacted(rows, copy, path, loads), note=note | {"operation": "compact"},
    )


def serve_compacted(
    spark: SparkSession, spec: TableSpec, view: str, dest: str, *, target_bytes: int = GIB, interrupt_after: int | None = None
) -> None:
    """Let ``view`` read an append-only table from its compacted copy at ``dest``, and later appends from the table.

    The table itself stays as it is, so streams that write or tail it see no
    change.  Readers of the view switch to the new state of the copy at once.
    Partitions that batch jobs add to a table without a stream's log show once
    registered for ``<view>_appended``.  Spark remembers a table's files: a session
    that has read the view before sees later ones after ``REFRESH TABLE <view>_appended``.
    """
    copy = compact_appended(spark, spec, dest, target_bytes=target_bytes, interrupt_after=interrupt_after)
    version = versions.latest(spark, dest)
    appended = f"{view}_appended"
    catalog.register_external_table(spark, appended, spec)
    if not is_stream_written(spark, spec.path):
        catalog.repair_partitions(spark, appended)
    # For a stream's table SQL infers the partition columns' types and reads hour 03 as 3.
    as_text = {c: f"CAST(`{c}` AS STRING)" for c in spec.partition_by}
    as_text |= {c: f"lpad({as_text[c]}, 2, '0')" for c in INGEST_HOUR if c in as_text}
    columns = ", ".join(as_text.get(c, f"`{c}`") for c in spec.columns)
    note = version.note if version else {}
    later = catalog.landed_since(note["until"], note["names"]) if note else "true"
    catalog.serve(spark, view, copy, f"SELECT {columns} FROM {catalog.quoted(appended)} WHERE {later}")


def files_per_partition(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Data files per partition, found from the files' own metadata."""
    return versions.files(spark, spec).groupBy(*spec.partition_by).agg(F.count(F.lit(1)).alias("files"))


def write_manifests(
    spark: SparkSession,
    spec: TableSpec,
    *,
    partitions: list[tuple] | None = None,
    removed: list[tuple] | None = None,
) -> str:
    """Write the table's manifests; returns the manifest root.

    With ``partitions`` only those partitions' manifests are rewritten
    (dynamic partition overwrite); ``removed`` partitions lose theirs.  Without
    it every manifest is regenerated.  File paths come from the distinct
    ``_metadata.file_path`` of the live rows, URL-decoded so they reopen.
    """
    root = f"{spec.path}/{MANIFEST_DIR}"
    listed = versions.files(spark, spec)
    if partitions is not None:
        if not partitions:
            _remove_manifests(spark, spec, root, removed or [])
            return root
        listed = listed.where(versions.partition_in(spec.partition_by, partitions))
    entries = listed.select(url_decode(F.col("file_path")).alias("path"), *spec.partition_by)
    writer = entries.hint("rebalance", *spec.partition_by).write.partitionBy(*spec.partition_by)
    if partitions is not None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("overwrite")
    writer.text(root)
    _remove_manifests(spark, spec, root, removed or [])
    return root


def _remove_manifests(spark: SparkSession, spec: TableSpec, root: str, removed: list[tuple]) -> None:
    for place in versions.partition_dirs(spark, spec.partition_by, removed).values():
        levels = place.split("/")
        if fs.exists(spark, f"{root}/{'/'.join(levels)}"):
            fs.delete(spark, f"{root}/{'/'.join(levels)}")
        while levels := levels[:-1]:  # directories left empty
            path = f"{root}/{'/'.join(levels)}"
            if fs.exists(spark, path) and not fs.list_names(spark, path):
                fs.delete(spark, path)


def manifest_scan(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read only the data files the manifests list, as an external engine would.

    Partition values are parsed from the directories of the listed paths and
    kept as strings.  The list of paths is metadata; it is gathered to plan
    the scan like any file listing.
    """
    root = f"{spec.path}/{MANIFEST_DIR}"
    listed = [r.value for r in spark.read.text(root).select("value").distinct().collect()]
    rows = spark.createDataFrame([], spec.schema)
    rewritten = versions.data_path(spec.path)
    for base, inside in ((rewritten, True), (spec.path, False)):
        paths = [p for p in listed if (f"/{versions.FOLDER}=" in p) == inside]
        if paths:
            found = spark.read.schema(spec.schema).option("basePath", base).format(spec.format).load(paths)
            rows = rows.unionByName(found.select(*spec.columns))
    return rows

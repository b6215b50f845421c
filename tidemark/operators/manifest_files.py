"""Writing symlink manifests at the paths a commit log names.

Each manifest is one text file, ``<root>/<manifest_dir>/manifest``, with one
data-file path per line.  A row holds one partition's file list, so that one
task writes each file in full, and a task writes many files.
Files are written with Arrow's filesystem layer, which reaches the same
shared storage as the executors (local paths, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs

MANIFEST_FILE = "manifest"


def _arrow_uri(spark: SparkSession, root: str) -> str:
    """The folder as Spark resolves it (default file system included), in the form that Arrow reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    for scheme, known in (("file:/", "file:///"), ("s3a://", "s3://"), ("s3n://", "s3://")):
        if uri.startswith(scheme) and not uri.startswith("file://"):
            return known + uri[len(scheme) :]
    return uri


def _writer(root: str):
    def write_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            for manifest_dir, paths in zip(pdf["manifest_dir"], pdf["files"], strict=True):
                target_dir = f"{base}/{manifest_dir}"
                filesystem.create_dir(target_dir, recursive=True)
                with filesystem.open_output_stream(f"{target_dir}/{MANIFEST_FILE}") as out:
                    out.write(("\n".join(paths) + "\n").encode("utf-8"))
            yield pdf[["manifest_dir"]]

    return write_all


def write_manifest_files(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Write one manifest per ``manifest_dir`` from (table_path, manifest_dir, files) rows.

    Returns (manifest_dir, written) per manifest.  Manifests under ``root``
    that are not rewritten are removed, since their partitions hold no live
    file any more; a new ``root`` has none, so it isn't listed.
    """
    renewed = fs.exists(spark, root)
    lines = F.array_sort(F.flatten(F.collect_list("files"))).alias("files")
    manifests = entries.where(F.size("files") > 0).groupBy("manifest_dir").agg(lines)
    written = manifests.mapInPandas(_writer(_arrow_uri(spark, root)), "manifest_dir string")
    if renewed:
        # Running the write returns only the list of manifest directories.
        _remove_stale(spark, root, {r.manifest_dir for r in written.collect()})
    else:
        written.write.format("noop").mode("overwrite").save()
    return entries.select("manifest_dir", F.col("file_count").cast("long").alias("written"))


def _remove_stale(spark: SparkSession, root: str, keep: set[str]) -> None:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    hfs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not hfs.exists(base):
        return
    qualified = hfs.makeQualified(base).toString().rstrip("/")
    it = hfs.listFiles(base, True)
    stale = []
    while it.hasNext():
        status = it.next()
        path = status.getPath()
        if path.getName() != MANIFEST_FILE or "_symlink_format_manifest" not in path.toString():
            continue
        rel = path.getParent().toString()[len(qualified) + 1 :]
        if rel not in keep:
            stale.append(path.getParent().toString())
    for d in stale:
        fs.delete(spark, d)

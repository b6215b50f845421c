"""Small metadata operations on table directories through Hadoop's FileSystem.

Going through the JVM's FileSystem keeps these calls valid on any storage the
cluster reads (HDFS, object stores, local disk).  Only directory and marker
operations live here; data is always read and written by Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or plan file, replacing it if present."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of visible Parquet files directly inside ``path``."""
    return sum(
        1 for n in list_names(spark, path) if not n.startswith(("_", ".")) and n.endswith(".parquet")
    )


class Handle:
    """One FileSystem client for many metadata calls under a root.

    The client is safe to use from several driver threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def move(self, src: str, dst: str) -> None:
        """Move ``src`` to the new path ``dst``, unless ``src`` is gone."""
        s, d = self._path(src), self._path(dst)
        if self._fs.exists(s):
            self._fs.mkdirs(d.getParent())
            if not self._fs.rename(s, d):
                raise OSError(f"could not move {src} to {dst}")


def set_mtime(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(millis), -1)


def size_of(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a file or a folder)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())

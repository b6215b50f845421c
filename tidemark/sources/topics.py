"""Message topics, read in batch or as streams.

A topic reaches the lake either straight from the broker (``format="kafka"``)
or as files a sink connector exported (``format="parquet"``, one row per
delivered message with the columns of :data:`tidemark.schemas.MESSAGE`).
Both readers return the same five columns, so everything downstream is
shared.  Only the message value is decoded later; the key is kept for audits.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import MESSAGE

MESSAGE_KEY = ("topic_partition", "msg_offset")


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """All exported messages of one topic, as delivered (copies included)."""
    return spark.read.schema(MESSAGE).parquet(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset).

    A connector can deliver the same message twice; such rows are identical,
    so keeping any one of them is exact.  Producer retries carry other offsets
    and stay separate messages.
    """
    return messages.dropDuplicates(list(MESSAGE_KEY))


def _split_file_path(path: str) -> tuple[str, str | None]:
    # File streams need a directory; a single export file is read through a
    # glob filter on its parent.
    if path.rstrip("/").endswith(".parquet"):
        return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))
    return path, None


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    max_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of one topic's messages, in arrival order.

    ``format="kafka"`` subscribes with ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, security settings...) from the earliest offset, tolerating
    expired offsets; ``max_per_trigger`` caps offsets per micro-batch.  For
    exported files ``max_per_trigger`` caps files per micro-batch, and files
    are taken in the order they were written.
    """
    options = dict(options or {})
    if format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .options(**options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
        )
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    folder, glob = _split_file_path(path)
    reader = spark.readStream.schema(MESSAGE).format(format).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(folder)


def publish_messages(
    messages: DataFrame,
    *,
    format: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``msg_key`` / ``payload`` rows (see ``encode_keyed_json``).

    ``format="kafka"`` sends them to ``topic`` with ``options`` such as
    ``kafka.bootstrap.servers``; otherwise they are appended as a topic
    export at ``path`` with the message columns, readable by
    :func:`read_topic_export` and :func:`message_stream`.
    """
    options = dict(options or {})
    if format == "kafka":
        out = messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"))
        out.write.format("kafka").option("topic", topic).options(**options).save()
        return
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    export = messages.select(
        F.spark_partition_id().alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        "msg_key",
        "payload",
        F.current_timestamp().alias("broker_ts"),
    )
    export.write.mode("append").format(format).options(**options).save(path)

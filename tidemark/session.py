"""Where jobs keep their working state.

Jobs that write tables, checkpoints or staging directories put them under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory).  A machine-local temporary folder would be
invisible to other executors and lost with its host, so there is no fallback:
a session without a checkpoint directory is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a block; a stream started in it keeps them."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def few_listing_tasks(spark: SparkSession) -> dict[str, str]:
    """Settings that list many small files with a few tasks a core.

    Spark's own ones give a task to each file, which takes longer than reading it.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return {name: str(min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism))}


def new_run_id(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{shared_root(spark)}/tidemark/{new_run_id(name)}"


def table_path(folder: str, name: str) -> str:
    """Path of a named input table in a folder of Parquet exports."""
    return f"{folder.rstrip('/')}/{name}.parquet"

"""Reading a lake table's commit log as add/remove file actions.

The log is one row per action: ``version, commit_ts, action ('add' or
'remove'), table_path, file_path, part, size_bytes, num_records,
data_change``.  Log readers may see some actions twice; identical rows are
one action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_file_actions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Identical repeated rows count once (rows equal in these four are copies)."""
    return actions.dropDuplicates(["table_path", "file_path", "version", "action"])

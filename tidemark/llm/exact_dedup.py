"""Exact de-duplication of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import any_row
from tidemark.llm.text import ascii_lower, whole_text


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are the same when they are equal after lower-casing A-Z; NULL counts
    as the empty text.  Of each group the largest id stays.  Groups form on a
    128-bit content hash together with the text itself, so that equal hashes of
    different texts never meet; each task first folds its own copies, so that a
    text repeated in many rows is shuffled once a task.  Rows that repeat the
    surviving id are all marked kept.  NULL ids stay only in groups without
    other ids.  Other columns are ignored.
    """
    text = ascii_lower(whole_text(text_column))
    rows = documents.select(F.col(id_column).alias("_id"), text.alias("_text")).withColumn("_hash", F.md5("_text"))
    groups = (
        rows.groupBy("_hash", "_text")
        .agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
        .join(groups, ["_hash", "text_sha256"])
        .select(
            F.col("_id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, with all its columns, also if the surviving id is repeated.

    Groups form on the hash and the text itself, as in :func:`exact_copies`.
    """
    row, order = any_row(documents)
    text = ascii_lower(whole_text(text_column))
    groups = documents.groupBy(F.md5(text).alias("_hash"), text.alias("_text"))
    kept = groups.agg(F.max_by(row, F.struct(id_column, order)).alias("_row"))
    return kept.select("_row.*")

"""Picking whole rows, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def rows_with_ids(documents: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The documents whose id is among ``ids``, NULL included, with all their columns."""
    kept = unused_name(documents, "_kept_id")
    found = ids.select(F.col(id_column).alias(kept)).distinct()
    return documents.join(found, F.col(id_column).eqNullSafe(F.col(kept)), "left_semi")


def any_row(documents: DataFrame) -> tuple[Column, Column]:
    """The whole row as a struct, and a number that orders rows which differ."""
    plain = [c for c, kind in documents.dtypes if "map<" not in kind and "variant" not in kind]
    return F.struct(*map(documents.__getitem__, documents.columns)), F.xxhash64(*map(documents.__getitem__, plain))

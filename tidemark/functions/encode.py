"""Encoding rows as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _wire_value(df: DataFrame, name: str) -> Column:
    # Times travel as epoch milliseconds, the producers' wire format.
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_millis(F.col(name).cast("timestamp")).alias(name)
    return F.col(name)


def encode_keyed_json(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Rows to ``msg_key`` / ``payload`` JSON strings.

    The key holds ``key_cols``; the payload holds ``value_cols`` (default: all
    columns).  NULL fields are omitted from both objects, as ``to_json`` does.
    """
    value_cols = list(value_cols) if value_cols is not None else list(df.columns)
    key = F.to_json(F.struct(*[_wire_value(df, c) for c in key_cols]))
    payload = F.to_json(F.struct(*[_wire_value(df, c) for c in value_cols]))
    return df.select(key.alias("msg_key"), payload.alias("payload"))

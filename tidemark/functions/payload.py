"""Decoding JSON message payloads into typed columns.

``from_json`` in permissive mode gives exactly the tolerance the ingest wants:
a field that is missing, null or of the wrong JSON type becomes NULL while
the other fields survive, extra fields are ignored, and a payload that is not
one JSON object (NULL, empty, truncated, an array, ``null``, plain text, an
object with text after it) yields NULL in every field.  Integer fields reject JSON strings, fractions and values
beyond 32 bits; string fields take any other JSON value as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest magnitude of an epoch value whose microseconds fit in 64 bits, less
# two days, so that join windows can be added.
_MAX_EPOCH_SECONDS = 9_223_372_036_854 - 2 * 86_400
_MAX_EPOCH_MILLIS = 1000 * _MAX_EPOCH_SECONDS


def payload_to_string(value: Column) -> Column:
    """A message value as text (binary payloads from a broker are UTF-8)."""
    return value.cast("string")


def decode_payload(payload: Column, wire_schema: T.StructType) -> Column:
    """Parse a payload against its wire schema; returns a struct column.

    The parser ignores what follows the first value, so the payload is read as
    the content of an array, which must have one element.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(wire_schema), strict)
    # The lambda names the parsed value; naming it twice outside would parse the payload twice.
    only = F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def epoch_to_timestamp(value: Column, unit: str = "ms") -> Column:
    """Epoch integer to TIMESTAMP.

    ``unit="ms"`` reads the wire integer as milliseconds, which is what the
    producers send.  ``unit="s"`` reads it as seconds, which is what a plain
    TIMESTAMP field of a JSON schema would do.  Values whose microseconds
    would overflow become NULL instead of failing the batch.
    """
    if unit == "ms":
        return F.when(
            value.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(value)
        )
    if unit == "s":
        return F.when(
            value.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(value)
        )
    raise ValueError(f"unknown epoch unit {unit!r}; use 'ms' or 's'")

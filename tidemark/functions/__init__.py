"""Column expressions: payload decoding, time conversion, partition values, encoding."""

from tidemark.functions.encode import encode_keyed_json
from tidemark.functions.payload import decode_payload, epoch_to_timestamp, payload_to_string
from tidemark.functions.time import hour_start, ingest_hour_values, plus_interval

__all__ = [
    "decode_payload",
    "encode_keyed_json",
    "epoch_to_timestamp",
    "hour_start",
    "ingest_hour_values",
    "payload_to_string",
    "plus_interval",
]

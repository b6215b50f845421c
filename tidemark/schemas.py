"""Schemas and table descriptions of the order/membership lakehouse.

Every data column is nullable: a message field that is missing or does not
fit its type becomes NULL instead of failing the pipeline.  Partition values
are strings (two-digit ``"03"`` must never turn into the integer 3), so every
read passes an explicit schema instead of inferring one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Partition columns of the ingest-hour layout, in directory order.
INGEST_HOUR = ("year", "month", "day", "hour")

# One exported topic message (a sink connector's row of a topic).
MESSAGE = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# Payload fields as they travel on the wire: times are epoch integers.
ORDER_WIRE = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("order_owner", T.StringType()),
        T.StructField("order_value", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
MEMBER_WIRE = T.StructType(
    [
        T.StructField("order_owner", T.StringType()),
        T.StructField("membership", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

ORDER_FIELDS = ("order_id", "order_owner", "order_value", "timestamp")
MEMBER_FIELDS = ("order_owner", "membership", "timestamp")
# Columns of the curated and current-state tables, data columns first.
STATE_FIELDS = ORDER_FIELDS + ("membership",)
STATE_COLUMNS = STATE_FIELDS + INGEST_HOUR
RAW_ORDER_COLUMNS = ORDER_FIELDS + INGEST_HOUR
# Partition column of the raw member table with grouped owners.
OWNER_GROUP = "owner_group"
RAW_MEMBER_COLUMNS = ("membership", "timestamp", "order_owner")


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


ORDER = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("order_owner", T.StringType()),
        T.StructField("order_value", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RAW_ORDER = T.StructType(ORDER.fields + _strings(INGEST_HOUR))
RAW_MEMBER = T.StructType(
    [
        T.StructField("membership", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("order_owner", T.StringType()),
    ]
)
STATE = T.StructType(
    ORDER.fields + [T.StructField("membership", T.StringType())] + _strings(INGEST_HOUR)
)


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how it is laid out.

    ``schema`` lists data columns followed by partition columns, which is the
    order in which Spark reads a partitioned directory back.
    """

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    format: str = "parquet"

    @property
    def data_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name not in self.partition_by)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


def raw_order_table(path: str) -> TableSpec:
    return TableSpec(path, RAW_ORDER, INGEST_HOUR)


def raw_member_table(path: str) -> TableSpec:
    return TableSpec(path, RAW_MEMBER, ("order_owner",))


def grouped_member_table(path: str) -> TableSpec:
    """The raw member table with a folder for each group of owners instead of each owner.

    An append to :func:`raw_member_table` writes a file for every owner that it has.  With
    tens of thousands of owners, writing, listing and reading those files takes nearly all
    of the time.  Here their number stays the same, and an owner's rows are still in one folder.
    """
    return TableSpec(path, T.StructType(RAW_MEMBER.fields + _strings([OWNER_GROUP])), (OWNER_GROUP,))


def state_table(path: str) -> TableSpec:
    """The curated table and the current-state (processed) table share this layout."""
    return TableSpec(path, STATE, INGEST_HOUR)

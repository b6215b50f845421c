"""Serving tables in the session catalog.

External SQL readers see the current-state table as a catalog table declared
over files it does not own.  Partitions must be registered to be visible;
``repair_partitions`` discovers them and drops registrations whose
directories are gone.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import fs
from tidemark.schemas import TableSpec


def quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def column_ddl(schema: T.StructType, overrides: Mapping[str, str] | None = None) -> str:
    overrides = overrides or {}
    return ", ".join(
        f"`{f.name}` {overrides.get(f.name, f.dataType.simpleString())}" for f in schema.fields
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    spec: TableSpec,
    *,
    columns: list[str] | None = None,
    types: Mapping[str, str] | None = None,
    partition_order: tuple[str, ...] | None = None,
) -> None:
    """Declare a partitioned table over existing files, if absent.

    ``columns`` narrows the declaration (partition columns are always kept);
    ``types`` overrides column types, such as ``{"order_owner": "varchar(20)"}``.
    No partition is registered yet.
    """
    keep = [f for f in spec.schema.fields if columns is None or f.name in columns or f.name in spec.partition_by]
    data = [f for f in keep if f.name not in spec.partition_by]
    parts = [f for f in keep if f.name in spec.partition_by]
    if partition_order:
        parts.sort(key=lambda f: partition_order.index(f.name))
    schema = T.StructType(data + parts)
    partitioned = (
        f" PARTITIONED BY ({', '.join(f'`{p}`' for p in spec.partition_by)})" if spec.partition_by else ""
    )


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Register every partition directory present and drop those that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {quoted(name)} SYNC PARTITIONS")


#: Partitions registered by one statement.
AT_ONCE = 500


def registered_partitions(spark: SparkSession, name: str) -> list[str]:
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()]


def select_all(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def sql_over_view(df: DataFrame, view: str, sql: str | None = None) -> DataFrame:
    """Expose ``df`` as a temporary view and run ``sql`` (default: every row)."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql or f"SELECT * FROM `{view}`")

"""Partitions replaced in one step: stops at any point, readers in between, growing copies."""

import datetime as dt
from collections import Counter

import pytest

from tidemark import fs
from tidemark.operators.maintenance import compact
from tidemark.operators.merge import delete_from_table
from tidemark.schemas import STATE, state_table
from tidemark.sources.tables import scan, write

NOON = dt.datetime(2022, 3, 15, 12, tzinfo=dt.timezone.utc)


def _row(key, value, hour):
    return (key, "shop", value, NOON, "Gold", "22", "03", "15", hour)


def _table(spark, path, rows=40):
    spec = state_table(path)
    frame = spark.createDataFrame([_row(i, i, f"{i % 4:02d}") for i in range(rows)], STATE)
    frame.repartition(4).write.partitionBy(*spec.partition_by).parquet(path)
    return spec


def _rows(frame):
    return Counter((r.order_id, r.order_value, r.hour) for r in frame.collect())


def test_plain_appends_to_a_compacted_partition_show(spark, scratch):
    spec = _table(spark, f"{scratch}/t", rows=4)
    compact(spark, spec)
    write(spark.createDataFrame([_row(9, 9, "01")], STATE), spec)
    assert _rows(scan(spark, spec))[9, 9, "01"] == 1
    delete_from_table(spark, spec, spark.createDataFrame([(9,), (1,)], "order_id int"), applied_id="d")
    assert sorted(k for k, _, _ in _rows(scan(spark, spec))) == [0, 2, 3]

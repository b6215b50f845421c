"""Compaction, manifests and serving tables on disk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.operators.maintenance import compact, compact_into, files_per_partition, manifest_scan, write_manifests
from tidemark.schemas import RAW_ORDER, raw_order_table
from tidemark.sources.tables import scan

UTC = dt.timezone.utc


def _fragmented(spark, spec, files=40):
    rows = [
        (i, f"owner {i % 3}", i, dt.datetime(2022, 3, 15, 5, tzinfo=UTC), yy, "03", "15", "05")
        for yy in ("22", "23")
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, RAW_ORDER).repartition(files)
    df.write.partitionBy(*spec.partition_by).parquet(spec.path)


def _files(spark, spec, year):
    return files_per_partition(spark, spec).where(F.col("year") == year).first().files


def test_compact_where_rewrites_only_matching_partitions(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec)
    before = sorted(r for r in scan(spark, spec).collect())
    untouched = sorted(fs.list_names(spark, f"{spec.path}/year=23/month=03/day=15/hour=05"))
    assert _files(spark, spec, "22") > 10
    compact(spark, spec, where="year = '22'")
    assert _files(spark, spec, "22") <= 10
    assert sorted(fs.list_names(spark, f"{spec.path}/year=23/month=03/day=15/hour=05")) == untouched
    assert sorted(r for r in scan(spark, spec).collect()) == before


def test_compaction_refuses_data_column_predicates(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec, files=2)
    with pytest.raises(ValueError):
        compact(spark, spec, where="order_value > 3")


def test_stream_written_table_is_compacted_into_a_copy(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec, files=2)
    fs.mkdirs(spark, f"{spec.path}/_spark_metadata")
    with pytest.raises(ValueError):
        compact(spark, spec)
    copy = compact_into(spark, spec, f"{scratch}/copy")
    assert scan(spark, copy).count() == scan(spark, spec).count()


def test_manifest_scan_ignores_unlisted_files(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec, files=2)
    write_manifests(spark, spec)
    stray = spark.createDataFrame([(9999, "stray", 1, None)], "order_id int, order_owner string, order_value int, timestamp timestamp")
    stray.write.mode("append").parquet(f"{spec.path}/year=22/month=03/day=15/hour=05")
    assert scan(spark, spec).count() == 801
    rows = manifest_scan(spark, spec)
    assert rows.count() == 800
    assert rows.where(F.col("year") == "22").count() == 400


def test_compaction_by_target_size(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec)
    before = sorted(r for r in scan(spark, spec).collect())
    compact(spark, spec, target_bytes=1 << 30)
    assert _files(spark, spec, "22") == 1 and _files(spark, spec, "23") == 1
    assert sorted(r for r in scan(spark, spec).collect()) == before


def test_compaction_refreshes_manifests(spark, scratch):
    spec = raw_order_table(f"{scratch}/raw/order")
    _fragmented(spark, spec)
    write_manifests(spark, spec)
    compact(spark, spec, where="year = '22'", refresh_manifests=True)
    assert manifest_scan(spark, spec).count() == 800

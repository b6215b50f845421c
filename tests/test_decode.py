"""Payload decoding, time units and ingest-hour partition values."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.payload import epoch_to_timestamp
from tidemark.functions.time import ingest_hour_values
from tidemark.operators.decode import decode_members, decode_orders, raw_member_rows

UTC = dt.timezone.utc


def _msgs(spark, payloads):
    rows = [(0, i, None, p, dt.datetime(2022, 3, 15, 5, 0, tzinfo=UTC)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_key string, payload string, broker_ts timestamp")


def test_order_fields_survive_individually(spark):
    # Made-up payloads covering each way a field can be wrong.
    payloads = [
        '{"order_id": 1, "order_owner": "A & B", "order_value": -5, "timestamp": 1647320400123}',
        '{"order_id": "12", "order_owner": 7, "order_value": 1.5, "timestamp": "2022-03-15T05:00:00Z"}',
        '{"order_id": 3000000000, "order_owner": null, "order_value": 3, "extra": "x"}',
        '{"order_id": 2, "order_owner": "b", "order_value": 5, "timestamp": 16473',
        "[1, 2]",
        "null",
        "",
        None,
        "not json",
    ]
    out = decode_orders(_msgs(spark, payloads)).orderBy("msg_offset").collect()
    assert (out[0].order_id, out[0].order_owner, out[0].order_value) == (1, "A & B", -5)
    ts = out[0].timestamp
    assert (ts.year, ts.month, ts.day, ts.microsecond) == (2022, 3, 15, 123000)
    assert (out[1].order_id, out[1].order_owner, out[1].order_value, out[1].timestamp) == (None, "7", None, None)
    assert (out[2].order_id, out[2].order_owner, out[2].order_value) == (None, None, 3)
    for r in out[3:]:
        assert (r.order_id, r.order_owner, r.order_value, r.timestamp) == (None, None, None, None)
    assert len(out) == len(payloads)


def test_epoch_units(spark):
    df = spark.createDataFrame([(1647320400123,), (1647320400,), (9223372036854775807,)], "v long")
    # Years are read in Spark: milliseconds taken as seconds land in year 54171.
    rows = df.select(
        F.year(epoch_to_timestamp(F.col("v"), "ms")).alias("ms"), F.year(epoch_to_timestamp(F.col("v"), "s")).alias("s")
    ).collect()
    assert (rows[0].ms, rows[0].s) == (2022, 54171)
    assert (rows[1].ms, rows[1].s) == (1970, 2022)
    assert rows[2].ms is None and rows[2].s is None


def test_ingest_hour_values_are_padded_strings(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 7, 5, 59, 59, tzinfo=UTC),)], "t timestamp")
    vals = ingest_hour_values(F.col("t"))
    row = df.select(*[vals[c].alias(c) for c in vals]).first()
    assert (row.year, row.month, row.day, row.hour) == ("24", "03", "07", "05")


def test_ingest_hour_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 7, 23, 30, tzinfo=UTC),)], "t timestamp")
    vals = ingest_hour_values(F.col("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(*[vals[c].alias(c) for c in vals]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.day, row.hour) == ("07", "23")


def test_member_owner_empty_reads_as_null(spark):
    payloads = ['{"order_owner": "", "membership": "gold ", "timestamp": 1}', '{"order_owner": " X", "membership": "Platinum"}']
    rows = raw_member_rows(decode_members(_msgs(spark, payloads))).collect()
    assert rows[0].order_owner is None and rows[0].membership == "gold "
    assert rows[1].order_owner == " X" and rows[1].membership == "Platinum" and rows[1].timestamp is None


def test_a_payload_is_parsed_once(spark):
    messages = spark.range(1).selectExpr(
        "0 AS topic_partition", "id AS msg_offset", "CAST(id AS string) AS payload", "timestamp_seconds(id) AS broker_ts"
    )
    for decode in (decode_orders, decode_members):
        assert decode(messages)._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

"""Streaming enrich across runs of one checkpoint, and exactly-once ingest."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tidemark import fs
from tidemark.schemas import  raw_member_table
from tidemark.sources.tables import stream
from tidemark.streaming.runner import await_all

UTC = dt.timezone.utc


def t(hh, mm, ms=0, sign=1):
    return dt.datetime(2022, 3, 15, hh, mm, tzinfo=UTC) + sign * dt.timedelta(milliseconds=ms)


# Made-up orders (id, owner, time) and members (tier id, owner, time), one list per run.
RUNS = [
    (
        [(1, "a", t(5, 0)), (2, "a", t(5, 45)), (3, "a", t(6, 0)), (4, "b", t(6, 0, 1)), (5, "b", t(5, 0, 1, -1)), (6, None, t(5, 10))],
        [("1", "a", t(5, 0)), ("2", "a", t(5, 30)), ("3", "b", t(5, 0)), ("4", None, t(5, 0))],
    ),
    ([(7, "c", t(12, 0))], [("5", "c", t(12, 0)), ("6", "d", t(9, 0)), ("7", "e", t(8, 30))]),
    ([(8, "a", t(5, 50)), (9, "d", t(9, 30)), (10, "e", t(9, 0)), (11, "e", t(9, 0, 1))], []),
]
EXPECTED = [
    {(1, "1"), (2, "1"), (2, "2"), (3, "1"), (3, "2")},
    {(7, "5")},
    {(9, "6"), (11, "7")},
]


def _append(spark, spec, rows, schema):
    if rows:
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy(*spec.partition_by).parquet(spec.path)


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spec = raw_member_table(f"{scratch}/raw/member")
    rows = spark.range(60).select(F.lit("1").alias("membership"), F.timestamp_seconds("id").alias("timestamp"), F.concat(F.lit("o"), "id").alias("order_owner"))
    rows.coalesce(1).write.partitionBy("order_owner").parquet(spec.path)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert stream(spark, spec).columns == list(spec.columns)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("listing")]
    tasks = [tracker.getStageInfo(s).numTasks for j in jobs for s in j.stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(name) == before


def test_published_messages_decode_back(spark, scratch):
    from tidemark.functions.encode import encode_keyed_json
    from tidemark.operators.decode import decode_orders
    from tidemark.sources.topics import publish_messages, read_topic_export

    rows = [(1, 'A & "B"', -3, dt.datetime(2024, 3, 4, 5, 6, 7, 123000, tzinfo=UTC)), (None, "x", None, None)]
    df = spark.createDataFrame(rows, "order_id int, order_owner string, order_value int, timestamp timestamp")
    publish_messages(encode_keyed_json(df, ["order_id"]), path=f"{scratch}/topic")
    back = decode_orders(read_topic_export(spark, f"{scratch}/topic"))
    got = Counter((r.order_id, r.order_owner, r.order_value, r.timestamp) for r in back.collect())
    want = Counter((r.order_id, r.order_owner, r.order_value, r.timestamp) for r in df.collect())
    assert got == want

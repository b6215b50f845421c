"""Change feed, write amplification, deletes, message outcomes and repairs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import duck_rows, rows_of
from tidemark.operators.history import change_feed, row_versions, write_amplification
from tidemark.operators.merge import correct_table, delete_from_table
from tidemark.operators.order_messages import tombstoned_orders
from tidemark.operators.repair import decoded_and_repaired
from tidemark.plans import changes, changes_sql as ref, publish
from tidemark.schemas import MESSAGE, ORDER_WIRE, TableSpec
from tidemark.sources.tables import scan, write

TABLES = ["order_msgs", "member_msgs", "order_state"]
CASES = [
    (changes.upsert_change_feed, ref.CHANGES_PER_HOURLY_UPSERT),
    (changes.merge_write_amplification, ref.WRITE_AMPLIFICATION),
    (changes.apply_order_deletes, ref.STATE_WITHOUT_DELETED_ORDERS),
    (changes.trace_order_messages, ref.MESSAGE_OUTCOMES),
    (changes.replay_quarantined_messages, ref.CURATED_CORRECTIONS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    # Few messages can be repaired: only the larger tables have pairs of them.
    folder = str(data_dir / ("sf0.01" if job is changes.replay_quarantined_messages else "sf0.001"))
    got = rows_of(job(spark, folder))
    assert got and got == duck_rows(folder, sql, TABLES)


def test_following_the_change_feed_gives_the_hourly_upserts_result(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = rows_of(spark.read.parquet(f"{folder}/order_state.parquet"))
    for row, times in rows_of(changes.upsert_change_feed(spark, folder)).items():
        rows[row[2:]] += -times if row[1] == "update_before" else times
    assert +rows == rows_of(publish.hourly_upsert_replay(spark, folder))
    assert min(rows.values()) >= 0


ROWS = "id int, v string, p string"
HOW = {"key": "id", "batch_by": ["p"], "order_by": ["v"]}


def test_changes_of_keys_held_once_or_several_times(spark):
    held = spark.createDataFrame([(1, "a", "1"), (2, "b", "1"), (2, "b", "1"), (3, "c", "0"), (None, "n", "1")], ROWS)
    merged = spark.createDataFrame(
        [(1, "a", "1"), (1, "z", "2"), (2, "b", "1"), (4, "d", "2"), (None, "n", "1"), (None, "m", "1")], ROWS
    )
    got = Counter((r.batch.p, r.change_type, r.id, r.v) for r in change_feed(held, merged, **HOW).collect())
    assert got == Counter(
        {
            # The first batch replaces order 1 by an equal row: no change.
            ("2", "update_before", 1, "a"): 1,
            ("2", "update_after", 1, "z"): 1,
            ("1", "update_before", 2, "b"): 2,
            ("1", "update_after", 2, "b"): 1,
            ("2", "insert", 4, "d"): 1,
            ("1", "insert", None, "n"): 1,
        }
    )
    versions = row_versions(held, merged, **HOW)
    written = write_amplification(versions, partition_by=["p"], file=F.coalesce("id", F.lit(0)))
    assert {r.p: tuple(r)[1:] for r in written.collect()} == {
        # One row comes (no id) and one goes (a copy of 2), of the four then in the partition.
        "1": (1, 4, 3, 4.0, 3.0),
        # Order 1 moves from partition 1, which keeps three rows, to 2, which then holds two.
        "2": (2, 5, 2, 2.5, 1.0),
    }


def test_repairs_read_what_was_meant_and_nothing_else(spark):
    at = dt.datetime(2024, 3, 4)
    sent = {  # made-up payloads, and the order id and time that they mean
        '{"order_id": "-12", "timestamp": 1709510400}': (-12, dt.datetime(2024, 3, 4)),
        '{"order_id": "2147483648", "timestamp": 946684799}': (None, dt.datetime(1970, 1, 11, 22, 58, 4, 799000)),
        '{"order_id": "1 ", "timestamp": "2024-03-04T01:00:00.1234567+01:00"}': (None, dt.datetime(2024, 3, 4, 0, 0, 0, 123456)),
        '{"order_id": 1.0, "timestamp": "2024-03-04T01:00:00"}': (None, None),
        '{"order_id": 7, "timestamp": "1709510400000"}': (7, None),
        '{"order_id": "7"} {}': (None, None),
    }
    messages = spark.createDataFrame([(0, n, None, payload, at) for n, payload in enumerate(sent)], MESSAGE)
    repaired = decoded_and_repaired(messages, ORDER_WIRE).select("repaired.order_id", "repaired.timestamp")
    assert rows_of(repaired) == Counter(sent.values())


def test_only_a_last_message_without_payload_deletes(spark):
    at = dt.datetime(2024, 3, 4)
    key = '{"order_id": %d}'
    rows = [
        (0, 1, key % 1, "{}", at),
        (0, 2, key % 1, None, at),
        (0, 3, key % 2, None, at),
        (0, 4, key % 2, "", at),
        (0, 5, key % 3, "null", at),
        (0, 6, None, None, at),
        (0, 7, '{"order_id": "4"}', None, at),
        (0, 8, "[5]", None, at),
    ]
    assert [r.order_id for r in tombstoned_orders(spark.createDataFrame(rows, MESSAGE)).collect()] == [1]


def test_deletes_and_corrections_remove_emptied_partitions(spark, scratch):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("p", T.StringType())])
    table = TableSpec(f"{scratch}/t", schema, ("p",))
    write(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "b")], schema), table)
    gone = spark.createDataFrame([(1,), (7,), (None,)], "id int")
    report = delete_from_table(spark, table, gone, applied_id="one")
    assert (report.replaced, report.removed) == ([], [("a",)])
    assert delete_from_table(spark, table, gone, applied_id="again").removed == []
    assert rows_of(scan(spark, table)) == {(2, "b"): 2, (None, "b"): 1}
    corrections = spark.createDataFrame([("remove", 2, "b"), ("add", 3, "c")], "action string, id int, p string")
    correct_table(spark, table, corrections, applied_id="two")
    assert rows_of(scan(spark, table)) == {(2, "b"): 1, (None, "b"): 1, (3, "c"): 1}

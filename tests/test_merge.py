"""Deduplication and keyed merge into a partitioned current-state table."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from tidemark import fs
from tidemark.operators.enrich import dedup_batch
from tidemark.operators.merge import merge_actions, partition_changes, upsert_into_table
from tidemark.schemas import STATE, state_table
from tidemark.sources.tables import scan, write

UTC = dt.timezone.utc


def _row(oid, value, hh, mm):
    ts = dt.datetime(2022, 3, 15, hh, mm, tzinfo=UTC)
    return (oid, "shop", value, ts, "Gold", "22", "03", "15", f"{hh:02d}")


TARGET = [_row(1, 100, 5, 0), _row(2, 200, 5, 10), _row(3, 300, 6, 0), _row(4, 400, 7, 30), _row(6, 600, 4, 0)]
BATCH = [
    _row(1, 110, 7, 0),
    _row(1, 120, 7, 10),
    _row(3, 310, 7, 20),
    _row(4, 390, 7, 5),
    _row(5, 500, 7, 40),
    _row(None, 900, 7, 50),
    _row(None, 910, 7, 55),
]


@pytest.fixture
def table(spark, scratch):
    spec = state_table(f"{scratch}/processed")
    write(spark.createDataFrame(TARGET, STATE), spec, mode="errorifexists")
    return spec


def _values(spark, spec):
    return Counter((r.order_id, r.order_value, r.hour) for r in scan(spark, spec).collect())


def _batch(spark):
    return dedup_batch(spark.createDataFrame(BATCH, STATE))


def test_dedup_keeps_newest_per_key_and_one_null_row(spark):
    rows = {(r.order_id, r.order_value) for r in _batch(spark).collect()}
    assert rows == {(1, 120), (3, 310), (4, 390), (5, 500), (None, 910)}


def test_merge_moves_rows_and_removes_emptied_partition(spark, table):
    hour04 = f"{table.path}/year=22/month=03/day=15/hour=04"
    before = sorted(fs.list_names(spark, hour04))
    report = upsert_into_table(spark, table, _batch(spark), applied_id="b0")
    assert _values(spark, table) == Counter(
        {(1, 120, "07"): 1, (2, 200, "05"): 1, (3, 310, "07"): 1, (4, 390, "07"): 1, (5, 500, "07"): 1,
         (6, 600, "04"): 1, (None, 910, "07"): 1}
    )
    assert not fs.exists(spark, f"{table.path}/year=22/month=03/day=15/hour=06")
    assert sorted(fs.list_names(spark, hour04)) == before
    assert ("22", "03", "15", "04") not in report.replaced


def test_applied_batch_is_skipped_and_replay_adds_null_row(spark, table):
    upsert_into_table(spark, table, _batch(spark), applied_id="b0")
    assert upsert_into_table(spark, table, _batch(spark), applied_id="b0").skipped
    assert sum(_values(spark, table).values()) == 7
    upsert_into_table(spark, table, _batch(spark), applied_id="b1")
    assert sum(_values(spark, table).values()) == 8


def test_interrupted_swap_resumes_to_the_same_table(spark, table, scratch):
    clean = state_table(f"{scratch}/clean")
    write(spark.createDataFrame(TARGET, STATE), clean, mode="errorifexists")
    upsert_into_table(spark, clean, _batch(spark), applied_id="b0")
    with pytest.raises(RuntimeError, match="interrupted"):
        upsert_into_table(spark, table, _batch(spark), applied_id="b0", interrupt_after=1)
    upsert_into_table(spark, table, _batch(spark), applied_id="b0")
    assert _values(spark, table) == _values(spark, clean)


def test_only_if_newer_keeps_newer_target(spark, table):
    upsert_into_table(spark, table, _batch(spark), applied_id="b0", only_if_newer=True)
    vals = _values(spark, table)
    assert (4, 400, "07") in vals and (1, 120, "07") in vals


def test_actions_and_partition_changes(spark, table):
    before = scan(spark, table)
    before_rows = before.collect()
    acts = {r.order_id: r.action for r in merge_actions(before, _batch(spark)).collect()}
    assert acts == {1: "updated", 2: "kept", 3: "updated", 4: "updated", 5: "inserted", 6: "kept"}
    frozen = spark.createDataFrame(before_rows, STATE)
    upsert_into_table(spark, table, _batch(spark), applied_id="b0")
    status = {r.hour: r.status for r in partition_changes(frozen, scan(spark, table), ["year", "month", "day", "hour"]).collect()}
    assert status == {"04": "same", "05": "changed", "06": "removed", "07": "changed"}



def _duck_merge(target, batch):
    import duckdb

    con = duckdb.connect()
    cols = "order_id INT, order_owner VARCHAR, order_value INT, ts TIMESTAMP, membership VARCHAR, year VARCHAR, month VARCHAR, day VARCHAR, hour VARCHAR"
    con.execute(f"CREATE TABLE t ({cols})")
    con.execute(f"CREATE TABLE s ({cols})")
    naive = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in target]
    if naive:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", naive)
    naive = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in batch]
    if naive:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", naive)
    con.execute(
        "MERGE INTO t USING s ON t.order_id = s.order_id WHEN MATCHED THEN UPDATE SET "
        "order_owner = s.order_owner, order_value = s.order_value, ts = s.ts, membership = s.membership, "
        "year = s.year, month = s.month, day = s.day, hour = s.hour "
        "WHEN NOT MATCHED THEN INSERT VALUES (s.order_id, s.order_owner, s.order_value, s.ts, s.membership, "
        "s.year, s.month, s.day, s.hour)"
    )
    return Counter((r[0], r[2], r[8]) for r in con.execute("SELECT * FROM t").fetchall())


keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
hours = st.integers(min_value=4, max_value=7)
minutes = st.integers(min_value=0, max_value=59)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(keys, st.integers(0, 999), hours, minutes), max_size=8, unique_by=lambda r: r[0] if r[0] is not None else object()),
    st.lists(st.tuples(keys, st.integers(0, 999), hours, minutes), max_size=8, unique_by=lambda r: r[0] if r[0] is not None else object()),
)
def test_merge_agrees_with_sql_merge(spark, scratch, target_rows, batch_rows):
    import uuid

    from tidemark.sources.tables import create_empty_if_absent

    target = [_row(*r) for r in target_rows]
    # A deduplicated batch: one row per non-NULL key and at most one NULL-key row.
    nulls = [r for r in batch_rows if r[0] is None][:1]
    batch = [_row(*r) for r in batch_rows if r[0] is not None] + [_row(*r) for r in nulls]
    spec = state_table(f"{scratch}/p-{uuid.uuid4().hex[:8]}")
    if target:
        write(spark.createDataFrame(target, STATE), spec, mode="errorifexists")
    else:
        create_empty_if_absent(spark, spec)
    upsert_into_table(spark, spec, spark.createDataFrame(batch, STATE), applied_id="b0")
    merged = _values(spark, spec)
    assert merged == _duck_merge(target, batch)
    keyed = [r for r in batch if r[0] is not None]
    upsert_into_table(spark, spec, spark.createDataFrame(keyed, STATE), applied_id="b1")
    assert _values(spark, spec) == merged


def test_hourly_replay_equals_merging_each_hour_in_turn(spark, data_dir):
    from tidemark.operators.merge import merge_rows
    from tidemark.plans import inputs, publish

    folder = str(data_dir / "sf0.001")
    curated = inputs.curated(spark, folder).collect()
    state = inputs.order_state(spark, folder)
    hours = sorted({(r.year, r.month, r.day, r.hour) for r in curated})
    current = state
    for h in hours:
        rows = [r for r in curated if (r.year, r.month, r.day, r.hour) == h]
        batch = dedup_batch(spark.createDataFrame(rows, STATE))
        current = spark.createDataFrame(merge_rows(current, batch).collect(), STATE)
    want = Counter(tuple(r) for r in current.collect())
    got = Counter(tuple(r) for r in publish.hourly_upsert_replay(spark, folder).collect())
    assert got == want

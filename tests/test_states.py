"""Order histories, tiers day by day, undone upserts and recovery, against plain Python versions."""

import datetime as dt
from collections import Counter

import pytest

from helpers import duck_rows, rows_of
from tidemark.operators.states import history_table, merge_history, order_states
from tidemark.plans import history, inputs, maintenance
from tidemark.plans.changes import HOURLY
from tidemark.plans.reference_sql import CURATED_PAIRS, RAW_MEMBER_ROWS, RAW_ORDER_ROWS, UPSERT_RESULT
from tidemark.operators.history import row_versions
from tidemark.sources.tables import create_empty_if_absent

NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def _greatest_last(*values):
    """A sort key with NULL before everything and text in binary order."""
    return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values]


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "odd")


def test_order_history(spark, folder):
    counting = {}
    for r in inputs.order_state(spark, folder).unionByName(inputs.curated(spark, folder)).collect():
        if r.order_id is not None:
            key = _greatest_last(r.membership, r.order_value, r.order_owner)
            held = counting.setdefault(r.order_id, {})
            held[r.timestamp] = max(held.get(r.timestamp, ([], None)), (key, (r.order_owner, r.order_value, r.membership)), key=lambda x: x[0])
    want = Counter()
    for order, rows in counting.items():
        states = []
        for at in sorted(rows):
            if not states or states[-1][0] != rows[at][1]:
                states.append((rows[at][1], at))
        ends = [*(at for _, at in states[1:]), None]
        want.update((order, *values, at, end) for (values, at), end in zip(states, ends, strict=True))
    assert Counter(map(tuple, history.order_history(spark, folder).collect())) == want


def test_late_rows_split_a_state(spark, scratch):
    table = history_table(f"{scratch}/history")
    create_empty_if_absent(spark, table)
    schema = "order_id int, order_owner string, order_value int, membership string, timestamp timestamp"
    for i, (minute, value) in enumerate([(0, 5), (9, 5), (4, 7), (4, 7)]):
        rows = spark.createDataFrame([(1, "shop", value, None, NOON + dt.timedelta(minutes=minute)), (None, "x", 1, "Gold", NOON)], schema)
        merge_history(spark, table, rows, f"b{i}", buckets=4)
    got = sorted((r.valid_from.minute, r.order_value, r.valid_to and r.valid_to.minute) for r in order_states(spark, table).collect())
    assert got == [(0, 5, 4), (4, 7, 9), (9, 5, None)]


def test_value_by_tier_daily(spark, folder):
    orders = [r for r in inputs.decoded_orders(spark, folder).collect() if r.order_id is not None and r.timestamp]
    members = [r for r in inputs.decoded_members(spark, folder).collect() if r.order_owner is not None and r.timestamp]
    arrived = {id(r): r.arrival_ts.astimezone(dt.timezone.utc).date() for r in [*orders, *members]}
    want = {}
    for day in {arrived[id(r)] for r in orders}:
        newest, tier = {}, {}
        for r in sorted((r for r in orders if arrived[id(r)] <= day), key=lambda r: (r.timestamp, _greatest_last(r.order_value, r.order_owner))):
            newest[r.order_id] = r
        for r in sorted((r for r in members if arrived[id(r)] <= day), key=lambda r: (r.timestamp, _greatest_last(r.membership))):
            tier[r.order_owner] = r.membership
        for r in newest.values():
            total = want.setdefault((day, tier.get(r.order_owner)), [0, None])
            total[0] += 1
            if r.order_value is not None:
                total[1] = (total[1] or 0) + r.order_value
    assert {tuple(r[:2]): list(r[2:]) for r in history.value_by_tier_daily(spark, folder).collect()} == want


@pytest.mark.parametrize("span", [(history.FIRST_FAULTY, history.LAST_FAULTY), ("30/01/01/00", "30/01/01/23")])
def test_undone_upserts_never_were(spark, folder, span):
    good = inputs.curated(spark, folder).where(f"concat_ws('/', year, month, day, hour) NOT BETWEEN '{span[0]}' AND '{span[1]}'")
    state = inputs.order_state(spark, folder)
    want = row_versions(state, good, **HOURLY).where("ended IS NULL").select(*state.columns)
    assert rows_of(history.undo_bad_upsert(spark, folder, *span)) == rows_of(want)


def test_stopped_maintenance_loses_nothing(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = Counter(r.table_name for r in maintenance.recover_killed_maintenance(spark, folder).select("table_name").collect())
    tables = ["order_msgs", "member_msgs", "order_state"]
    sql = {"raw/order": RAW_ORDER_ROWS, "raw/member": RAW_MEMBER_ROWS, "curated": CURATED_PAIRS, "processed": UPSERT_RESULT}
    assert got == {name: sum(duck_rows(folder, q, tables).values()) for name, q in sql.items()}

"""The interval join against a brute-force pairing."""

import datetime as dt
import itertools
from collections import Counter

from hypothesis import given, settings, strategies as st

from tidemark.operators.interval_join import interval_join

BASE = dt.datetime(2022, 3, 15, 5, 0)


def _frames(spark, orders, members):
    o = spark.createDataFrame(orders, "id int, order_owner string, timestamp timestamp")
    m = spark.createDataFrame(members, "mid int, order_owner string, timestamp timestamp")
    return o, m


def _brute(orders, members):
    out = Counter()
    for (oid, ok, ots), (mid, mk, mts) in itertools.product(orders, members):
        if ok is not None and ok == mk and ots is not None and mts is not None and mts <= ots <= mts + dt.timedelta(hours=1):
            out[(oid, mid)] += 1
    return out


def _join(spark, orders, members, bucketed=True):
    o, m = _frames(spark, orders, members)
    j = interval_join(o, m, key="order_owner", right_columns=["mid"], bucketed=bucketed)
    return Counter((r.id, r.mid) for r in j.collect())


def test_bounds_are_inclusive_and_nulls_never_match(spark):
    ms = dt.timedelta(milliseconds=1)
    orders = [
        (1, "a", BASE),
        (2, "a", BASE + dt.timedelta(minutes=45)),
        (3, "a", BASE + dt.timedelta(hours=1)),
        (4, "b", BASE + dt.timedelta(hours=1) + ms),
        (5, "b", BASE - ms),
        (6, None, BASE + dt.timedelta(minutes=10)),
        (7, "a", None),
    ]
    members = [(1, "a", BASE), (2, "a", BASE + dt.timedelta(minutes=30)), (3, "b", BASE), (4, None, BASE)]
    got = _join(spark, orders, members)
    assert got == Counter({(1, 1): 1, (2, 1): 1, (2, 2): 1, (3, 1): 1, (3, 2): 1})
    assert got == _brute(orders, members)


times = st.integers(min_value=0, max_value=6 * 3600).map(lambda s: BASE + dt.timedelta(seconds=s))
owners = st.sampled_from(["a", "b", "A", " a", None])


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(owners, st.one_of(st.none(), times)), max_size=25),
    st.lists(st.tuples(owners, st.one_of(st.none(), times)), max_size=25),
)
def test_bucketed_join_equals_brute_force(spark, os_, ms_):
    orders = [(i, k, t) for i, (k, t) in enumerate(os_)]
    members = [(i, k, t) for i, (k, t) in enumerate(ms_)]
    assert _join(spark, orders, members) == _brute(orders, members)


def test_the_window_is_added_once_a_row(spark):
    o, m = _frames(spark, [(1, "a", BASE)], [(1, "a", BASE)])
    plan = interval_join(o, m, key="order_owner", right_columns=["mid"], crowded=True)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "INTERVAL" in plan and "INTERVAL" not in condition

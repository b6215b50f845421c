"""Replaying add/remove actions: live files, manifests, audits."""

import datetime as dt

from tidemark.operators import commit_log as log

SCHEMA = (
    "version long, commit_ts timestamp, action string, table_path string, file_path string, "
    "part struct<year:string,month:string,day:string,hour:string,order_owner:string>, "
    "size_bytes long, num_records long, data_change boolean"
)
T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
P = ("24", "03", "04", "05", None)


def _actions(spark):
    # Made-up commit log covering re-adds, same-version removes and copies.
    rows = [
        (1, T0, "add", "z/processed", "year=24/month=03/day=04/hour=05/a.parquet", P, 10, 1, True),
        (1, T0, "add", "z/processed", "year=24/month=03/day=04/hour=05/a.parquet", P, 10, 1, True),
        (1, T0, "add", "z/processed", "year=24/month=03/day=04/hour=05/b.parquet", P, None, None, True),
        (2, T0, "remove", "z/processed", "year=24/month=03/day=04/hour=05/b.parquet", P, None, None, False),
        (2, T0, "add", "z/processed", "year=24/month=03/day=04/hour=05/b.parquet", P, 20, 2, False),
        (3, T0, "add", "z/raw/member", "order_owner=A%20%26%20B/c.parquet", (None, None, None, None, "A & B"), 5, 1, True),
        (4, T0, "remove", "z/processed", "year=24/month=03/day=04/hour=05/a.parquet", P, 10, 1, True),
        (5, T0, "add", "z/processed", "year=24/month=03/day=04/hour=05/a.parquet", P, 30, 3, True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_live_files_latest_action_wins_and_remove_wins_ties(spark):
    live = {(r.table_path, r.file_path): (r.size_bytes, r.version) for r in log.live_files(_actions(spark)).collect()}
    assert live == {
        ("z/processed", "year=24/month=03/day=04/hour=05/a.parquet"): (30, 5),
        ("z/raw/member", "order_owner=A%20%26%20B/c.parquet"): (5, 3),
    }


def test_manifest_paths_are_decoded_and_sorted(spark):
    m = {r.manifest_dir: list(r.files) for r in log.manifest_entries(log.live_files(_actions(spark))).collect()}
    assert m["z/raw/member/_symlink_format_manifest/order_owner=A%20%26%20B"] == ["z/raw/member/order_owner=A & B/c.parquet"]


def test_commit_summary_counts_rewrite_commits(spark):
    s = {r.table_path: r for r in log.commit_summary(_actions(spark)).collect()}
    p = s["z/processed"]
    assert (p.commits, p.adds, p.removes, p.rewrite_commits, p.bytes_added) == (4, 4, 2, 1, 60)

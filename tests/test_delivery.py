"""Messages and batches arrive exactly once, however late, repeated or interrupted. Rows are made up for the tests."""

import dataclasses
import datetime as dt

import pytest

from tidemark import fs
from tidemark.operators import manifest_files
from tidemark.operators.maintenance import compact, manifest_scan, write_manifests
from tidemark.operators.manifest_files import write_manifest_files
from tidemark.operators.merge import upsert_into_table
from tidemark.schemas import state_table
from tidemark.sources.tables import scan, stream, write
from tidemark.streaming.runner import await_all
from tidemark.streaming.upsert import start_upsert

MESSAGE = "topic_partition int, msg_offset long, msg_key string, payload string, broker_ts timestamp"
STATE = "order_id int, order_owner string, order_value int, timestamp timestamp, membership string, year string, month string, day string, hour string"
NOON = dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc)


def _message(partition, offset, days_ago=0):
    payload = f'{{"order_id": {100 * partition + offset}, "order_owner": "o", "order_value": 1, "timestamp": 1709985600000}}'
    return partition, offset, None, payload, NOON - dt.timedelta(days=days_ago)


def _state(order_id, value, hour="12"):
    return order_id, "o", value, NOON, "Gold", "24", "03", "09", hour


def test_a_new_checkpoint_applies_its_own_batches(spark, scratch):
    curated, target = state_table(f"{scratch}/curated"), state_table(f"{scratch}/processed")
    write(spark.createDataFrame([_state(1, 10)], STATE), curated)
    seen = []
    for checkpoint in ("a", "b", "b"):
        if checkpoint == "b" and len(seen) == 1:
            write(spark.createDataFrame([_state(2, 20)], STATE), curated)
        elif len(seen) == 2:  # the last batch's commit is lost, so it runs again
            fs.delete(spark, f"{scratch}/cp-b/commits/0")
        await_all(spark, [start_upsert(spark, stream(spark, curated), target, f"{scratch}/cp-{checkpoint}", on_batch=seen.append)])
    assert sorted((r.order_id, r.order_value) for r in scan(spark, target).collect()) == [(1, 10), (2, 20)]
    assert [r.skipped for r in seen] == [False, False, True]
    assert seen[2].replaced == seen[1].replaced != []


def test_a_replayed_merge_refreshes_manifests(spark, scratch):
    target = state_table(f"{scratch}/processed")
    write(spark.createDataFrame([_state(1, 10)], STATE), target)
    write_manifests(spark, target)
    batch = spark.createDataFrame([_state(1, 11, "13")], STATE)
    upsert_into_table(spark, target, batch, applied_id="b")  # the job stops before its refresh
    assert upsert_into_table(spark, target, batch, applied_id="b", refresh_manifests=True).skipped
    assert [r.order_value for r in manifest_scan(spark, target).collect()] == [11]


def test_formats_with_their_own_log_are_refused(spark, scratch):
    spec = dataclasses.replace(state_table(f"{scratch}/t"), format="delta")
    with pytest.raises(ValueError, match="own log"):
        upsert_into_table(spark, spec, spark.createDataFrame([_state(1, 1)], STATE), applied_id="b")
    with pytest.raises(ValueError, match="own log"):
        compact(spark, spec)


BROKEN = ['{"order_id": 1} tail', '{"order_id": 1}{"order_id": 2}', '{"order_id": 1}, {"order_id": 2}', "{'order_id': 1}", "", "null", "[1]", '{"order_id": 1']


def test_manifests_under_a_file_uri(spark, scratch):
    root = f"{scratch}/lake" if scratch.startswith("file:") else f"file:{scratch}/lake"
    entries = spark.createDataFrame([("t", "a/_symlink_format_manifest/k=1", ["f1", "f2"], 2)], "table_path string, manifest_dir string, files array<string>, file_count long")
    write_manifest_files(spark, entries, root)
    assert sorted(r.value for r in spark.read.text(f"{root}/a/*/k=1/manifest").collect()) == ["f1", "f2"]


def test_only_renewed_manifests_are_searched_for_stale_ones(spark, scratch, monkeypatch):
    def entries(*parts):
        rows = [("t", f"t/_symlink_format_manifest/k={k}", ["é", "b", "a"], 3) for k in parts]
        return spark.createDataFrame(rows, "table_path string, manifest_dir string, files array<string>, file_count long")

    searched, remove = [], manifest_files._remove_stale
    monkeypatch.setattr(manifest_files, "_remove_stale", lambda *found: (searched.append(found[2]), remove(*found)))
    write_manifest_files(spark, entries(1, 2), scratch)
    assert not searched
    write_manifest_files(spark, entries(2, 3), scratch)
    assert len(searched) == 1
    assert sorted(fs.list_names(spark, f"{scratch}/t/_symlink_format_manifest")) == ["k=2", "k=3"]
    with open(f"{scratch.removeprefix('file:')}/t/_symlink_format_manifest/k=3/manifest", encoding="utf-8") as found:
        assert found.read() == "a\nb\né\n"

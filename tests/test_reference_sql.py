"""The jobs agree with the reference SQL on the test tables."""

import pytest

from helpers import duck_rows, rows_of
from tidemark.plans import enrich, publish, reference_sql as ref

TOPICS = ["order_msgs", "member_msgs"]


def test_enrich_backfill_matches_reference(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = rows_of(enrich.enrich_backfill(spark, folder))
    assert got == duck_rows(folder, ref.CURATED_PAIRS, TOPICS)


def test_upsert_run_once_matches_reference(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = rows_of(publish.upsert_run_once(spark, folder))
    assert got == duck_rows(folder, ref.UPSERT_RESULT, TOPICS + ["order_state"])


STATE = TOPICS + ["order_state"]

"""Physical plans keep the properties the jobs rely on at scale."""

from tidemark.operators.enrich import dedup_batch
from tidemark.plans import enrich, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filtered_read_prunes_directories(spark, data_dir):
    df = enrich.partition_filtered_read(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "year#" in filters and "day#" in filters


def test_newest_row_per_key_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(dedup_batch(inputs.curated(spark, str(data_dir / "sf0.001"))))
    before_exchange = plan.split("Exchange hashpartitioning(order_id", 1)[1]
    assert "WindowGroupLimit" in before_exchange


def test_enrich_joins_on_owner_and_hour_bucket(spark, data_dir):
    plan = _plan(inputs.curated(spark, str(data_dir / "sf0.001")))
    join = [line for line in plan.splitlines() if "Join" in line][0]
    assert "order_owner" in join and "__bucket" in join and "INTERVAL '01' HOUR" in join


def test_decode_and_enrich_stay_in_the_jvm(spark, data_dir):
    plan = _plan(inputs.curated(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(inputs.decoded_orders(spark, str(data_dir / "sf0.001")))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "msg_key" not in schema and "payload" in schema

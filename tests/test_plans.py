"""Physical-plan properties of the batch jobs."""

import re

import pytest
from pyspark.sql import functions as F

from cardpulse.operators.scan import Running, running
from cardpulse.plans import jobs, pipeline

BATCH_JOBS = [
    "transaction_ingest_job", "dead_letters", "valid_transactions", "dedup_transactions", "velocity_alert_job",
    "impossible_travel_job", "big_ticket_job", "card_amount_history", "merchant_stats_job", "alert_summary_job",
    "card_sessions", "velocity_sliding_bursts", "topic_replay_job", "merchant_catalog_history", "top_merchants_per_hour",
]


@pytest.fixture(autouse=True)
def no_cached_plans(spark):
    # plans of cached frames from other tests would print inside these plans
    spark.catalog.clearCache()


def plan_of(df):
    df.count()  # settle adaptive plans
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_one_parse_per_message(spark, data_dir):
    for name in ("transaction_ingest_job", "dead_letters", "valid_transactions", "dlq_reason_counts"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert plan.count("parseJson") == 1, name


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.topic_message_counts(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas and all("line" in s for s in schemas)
    inc = jobs.incident_log_parse(spark, f"{data_dir}/sf0.001")
    text = inc._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", text) == ["line_no:bigint,line:string"]
    assert "Scan" in plan


def test_keyed_outputs_plan_has_no_python(spark, data_dir):
    plan = plan_of(pipeline.fraud_detection_job(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan


def test_no_window_over_a_whole_partition_or_card(spark, data_dir):
    # every window of the scans is partitioned by a chunk as well as the group
    plan = plan_of(jobs.impossible_travel_job(spark, f"{data_dir}/sf0.001"))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    row_windows = [s for s in specs if "offset" in s]
    assert row_windows and all("_scan_chunk" in s for s in row_windows)


def test_a_hot_group_is_scanned_by_several_tasks(spark):
    # nine tenths of the rows share one key, and the rows arrive partitioned by
    # that key, as after a join too large for a broadcast
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(10_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("card"), "id")
        scanned = running(rows.repartition("card"), ["card"], "id", [Running("n", "count")], inclusive=True, chunk_rows=500)
        seen = scanned.where("card = 1").select("id", "n", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.n for r in sorted(seen, key=lambda r: r.id)] == list(range(1, 9_001))
    assert len({r.task for r in seen}) >= 4


def test_hourly_report_validates_once(spark, data_dir):
    df = jobs.hourly_fraud_report(spark, f"{data_dir}/sf0.001")
    assert plan_of(df).count("parseJson") == 0  # it reads the table written once

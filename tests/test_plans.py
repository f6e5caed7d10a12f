"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from spendloom.operators import alert_calls, attribution, messages, quality
from spendloom.plans import detail
from spendloom.queries import alerts, anomalies, catalogue, products
from spendloom.queries.snapshot import Snapshot
from spendloom.sources.schemas import create_local_df
from spendloom.sources.tables import Table
from tests.builders import make_costs_df, data_files, make_export_df, item, october


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_attribution_targets(session, *days):
    rows = [{"project_id": "p", "anomaly_date": day} for day in days]
    return attribution.materialize_targets(
        create_local_df(session, "project_id string, anomaly_date date", rows)
    )


@pytest.fixture
def planning(spark):
    """Return a session with untruncated plan output and AQE disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and a 64 KB advisory partition size and skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def test_project_spend_uses_column_pruning_pushdown_and_whole_stage_codegen(
    planning, tables
):
    plan = get_executed_plan(Snapshot(planning, tables).project_spend())
    read_schema = plan.split("ReadSchema:")[1]
    assert (
        "project:struct<id:string,name:string>" in read_schema
        and "labels" not in read_schema
    )
    assert (
        "GreaterThanOrEqual(usage_start_time" in plan
        and "LessThanOrEqual(ingest_date" in plan
    )
    pre_shuffle_operators = (
        plan.split("Exchange")[1].split("FileScan")[0].splitlines()[1:-1]
    )
    assert all("*(1)" in operator for operator in pre_shuffle_operators)


def test_baseline_scoring_scans_once_and_shuffles_twice(planning, tables):
    plan = get_executed_plan(anomalies.baseline_anomaly_scores(planning, tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_products_are_classified_after_aggregation(planning, tables):
    post_shuffle, _, pre_shuffle = get_executed_plan(
        products.ai_spend_by_model(planning, tables)
    ).rpartition("Exchange")
    assert "RLIKE" in post_shuffle and "RLIKE" not in pre_shuffle


def test_top_services_apply_window_group_limit_before_shuffle(planning, tables):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(alerts.top_growing_services(planning, tables)),
    )


def test_payload_is_validated_once_and_parsed_once(planning, tables):
    calls_df = Snapshot(planning, tables).table("alert_calls")
    plan = get_executed_plan(
        attribution.get_targets(
            alert_calls.select_valid_calls(alert_calls.decode(calls_df))
        )
    )
    assert (plan.count("from_json(ArrayType"), plan.count("from_json(StructField")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "name",
    [
        "eligible_anomalies",
        "savings_against_spend",
        "multi_org_recommendations",
        "batch_audit",
        "folder_spend",
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(planning, tables, name):
    plan = get_executed_plan(catalogue.discover_queries()[name](planning, tables))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_attribution_partially_aggregates_line_items_before_shuffle(planning, tables):
    plan = get_executed_plan(
        attribution.get_comparison_sku_costs(
            Snapshot(planning, tables).costs(),
            make_attribution_targets(planning, october(1)),
        )
    )
    assert "partial_sum" in plan.split("FileScan")[0].rpartition("Exchange")[2]


def test_targets_a_year_apart_push_down_only_their_comparison_dates(planning, tables):
    snapshot = Snapshot(planning, tables)
    comparison_df = attribution.get_comparison_costs(
        snapshot.costs_on, make_attribution_targets(planning, october(-364), october(1))
    )
    pushed_ranges = re.findall(
        r"GreaterThanOrEqual\(usage_start_time,([\d-]+)[^)]*\),LessThan\(\w+,([\d-]+)",
        get_executed_plan(comparison_df),
    )
    day_ranges = [(-29, -28), (-20, -19), (-13, -12), (-6, -5), (-3, 2)]
    assert pushed_ranges == [
        tuple(str(october(day - offset)) for day in day_range)
        for offset in (365, 0)
        for day_range in day_ranges
    ]


def test_resolving_comparison_dates_triggers_no_spark_job(spark):
    costs_df = make_costs_df(spark, item(1))
    targets = make_attribution_targets(spark, october(1))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    attribution.get_comparison_service_costs(costs_df, targets)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("planning") == []


def test_exploded_rows_are_broadcast_only_after_row_count_check(planning, tables):
    assert "Broadcast" not in get_executed_plan(
        anomalies.effective_thresholds(planning, tables)
    )
    assert (
        get_executed_plan(alerts.most_likely_service(planning, tables)).count(
            "BroadcastExchange"
        )
        == 1
    )
    read_costs = Snapshot(planning, tables).costs_on
    targets = make_attribution_targets(planning, october(1))
    assert [
        "Broadcast"
        in get_executed_plan(
            attribution.get_comparison_costs(read_costs, targets, max_rows)
        )
        for max_rows in (8, 9)
    ] == [False, True]


def test_quality_check_on_recent_days_prunes_partitions(spark, warehouse):
    detail.reload(warehouse, make_export_df(spark, item(1), item(20)), october(22))
    plan = get_executed_plan(
        quality.ingest_day_counts(warehouse.usage_detail.read(), october(15))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*usage_start_date#\d+ >= 2025-10-15", plan
    )
    assert (
        len(warehouse.usage_detail.read(usage_start_date=[october(20)]).inputFiles())
        == 1
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(cramped, tmp_path, adaptive):
    cramped.conf.set("spark.sql.adaptive.enabled", adaptive)
    table = Table(cramped, str(tmp_path / "table"), "id bigint, day int", ("day",))
    day = F.when(F.col("id") < 100, 1).otherwise(2)
    table.overwrite(cramped.range(200_000, numPartitions=8).withColumn("day", day))
    assert sum(name.startswith("day=2") for name in data_files(table)) >= 4


def test_small_partitions_get_one_file_each_without_aqe(planning, tmp_path):
    table = Table(planning, str(tmp_path / "table"), "id bigint, day bigint", ("day",))
    table.overwrite(
        planning.range(100, numPartitions=8).selectExpr(
            "id", "id % 3 AS day", "map(1, 2) AS extra"
        )
    )
    assert len(data_files(table)) == 3


def test_project_name_join_splits_skewed_partition(cramped):
    day = F.lit(october(1)).alias("usage_start_date")
    log_df = cramped.range(200_000, numPartitions=8).select(
        "id", F.concat(F.lit("p"), F.when(F.col("id") < 9, "q")), day
    )
    log_df = log_df.toDF("id", "project_id", "usage_start_date").fillna("p")
    joined_df = messages.with_project_names(log_df, make_costs_df(cramped, item(1)))
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_executed_plan(joined_df)

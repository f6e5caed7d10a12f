"""Small test cases with hand-calculated expected results."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spendloom.operators import (
    allocation,
    attribution,
    dashboards,
    labels,
    quality,
    recommendations,
    runs,
    summary,
    taxonomy,
)
from spendloom.operators.dashboards import ChargeFilter
from spendloom.queries import costs
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from tests.builders import (
    make_costs_df,
    make_export_df,
    item,
    make_items_df,
    money,
    noon_utc,
    october,
    make_key_value_pairs,
    make_spend_df,
    values,
)


def make_query_charge(cost, job_id, source="sales", day=1, project="p"):
    details = {
        "labels": make_key_value_pairs((dashboards.DATA_SOURCE_LABEL, source)),
        "resource": {"name": job_id},
    }
    return item(
        day,
        cost,
        project=project,
        service=dashboards.WAREHOUSE_SERVICE,
        sku="Analysis",
        **details,
    )


def make_recommendation_row(project, units, state="ACTIVE", days=30, currency="USD"):
    cost = {"currency_code": currency, "units": units, "nanos": -5}
    projection = {"cost": cost, "duration": {"seconds": days * 86_400}}
    return {
        "name": f"{project} {units}",
        "state": state,
        "recommender": "provider.compute.disk.IdleResourceRecommender",
        "target_resources": [
            f"//compute.cloudapis.example/projects/{project}/zones/z/disks/d"
        ],
        "primary_impact": {"category": "COST", "cost_projection": projection},
    }


def test_audit_runs_flags_runs_that_advance_watermark(spark):
    def make_run(process_id, status, day, **fields):
        return {
            "process_id": process_id,
            "status": status,
            "max_source_date": october(day),
            **fields,
        }

    timestamps = {
        "process_start_time": noon_utc(october(6)),
        "process_end_time": noon_utc(october(6)) + timedelta(seconds=61.9),
    }
    first_run = make_run(
        1,
        "succeeded",
        5,
        usage_dates_processed=[october(4), None, october(2), october(4)],
        **timestamps,
    )
    batch_log = [
        first_run,
        make_run(2, "failed", 9),
        make_run(3, "succeeded", 5, usage_dates_processed=[]),
        make_run(4, "succeeded", 6),
    ]
    assert values(
        runs.audit_runs(create_local_df(spark, schemas.BATCH_LOG, batch_log)).drop(
            "status", "records_added"
        )
    ) == [
        (1, 61, 2, october(2), None, True),
        (2, None, None, None, october(5), False),
        (3, None, 0, None, october(5), False),
        (4, None, None, None, october(5), True),
    ]


def test_reconciliation_detects_all_mismatch_types(spark):
    commitment_credits = [("COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE", -1)]
    export_df = make_costs_df(
        spark,
        item(1, 5),
        item(1, 2, service="Invoice"),
        item(2, 5, credits=commitment_credits),
        item(3, 5),
    )
    stored_df = make_costs_df(spark, item(1, 5), item(2, 5), item(4, 8))
    assert values(quality.reconcile_cost(export_df, stored_df)) == [
        (october(1), 7, 5, 2, False),
        (october(2), 5, 5, 0, True),
        (october(3), 5, 0, 5, False),
        (october(4), 0, 8, -8, False),
    ]
    statuses = [
        row[-1] for row in values(quality.reconcile_usage(export_df, stored_df))
    ]
    assert statuses == ["match", "differs", "missing", "missing"]


def test_daily_health_and_ingest_counts(spark):
    items_df = make_items_df(
        spark,
        item(2, 5, credits=[("OTHER", -2)]),
        item(2, 1),
        item(2, 4, sku="Ram"),
        item(1, arrives=3),
    )
    assert values(quality.daily_health(summary.daily_summary(items_df))) == [
        (october(1), 1, 1, 1),
        (october(2), 2, 10, 8),
    ]
    assert values(quality.ingest_day_counts(items_df, october(2))) == [(october(2), 3)]


def test_cost_quantiles_return_observed_values_at_full_precision(spark):
    high_precision_cost = "123456789012.345678"
    items_df = make_items_df(
        spark,
        item(1, "0.1"),
        item(1, high_precision_cost),
        item(1, "999999999999.999999"),
    )
    assert values(quality.cost_quantiles(items_df), "p50", "p99") == [
        (money(high_precision_cost), money("999999999999.999999"))
    ]


def test_daily_credits_include_all_dates_by_default(spark, tmp_path):
    make_export_df(spark, item(-400), item(1)).write.parquet(
        str(tmp_path / "billing_export.parquet")
    )
    assert values(costs.daily_credits(spark, tmp_path), "usage_start_date") == [
        october(-400),
        october(1),
    ]
    assert values(costs.monthly_credit_report(spark, tmp_path), "usage_start_date") == [
        october(1)
    ]


def test_top_skus_breaks_ties_by_name_with_nulls_last(spark):
    line_items = [
        item(9, cost, sku=sku)
        for sku, cost in (("b", 5), (None, 5), ("a", 5), ("z", 6), ("c", 1), ("d", 1))
    ]
    line_items += [item(8, 99, sku="old"), item(8, 2, sku="a")]
    daily_costs_df = attribution.daily_costs(
        make_costs_df(spark, *line_items), "sku_description"
    )
    service_rows = [
        {
            "project_id": "p",
            "anomaly_date": october(9),
            "service_description": "Compute Engine",
        }
    ]
    services_df = create_local_df(
        spark,
        "project_id string, anomaly_date date, service_description string",
        service_rows,
    )
    ranked = values(
        attribution.top_skus(daily_costs_df, services_df),
        "sku_rank",
        "sku_description",
        "cost_1_day_ago",
    )
    assert ranked == [
        (1, "z", None),
        (2, "a", 2),
        (3, "b", None),
        (4, None, None),
        (5, "c", None),
    ]


def test_expensive_charges_exclude_cost_equal_to_threshold(spark):
    line_items = [
        make_query_charge(7, "edge"),
        make_query_charge("7.000001", "dear"),
        make_query_charge(9, "dear"),
    ]
    charges_df = dashboards.dashboard_charges(
        make_export_df(spark, *line_items, make_query_charge(20, None, "ops"))
    )
    expensive_df = dashboards.filter_expensive_charges(charges_df)
    assert values(dashboards.jobs(expensive_df, "UTC"), "job_id", "line_items") == [
        (None, 1),
        ("dear", 2),
    ]
    ranked = values(
        dashboards.rank_data_sources(expensive_df),
        "cost_rank",
        "data_source",
        "total_cost",
    )
    assert ranked == [(1, "ops", 20), (2, "sales", money("16.000001"))]

    jobs = [("p", "dear", "ada"), ("q", "dear", "bo"), ("p", "edge", "ada")]
    job_history_df = spark.createDataFrame(
        jobs, "project_id string, job_id string, user_email string"
    )
    assert values(dashboards.job_details(job_history_df, expensive_df)) == jobs[:1]
    assert values(dashboards.cost_by_user(charges_df, job_history_df)) == [
        ("p", "ops", None, 0, 1, 1, 20, 20),
        ("p", "sales", "ada", 2, 3, 0, money("23.000001"), money("16.000001")),
    ]


def test_dashboard_charges_apply_each_filter_field(spark):
    other_charges = [
        make_query_charge(2, "j", day=5),
        make_query_charge(3, "j", project="q"),
        make_query_charge(4, "j", "ops"),
    ]
    export_df = make_export_df(spark, make_query_charge(1, "j"), *other_charges)
    charge_filters = [
        ChargeFilter(),
        ChargeFilter(first_ingest_day=october(5)),
        ChargeFilter(project="q"),
        ChargeFilter(data_source="ops"),
    ]
    filtered_costs = [
        values(dashboards.dashboard_charges(export_df, charge_filter), "cost")
        for charge_filter in charge_filters
    ]
    assert filtered_costs == [[1, 2, 3, 4], [2], [3], [4]]


def test_compares_only_active_monthly_usd_savings_to_30_day_spend(spark):
    excluded_rows = [
        make_recommendation_row("p", -1, "DISMISSED"),
        make_recommendation_row("p", -2, days=7),
        make_recommendation_row("p", -3, currency="EUR"),
    ]
    rows = [
        make_recommendation_row("p", -20),
        make_recommendation_row("p", -5),
        make_recommendation_row("p", 4),
        make_recommendation_row("idle", -9),
        *excluded_rows,
    ]
    snapshots_df = create_local_df(spark, schemas.RECOMMENDATIONS_EXPORT, rows)
    savings_df = recommendations.open_monthly_savings(
        snapshots_df, DEFAULT_SETTINGS.provider
    )
    spend_df = make_spend_df(spark, {"p": {-8: 1000, -7: 40, 22: 60, 23: 1000}})
    comparison_df = recommendations.savings_against_spend(
        savings_df, spend_df, october(22)
    )
    assert values(comparison_df) == [("idle", 1, 9, 0, None), ("p", 2, 25, 100, 0.25)]


def test_flatten_takes_absolute_value_of_units_but_not_nanos(spark):
    recommendations_df = create_local_df(
        spark, schemas.RECOMMENDATIONS_EXPORT, [make_recommendation_row("p", -20)]
    )
    flattened_df = recommendations.flatten(
        recommendations_df, DEFAULT_SETTINGS.provider
    )
    assert values(flattened_df, "service", "impact_cost_unit", "impact_cost_nanos") == [
        ("Compute Engine", 20, -5)
    ]


def test_label_aggregations_count_row_once_per_label(spark):
    two_labels = make_key_value_pairs(("team", "b"), ("app", None))
    one_label = make_key_value_pairs(("team", "a"))
    items_df = make_items_df(
        spark, item(1, 5, labels=two_labels), item(1, 5, labels=one_label), item(1, 2)
    )
    summary_df = summary.with_net_cost(summary.daily_summary(items_df))
    assert values(labels.count_label_keys(summary_df)) == [
        ("", 1),
        ("app", 1),
        ("team", 2),
    ]
    assert values(labels.cost_by_key(summary_df)) == [("", 2), ("app", 5), ("team", 10)]
    top_values = values(
        labels.top_values(summary_df, 2), "cost_rank", "label_key", "label_value"
    )
    assert top_values == [(1, "app", "No Label Value"), (2, "team", "a")]


def test_regional_spend_includes_unmapped_regions(spark):
    cost_by_region = {"north": 1, "moon": 2, None: 4}
    costs_df = make_costs_df(
        spark,
        *[
            item(1, cost, location={"region": region})
            for region, cost in cost_by_region.items()
        ],
    )
    geo_regions_df = create_local_df(
        spark, schemas.GEO_REGIONS, [{"region_code": "north", "geo_name": "Norway"}]
    )
    spend = values(
        allocation.regional_spend(costs_df, geo_regions_df),
        "location_region",
        "geo_name",
        "total_cost",
    )
    assert spend == [(None, None, 4), ("moon", None, 2), ("north", "Norway", 1)]


def test_product_usage_uses_first_machine_spec_and_excludes_commitments(spark):
    label_key = DEFAULT_SETTINGS.provider.machine_label("machine_spec")
    machine_item = item(
        system_labels=make_key_value_pairs(
            ("other", "x"), (label_key, "n2-standard-4"), (label_key, "e2-micro")
        )
    )
    costs_df = make_costs_df(
        spark, machine_item, item(sku="Commitment v1"), item(sku=None)
    )
    assert values(
        taxonomy.product_usage(costs_df, DEFAULT_SETTINGS.provider), "machine_spec"
    ) == ["n2-standard-4"]


def test_invoice_bridge_reconciles_late_charges(spark):
    def make_invoiced_item(day, cost, invoice_month):
        return item(
            day, cost, credits=[("DISCOUNT", -1)], invoice={"month": invoice_month}
        )

    costs_df = make_costs_df(
        spark,
        make_invoiced_item(0, 11, "202509"),
        make_invoiced_item(0, 3, "202510"),
        make_invoiced_item(1, 21, "202510"),
        make_invoiced_item(1, 6, None),
    )
    bridge_rows = values(allocation.invoice_bridge(costs_df).drop("billing_account_id"))
    assert bridge_rows == [
        (None, 0, 0, 5, 5),
        ("202509", 12, 2, 0, 10),
        ("202510", 25, 5, 2, 22),
    ]


def test_summary_files_are_sorted_by_project_service_and_sku(spark, warehouse):
    sort_keys = [
        (project, service, sku)
        for project in "qrp"
        for service in "ba"
        for sku in "yzx"
    ]
    items_df = make_items_df(
        spark,
        *[
            item(project=project, service=service, sku=sku)
            for project, service, sku in sort_keys
        ],
    )
    warehouse.daily_summary.overwrite(
        summary.daily_summary(items_df.orderBy(F.rand(0)))
    )
    (path,) = Path(warehouse.daily_summary.path).rglob("*.parquet")
    stored_rows = (
        pq.ParquetFile(path).read(["project_id", "service_id", "sku_id"]).to_pylist()
    )
    assert [
        (row["project_id"], row["service_id"], row["sku_id"]) for row in stored_rows
    ] == sorted(sort_keys)

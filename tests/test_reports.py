"""Tests for reports and views served from the stored tables."""

from datetime import date

import pytest

from spendloom.errors import SpendloomError
from spendloom.functions.periods import Period
from spendloom.operators import summary
from spendloom.plans import alerting, training, views
from spendloom.plans.reports import Reports
from spendloom.queries import catalogue, costs, forecasts
from spendloom.queries.snapshot import Snapshot
from tests.builders import item, make_items_df, october, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def summarized(spark, damaged_tables):
    return Snapshot(spark, damaged_tables).summarized_warehouse()


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "daily_credits",
        "monthly_credit_report",
        "product_category_spend",
        "team_chargeback",
    ],
)
def test_report_from_stored_summary_matches_sql(summarized, damaged_tables, name):
    report_df = Reports(summarized)[name]
    assert all("/daily_summary/" in path for path in report_df.inputFiles())
    assert_same_rows(
        report_df.toArrow(), run_sql(catalogue.statement(name), damaged_tables)
    )


def test_reports_filter_by_period_and_raise_on_missing_prerequisite(summarized):
    date_range = (october(3), october(4))
    assert values(
        Reports(summarized, date_range)["daily_health"], "usage_start_date"
    ) == list(date_range)
    invoices_df = Reports(summarized)["invoice_month_close"].where("month = '202510'")
    assert (
        values(Reports(summarized, date_range)["invoice_month_close"])
        == values(invoices_df)
        != []
    )
    with pytest.raises(SpendloomError, match="run 'train' first"):
        Reports(summarized)["total_forecast"]


@pytest.mark.parametrize(
    ("name", "period", "rows", "months_read"),
    [
        (
            "monthly_credit_report",
            "2025-10-02",
            "usage_start_date = '2025-10-02'",
            {"2025-10"},
        ),
        (
            "team_chargeback",
            "2025-10",
            "usage_month = '2025-10-01'",
            {"2025-09", "2025-10"},
        ),
        (
            "team_chargeback",
            "2025-10-02",
            "usage_month = '2025-10-01'",
            {"2025-09", "2025-10"},
        ),
        ("cost_change_drivers", "2024-09", "usage_month = '2024-09-01'", {"2024-08"}),
        (
            "cost_change_drivers",
            "2025-09-30..2025-10-01",
            "usage_month >= '2025-09-01'",
            {"2025-09", "2025-10"},
        ),
        ("folder_spend", "2025-09-25", "usage_month = '2025-09-01'", {"2025-09"}),
    ],
)
def test_period_report_matches_filtered_full_report_and_prunes_partitions(
    summarized, name, period, rows, months_read
):
    period_df = Reports(summarized, Period.parse(period))[name]
    assert values(period_df) == values(Reports(summarized)[name].where(rows)) != []
    assert {
        path.split("usage_start_date=")[1][:7] for path in period_df.inputFiles()
    } == months_read


def test_month_close_filters_out_of_period_usage_by_invoice_month(spark, warehouse):
    charges = [
        (-100, 1, "202506"),
        (-100, 2, "202510"),
        (-100, 4, None),
        (1, 8, "202510"),
        (9, 16, "202511"),
    ]
    items = [item(day, cost, invoice={"month": month}) for day, cost, month in charges]
    warehouse.daily_summary.overwrite(
        summary.daily_summary(make_items_df(spark, *items))
    )
    month_close_df = Reports(warehouse, Period.parse("2025-10-02"))[
        "invoice_month_close"
    ]
    assert values(month_close_df) == [("account", "202510", 24, 16, 2, 10)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        month_close_df._jdf.queryExecution(), "formatted"
    )
    assert (
        "GreaterThanOrEqual(invoice_month,202510), LessThanOrEqual(invoice_month,202510)"
        in plan
    )


def test_report_without_date_column_aggregates_requested_period(summarized):
    reports = Reports(summarized, (october(3), october(4)))
    service_costs, daily_costs = (
        values(reports[name], "total_cost")
        for name in ("service_category_spend", "daily_health")
    )
    assert sum(service_costs) == sum(daily_costs) != 0


def test_period_uses_calendar_months_and_rejects_reversed_range():
    assert Period.parse("2024-02") == (date(2024, 2, 1), date(2024, 2, 29))
    assert Period.parse("2025-01-31..2025-02").with_month_before() == (
        date(2024, 12, 1),
        date(2025, 2, 28),
    )
    with pytest.raises(ValueError):
        Period.parse("2025-03..2025-02")


def test_report_run_writes_expected_row_counts_and_totals(spark, damaged_tables):
    report_stats = costs.warehouse_report_run(spark, damaged_tables).collect()
    assert len(report_stats) == 11
    for name, row_count, amount in report_stats:
        expected = run_sql(catalogue.statement(name), damaged_tables).to_pydict()
        assert row_count == len(next(iter(expected.values())))
        if name not in ("monthly_credit_report", "label_key_usage"):
            assert amount == sum(
                expected.get("total_cost") or expected["total_net_cost"]
            )


def test_persistent_views_reflect_later_writes_and_match_reports(
    spark, tables, warehouse, tmp_path
):
    snapshot = Snapshot(spark, tables)
    training.train(warehouse, snapshot.project_spend())
    spark.sql(f"CREATE DATABASE models LOCATION '{tmp_path / 'models'}'")
    published_views = views.publish_model_views(warehouse, "models")
    assert spark.table(published_views[views.UNALERTED_VIEW]).isEmpty()

    recent_filter = "usage_start_date >= '2025-09-20'"
    warehouse.project_daily_spend.overwrite(
        snapshot.project_spend().where(recent_filter)
    )
    warehouse.threshold_settings.append(snapshot.table("threshold_settings"))
    warehouse.project_owners.overwrite(snapshot.table("project_owners"))
    alerting.import_alert_log(
        warehouse, snapshot.table("alert_log").where(recent_filter)
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "UTC")
    for name, view in published_views.items():
        expected = Reports(warehouse)[name].toArrow()
        assert expected.num_rows > 0
        assert_same_rows(other_session.table(view).toArrow(), expected)


def test_monthly_model_run_returns_one_row_per_project_and_day(spark, damaged_tables):
    daily_pdf = forecasts.monthly_model_run(spark, damaged_tables).toPandas()
    assert not daily_pdf.duplicated(["project_id", "usage_start_date"]).any()
    assert (
        daily_pdf.in_forecast_view[daily_pdf.row_type == "history"].all()
        and not daily_pdf.in_forecast_view.all()
    )
    is_above = daily_pdf.anomaly_direction == "Above"
    assert (
        is_above == (daily_pdf.total_net_cost.astype(float) > daily_pdf.upper_bound)
    ).all()
    assert daily_pdf.is_unalerted.any() and is_above[daily_pdf.is_unalerted].all()

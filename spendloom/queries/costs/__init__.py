"""Queries for the daily summary and the cost reports used by finance and team leads."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.functions.money import MONEY, total
from spendloom.operators import allocation, bridges, credits, summary
from spendloom.plans.reports import Reports
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot
from spendloom.session import new_scratch_path

# Maps each report in a reporting run to the column summed for its total, or None if it has no total.
_REPORT_TOTALS = {
    **dict.fromkeys(
        (
            "daily_health",
            "net_cost_definitions",
            "regional_spend",
            "service_category_spend",
        ),
        "total_cost",
    ),
    **dict.fromkeys(
        (
            "project_daily_spend",
            "label_key_cost",
            "top_label_values",
            "team_chargeback",
            "folder_spend",
        ),
        "total_net_cost",
    ),
    **dict.fromkeys(("monthly_credit_report", "label_key_usage")),
}


def daily_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate cost, credits by type and usage per day and dimension combination, partitioned by usage date."""
    return summary.published(
        Snapshot(spark, folder, settings).summarized_warehouse().daily_summary.read()
    )


def reporting_view(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the summary table with net cost through the view used by reporting tools."""
    return spark.table(
        Snapshot(spark, folder, settings)
        .summarized_warehouse()
        .publish_reporting_view()
    )


def project_daily_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return daily net cost per project over the modelled period, for use in forecasts and alerts."""
    snapshot = Snapshot(spark, folder, settings)
    table = snapshot.new_warehouse().project_daily_spend
    table.overwrite(snapshot.project_spend())
    return table.read()


def daily_credits(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    after: date | None = None,
) -> DataFrame:
    """Return numeric cost and credits by type per usage date, optionally limited to dates later than ``after``."""
    return credits.daily_credits(Snapshot(spark, folder, settings).costs(after), after)


def monthly_credit_report(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    after: date | None = None,
) -> DataFrame:
    """Return `daily_credits` later than ``after`` (default: January 1) with monthly totals, formatted as currency."""
    return credits.monthly_credit_report(
        daily_credits(spark, folder, settings, after or settings.new_years_day)
    )


def net_cost_definitions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the three net cost definitions per project and month, to help choose one."""
    return allocation.net_cost_definitions(Snapshot(spark, folder, settings).costs())


def regional_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly spend per region, with location names for map visualizations."""
    snapshot = Snapshot(spark, folder, settings)
    return allocation.regional_spend(snapshot.costs(), snapshot.table("geo_regions"))


def team_chargeback(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate monthly net cost to teams by label and compute the month-over-month change."""
    return allocation.team_chargeback(
        Snapshot(spark, folder, settings).costs(), settings.labels.team_key
    )


def folder_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up monthly net cost to every project, folder and organization in the resource hierarchy."""
    return allocation.folder_spend(Snapshot(spark, folder, settings).costs())


def invoice_month_close(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each account's monthly usage with its invoice, using the summary table."""
    return Reports(Snapshot(spark, folder, settings).summarized_warehouse())[
        "invoice_month_close"
    ]


def list_price_savings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down savings from negotiated prices, consumption models and credits per account, service and month."""
    return bridges.list_price_savings(Snapshot(spark, folder, settings).items())


def cost_change_drivers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each service's monthly cost change to usage, price, and new or stopped SKUs using the summary table."""
    return Reports(Snapshot(spark, folder, settings).summarized_warehouse())[
        "cost_change_drivers"
    ]


def warehouse_report_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Write the main cost reports from the summary table alone, and return each report's row count and total."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.summarized_warehouse()
    warehouse.geo_regions.create(snapshot.table("geo_regions"))
    report_dfs = Reports(warehouse, date_range).write(
        list(_REPORT_TOTALS), new_scratch_path(spark, "reports")
    )
    stats_dfs = [
        report_dfs[name].agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            (total(amount_column) if amount_column else F.lit(None).cast(MONEY)).alias(
                "amount"
            ),
        )
        for name, amount_column in _REPORT_TOTALS.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), stats_dfs)

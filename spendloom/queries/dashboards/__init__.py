"""Queries that identify the dashboards and query jobs driving data warehouse cost."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.operators import dashboards
from spendloom.operators.dashboards import ChargeFilter
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot
from spendloom.sources.exports import with_decimal_amounts


def _load_dashboard_charges(
    spark: SparkSession, folder: str, settings: Settings, charge_filter: ChargeFilter
) -> DataFrame:
    export_df = with_decimal_amounts(Snapshot(spark, folder, settings).checked_export())
    return dashboards.dashboard_charges(export_df, charge_filter)


def data_source_hourly_cost(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    charge_filter: ChargeFilter = ChargeFilter(),
) -> DataFrame:
    """Return query count and cost per dashboard data source and hour, in local time."""
    return dashboards.hourly_cost(
        _load_dashboard_charges(spark, folder, settings, charge_filter),
        settings.time_zone,
    )


def expensive_jobs(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    charge_filter: ChargeFilter = ChargeFilter(),
) -> DataFrame:
    """Return the dashboard jobs with at least one expensive line item."""
    return dashboards.jobs(
        dashboards.filter_expensive_charges(
            _load_dashboard_charges(spark, folder, settings, charge_filter)
        ),
        settings.time_zone,
    )


def expensive_data_sources(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    charge_filter: ChargeFilter = ChargeFilter(),
) -> DataFrame:
    """Rank each project's data sources by the total cost of their expensive line items."""
    return dashboards.rank_data_sources(
        dashboards.filter_expensive_charges(
            _load_dashboard_charges(spark, folder, settings, charge_filter)
        )
    )


def expensive_job_details(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    charge_filter: ChargeFilter = ChargeFilter(),
) -> DataFrame:
    """Return the query text, user and time for each job in `expensive_jobs`."""
    job_history_df = Snapshot(spark, folder, settings).table("query_jobs")
    return dashboards.job_details(
        job_history_df,
        dashboards.filter_expensive_charges(
            _load_dashboard_charges(spark, folder, settings, charge_filter)
        ),
    )


def dashboard_cost_by_user(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    charge_filter: ChargeFilter = ChargeFilter(),
) -> DataFrame:
    """Attribute each dashboard data source's query cost to the users who ran its jobs."""
    job_history_df = Snapshot(spark, folder, settings).table("query_jobs")
    return dashboards.cost_by_user(
        _load_dashboard_charges(spark, folder, settings, charge_filter), job_history_df
    )

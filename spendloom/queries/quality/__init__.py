"""Data quality checks and reconciliations for the export, the warehouse tables and the load runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.functions.periods import Period
from spendloom.operators import export_fields, line_items, quality, runs, summary
from spendloom.plans import detail, refresh, run_log
from spendloom.plans.load_index import MAIN_EXPORT
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.plans.reports import ReportInputs
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot


def _materialize_summary(snapshot: Snapshot, items: DataFrame) -> DataFrame:
    table = snapshot.new_warehouse().daily_summary
    table.overwrite(summary.daily_summary(items))
    return table.read()


def _materialize_summary_at_bookmark(snapshot: Snapshot, items: DataFrame) -> DataFrame:
    start_date = snapshot.settings.start_date
    bookmark = run_log.position(snapshot.table("batch_log"), start_date).bookmark
    return _materialize_summary(
        snapshot, line_items.filter_by_ingest_date(items, start_date, bookmark)
    )


def export_field_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ingest date ranges in which each export field is populated, to track schema drift."""
    return export_fields.field_history(
        Snapshot(spark, folder, settings).checked_export()
    )


def export_quality_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each ingest day for missing fields, corrections, duplicates, unknown credits and late-arriving data."""
    return quality.export_quality(
        Snapshot(spark, folder, settings).checked_export(), settings.time_zone
    )


def approx_cost_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate quantiles of line item cost per service and month."""
    return quality.cost_quantiles(Snapshot(spark, folder, settings).items())


def ingest_partition_counts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    since: date | None = None,
) -> DataFrame:
    """Count stored line items per ingest day, for usage and ingestion from ``since`` on (default: last eight days)."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    detail.reload(warehouse, snapshot.checked_export(), settings.last_closed_day)
    since = since or settings.open_ingest_day - timedelta(days=8)
    return quality.ingest_day_counts(warehouse.usage_detail.read(), since)


def daily_health(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary's row count and cost per day, to help detect missing or duplicate loads."""
    items = Snapshot(spark, folder, settings).items()
    return quality.daily_health(
        summary.summary_by_key(items, "total_cost", "total_credits")
    )


def reconcile_daily_cost(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Reconcile daily cost between the raw export and a stored summary, optionally within ``date_range``."""
    snapshot = Snapshot(spark, folder, settings)
    items = line_items.filter_reportable_in_range(
        snapshot.checked_export(), settings, date_range
    )
    return quality.reconcile_cost(
        line_items.flatten(items), _materialize_summary(snapshot, items)
    )


def reconcile_stale_summary(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Return the days on which a summary loaded up to the bookmark is stale, optionally within ``date_range``."""
    snapshot = Snapshot(spark, folder, settings)
    items = line_items.filter_reportable_in_range(
        snapshot.checked_export(), settings, date_range
    )
    return quality.reconcile_usage(
        line_items.to_cost_rows(items),
        _materialize_summary_at_bookmark(snapshot, items),
    )


def legacy_row_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return totals by the legacy 17-field summary key, showing where distinct summary rows collide."""
    return summary.totals_by_legacy_key(Snapshot(spark, folder, settings).summary())


def batch_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each load run's status, duration and affected days, and whether it moved the bookmark."""
    return runs.audit_runs(Snapshot(spark, folder, settings).table("batch_log"))

"""A point-in-time snapshot of the input tables, and the base DataFrames shared by most queries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.operators import anomalies, baseline, line_items, series, summary
from spendloom.plans.warehouse import Warehouse
from spendloom.session import new_scratch_path
from spendloom.sources import exports, schemas

# Queries never read the system clock. Pass custom settings for a snapshot exported at a different time.
DEFAULT_SETTINGS = Settings(as_of=datetime(2025, 10, 23, 12, tzinfo=UTC))

TABLE_SCHEMAS = {
    "billing_export": schemas.BILLING_EXPORT,
    "recommendations_export": schemas.RECOMMENDATIONS_EXPORT,
    "query_jobs": schemas.QUERY_JOBS,
    "project_owners": schemas.PROJECT_OWNERS,
    "threshold_settings": schemas.THRESHOLD_SETTINGS,
    "alert_log": schemas.ALERT_LOG,
    "alert_calls": schemas.ALERT_CALLS,
    "delivery_receipts": schemas.DELIVERY_RECEIPTS,
    "model_evaluation": schemas.MODEL_EVALUATION,
    "model_info": schemas.MODEL_INFO,
    "batch_log": schemas.BATCH_LOG,
    "geo_regions": schemas.GEO_REGIONS,
}


class Snapshot:
    """The input tables in ``folder``, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.settings = settings

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def checked_export(self) -> DataFrame:
        """Read and validate the billing export, preserving its amount types and any undeclared columns."""
        return exports.read_billing_export(self.spark, self.path("billing_export"))

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), self.settings
        )

    def items(self, since: date | None = None) -> DataFrame:
        """Return the reportable line items with their usage dates."""
        return line_items.filter_reportable(self.checked_export(), self.settings, since)

    def costs(self, since: date | None = None) -> DataFrame:
        """Return the reportable line items as cost rows, with net cost."""
        return summary.with_net_cost(
            line_items.to_cost_rows(self.items(since)), self.settings.net_cost
        )

    def costs_on(self, days: Collection[date]) -> DataFrame:
        """Return the cost rows for the given usage days. Other days are pruned from the scan."""
        return line_items.to_cost_rows(
            line_items.filter_reportable_on_days(
                self.checked_export(), self.settings, days
            )
        )

    def summary(self) -> DataFrame:
        return summary.daily_summary(self.items())

    def summarized_warehouse(self) -> Warehouse:
        """Create a warehouse containing only the daily summary."""
        warehouse = self.new_warehouse()
        warehouse.daily_summary.overwrite(
            summary.daily_summary(self.items(), abridged=True)
        )
        return warehouse

    def project_spend(self) -> DataFrame:
        start_date = self.settings.first_spend_day
        return summary.project_daily_spend(self.costs(start_date), start_date)

    def training_series(self) -> DataFrame:
        return series.training_series(self.project_spend(), self.settings)

    def baseline_scores(self) -> DataFrame:
        return baseline.baseline_scores(self.project_spend(), self.settings)

    def anomaly_metrics(self) -> DataFrame:
        return anomalies.anomaly_metrics(self.baseline_scores())

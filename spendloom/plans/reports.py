"""Reports served from the stored tables, without scanning the raw export or refitting a model.

A report can be filtered to a period. A daily or monthly report then returns exactly the matching rows of the full
report, so it reads all the days that those rows depend on: the whole month for a monthly total, and the previous
month for a comparison. A report without a date column aggregates over the period itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.errors import SettingsError
from spendloom.functions.dates import days_between
from spendloom.functions.periods import Period
from spendloom.operators import (
    allocation,
    anomalies,
    bridges,
    credits,
    forecasting,
    labels,
    quality,
    summary,
    taxonomy,
)
from spendloom.plans import alerting
from spendloom.plans.warehouse import USAGE_DATE_COLUMN, Warehouse, stored
from spendloom.session import run_concurrently, shuffles_released
from spendloom.sources.tables import Table


@dataclass(frozen=True)
class ReportInputs:
    """The warehouse tables that reports read. If ``period`` is set, partitions outside it are not even listed."""

    warehouse: Warehouse
    period: Period | None = None

    @property
    def settings(self) -> Settings:
        return self.warehouse.settings

    def read(self, table: Table) -> DataFrame:
        return stored(
            table,
            "refresh",
            **({USAGE_DATE_COLUMN: days_between(*self.period)} if self.period else {}),
        )

    @cached_property
    def items(self) -> DataFrame:
        return self.read(self.warehouse.usage_detail).where(
            F.col(USAGE_DATE_COLUMN) >= self.settings.start_date
        )

    @cached_property
    def costs(self) -> DataFrame:
        return summary.with_net_cost(
            self.read(self.warehouse.daily_summary), self.settings.net_cost
        )

    @cached_property
    def labelled_costs(self) -> DataFrame:
        return summary.with_net_cost(
            self.read(self.warehouse.wide_summary), self.settings.net_cost
        )

    @cached_property
    def spend(self) -> DataFrame:
        return self.read(self.warehouse.project_daily_spend)

    @cached_property
    def models(self) -> DataFrame:
        return stored(self.warehouse.spend_models, "train")


@dataclass(frozen=True)
class Grain:
    """A report's time grain: maps a period to an output row filter and to the usage days that must be read."""

    keeps: Callable[[Period], Column]
    reads: Callable[[Period], Period | None] = Period._make


def _day_filter(period: Period, column: str = USAGE_DATE_COLUMN) -> Column:
    return F.col(column).between(*period)


def _month_filter(period: Period) -> Column:
    return F.col("usage_month").between(*period.whole_months())


def _invoice_month_filter(period: Period, column: str = "month") -> Column:
    return F.col(column).between(*(f"{day:%Y%m}" for day in period))


_UNDATED = Grain(lambda _: F.lit(True))
_DAYS = Grain(_day_filter)
_ANOMALY_DAYS = Grain(partial(_day_filter, column="anomaly_date"))
_DAYS_WITH_FULL_MONTH = Grain(_day_filter, Period.whole_months)
_MONTHS = Grain(_month_filter, Period.whole_months)
_MONTHS_WITH_PREVIOUS = Grain(_month_filter, Period.with_month_before)
_INVOICE_MONTHS = Grain(_invoice_month_filter, Period.whole_months)


def _invoice_bridge(data: ReportInputs) -> DataFrame:
    """Build the invoice bridge, also reading days outside the period because an invoice can bill usage of any age.

    For those days, predicate pushdown skips the row groups without a matching invoice month.
    """
    costs_df = data.costs
    if data.period:
        out_of_period_df = ReportInputs(data.warehouse).costs.where(
            ~_day_filter(data.period)
        )
        costs_df = costs_df.unionByName(
            out_of_period_df.where(_invoice_month_filter(data.period, "invoice_month"))
        )
    return allocation.invoice_bridge(costs_df)


def _monthly_credits(data: ReportInputs) -> DataFrame:
    """Build the credit report for days after January 1 of the current year, or of the period's year if earlier."""
    year_start = data.settings.new_years_day
    cutoff_date = (
        min(year_start, date(data.period.first.year, 1, 1))
        if data.period
        else year_start
    )
    return credits.monthly_credit_report(credits.daily_credits(data.costs, cutoff_date))


def _cost_changes(data: ReportInputs) -> DataFrame:
    return bridges.cost_change_drivers(
        data.costs, data.settings.start_date, data.settings.local_today
    )


def _chargeback(data: ReportInputs) -> DataFrame:
    return allocation.team_chargeback(data.costs, data.settings.labels.team_key)


def _category_spend(data: ReportInputs) -> DataFrame:
    return taxonomy.category_spend(
        taxonomy.monthly_product_spend(data.costs, data.settings.provider)
    )


def _forecast(
    build: Callable[[DataFrame, float, int], DataFrame], data: ReportInputs
) -> DataFrame:
    return build(
        data.models,
        data.settings.model.report_level,
        data.settings.model.report_horizon,
    )


def _model_metrics(data: ReportInputs) -> DataFrame:
    scores_df = forecasting.score_spend(
        data.models, data.spend, data.settings.model.anomaly_level
    )
    return anomalies.anomaly_metrics(scores_df)


def _unalerted_anomalies(data: ReportInputs) -> DataFrame:
    warehouse = data.warehouse
    alert_inputs = (
        warehouse.threshold_settings.read(),
        warehouse.project_owners.read(),
        alerting.read_committed_alerts(warehouse),
    )
    return anomalies.filter_unalerted(
        anomalies.eligible_anomalies(_model_metrics(data), *alert_inputs, data.settings)
    )


# Each report matches the built-in query of the same name. The last is the model-based `unalerted_anomalies`.
REPORTS: dict[str, tuple[Grain, Callable[[ReportInputs], DataFrame]]] = {
    "daily_summary": (_DAYS, lambda data: summary.published(data.costs)),
    "daily_health": (_DAYS, lambda data: quality.daily_health(data.costs)),
    "daily_credits": (_DAYS, lambda data: credits.daily_credits(data.costs)),
    "monthly_credit_report": (_DAYS_WITH_FULL_MONTH, _monthly_credits),
    "invoice_month_close": (_INVOICE_MONTHS, _invoice_bridge),
    "list_price_savings": (
        _MONTHS,
        lambda data: bridges.list_price_savings(data.items),
    ),
    "cost_change_drivers": (_MONTHS_WITH_PREVIOUS, _cost_changes),
    "net_cost_definitions": (
        _MONTHS,
        lambda data: allocation.net_cost_definitions(data.costs),
    ),
    "regional_spend": (
        _MONTHS,
        lambda data: allocation.regional_spend(
            data.costs, data.warehouse.geo_regions.read()
        ),
    ),
    "service_category_spend": (
        _UNDATED,
        lambda data: taxonomy.service_spend(data.costs),
    ),
    "product_category_spend": (_MONTHS, _category_spend),
    "project_daily_spend": (
        _DAYS,
        lambda data: summary.project_daily_spend(
            data.costs, data.settings.first_spend_day
        ),
    ),
    "team_chargeback": (_MONTHS_WITH_PREVIOUS, _chargeback),
    "folder_spend": (_MONTHS, lambda data: allocation.folder_spend(data.costs)),
    "label_key_usage": (_UNDATED, lambda data: labels.count_label_keys(data.costs)),
    "label_key_cost": (_UNDATED, lambda data: labels.cost_by_key(data.costs)),
    "top_label_values": (_UNDATED, lambda data: labels.top_values(data.costs)),
    "multi_label_spend": (
        _MONTHS,
        lambda data: allocation.multi_label_spend(data.labelled_costs),
    ),
    "actuals_and_forecast": (
        _DAYS,
        partial(_forecast, forecasting.actuals_and_forecast),
    ),
    "total_forecast": (_DAYS, partial(_forecast, forecasting.total_forecast)),
    "explain_forecast": (
        _DAYS,
        lambda data: forecasting.explain(
            data.models, data.settings.model.anomaly_level
        ),
    ),
    "model_anomaly_metrics": (_DAYS, _model_metrics),
    "model_unalerted_anomalies": (_ANOMALY_DAYS, _unalerted_anomalies),
}


class Reports:
    """A warehouse's reports, optionally filtered to ``days``, an inclusive (first, last) range of usage days."""

    def __init__(
        self, warehouse: Warehouse, days: tuple[date, date] | None = None
    ) -> None:
        self._warehouse = warehouse
        self._period = days and Period(*days)
        self._inputs: dict[Period | None, ReportInputs] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in REPORTS:
            raise SettingsError(
                f"{name} cannot be served from the stored tables; these can: {', '.join(REPORTS)}"
            )
        grain, build = REPORTS[name]
        input_period = self._period and grain.reads(self._period)
        report_df = build(
            self._inputs.setdefault(
                input_period, ReportInputs(self._warehouse, input_period)
            )
        )
        return report_df.where(grain.keeps(self._period)) if self._period else report_df

    def write(self, names: Sequence[str], output_dir: str) -> dict[str, DataFrame]:
        """Write the reports concurrently, each to a new directory ``output_dir/<name>``, and read them back."""
        spark = self._warehouse.spark
        reports = {name: self[name] for name in names}
        write_jobs = [
            partial(df.write.parquet, f"{output_dir}/{name}", compression="zstd")
            for name, df in reports.items()
        ]
        with shuffles_released(spark):
            run_concurrently(spark, *write_jobs)
        return {
            name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
            for name, df in reports.items()
        }

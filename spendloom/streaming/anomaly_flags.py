"""Streaming job that flags overspend while a day's line items are still arriving."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.errors import SpendloomError
from spendloom.functions.dates import usage_month
from spendloom.functions.money import MONEY, cast_or_fail, exact_decimal_type
from spendloom.operators import baseline, line_items, summary
from spendloom.operators.pruning import collect_distinct_dates
from spendloom.operators.series import COST, DAY, PROJECT, PROJECT_DAY
from spendloom.plans.warehouse import Warehouse
from spendloom.session import materialize
from spendloom.streaming import inbox, runner


def store_bands(warehouse: Warehouse, spend_df: DataFrame) -> None:
    """Compute weekday bands from daily project spend and store them as the stream's baseline."""
    warehouse.weekday_bands.overwrite(
        baseline.weekday_bands(baseline.baseline_scores(spend_df, warehouse.settings))
    )


def _merge_batch(warehouse: Warehouse, items: DataFrame, load_id: str) -> None:
    """Idempotently add a micro-batch to the running totals, then recompute the flags for the affected months."""
    settings = warehouse.settings
    totals_table = warehouse.running_spend
    dated_df = line_items.with_usage_day(items, settings.time_zone)
    costs_df = summary.with_net_cost(
        line_items.to_cost_rows(dated_df), settings.net_cost
    )
    batch_totals_df = materialize(
        costs_df.where(
            F.col(PROJECT).isNotNull() & (F.col(DAY) >= settings.first_spend_day)
        )
        .groupBy(*PROJECT_DAY, usage_month())
        .agg(summary.sum_measure(costs_df, COST).alias(COST))
    )

    def add_batch_totals(existing_df: DataFrame) -> DataFrame:
        cost_type = exact_decimal_type(
            existing_df.schema[COST].dataType, batch_totals_df.schema[COST].dataType
        )
        combined_df = (
            existing_df.drop("last_load")
            .withColumn(COST, cast_or_fail(F.col(COST), cost_type))
            .unionByName(batch_totals_df)
        )
        total_cost = summary.sum_measure(combined_df, COST).alias(COST)
        return combined_df.groupBy(*PROJECT_DAY, "usage_month").agg(
            total_cost, F.lit(load_id).alias("last_load")
        )

    if months := collect_distinct_dates(batch_totals_df, "usage_month"):
        totals_table.finish_update()
        if (
            totals_table.read(usage_month=months)
            .where(F.col("last_load") == load_id)
            .isEmpty()
        ):
            totals_table.update(add_batch_totals, usage_month=months)
        spend_df = (
            totals_table.read(usage_month=months)
            .drop("last_load")
            .withColumn(COST, F.col(COST).cast(MONEY))
        )
        flags_df = baseline.find_overspent_days(
            spend_df, warehouse.weekday_bands.read()
        )
        warehouse.anomaly_flags.replace(flags_df, usage_month=months)


def stream_anomaly_flags(
    warehouse: Warehouse,
    export: inbox.StreamSource,
    through: date | None = None,
    continuous: runner.ContinuousMode | None = None,
) -> StreamingQuery:
    """Maintain ``anomaly_flags`` as the set of project-days whose running net cost exceeds their stored band.

    Running totals are partitioned by month, so a micro-batch rewrites only its own months, and the modelled history
    window advances with the current date. A correction that brings a day back within its band removes the flag.
    Rows ingested after ``through`` are ignored.
    """
    if not warehouse.weekday_bands.exists():
        raise SpendloomError(
            f"{warehouse.weekday_bands.path} does not exist; train, or store the bands, first"
        )
    return inbox.start(
        export, warehouse, "anomaly-flags", _merge_batch, through, continuous
    )

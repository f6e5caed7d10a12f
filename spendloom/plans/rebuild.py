"""Recompute each reporting table from its upstream table, for selected usage days or in full."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators import labels, line_items, recommendations, summary, taxonomy
from spendloom.plans.warehouse import USAGE_DATE_COLUMN, Warehouse
from spendloom.session import materialize, run_concurrently
from spendloom.sources.tables import Table

# The usage days to rebuild, or None for all of them.
Days = Sequence[date] | None

# Refreshes one or more tables for the given days.
Stage = Callable[[Warehouse, Days], None]

# Transforms the upstream table's rows into the target table's rows.
TableBuilder = Callable[[DataFrame], DataFrame]


def _rebuild(source: Table, days: Days, *builders: tuple[Table, TableBuilder]) -> None:
    """Recompute the given days of the target tables concurrently, listing the files of ``source`` once."""
    if days is not None and not days:
        return
    source_df = source.read() if days is None else source.read(usage_start_date=days)

    def write_target(target: Table, build: TableBuilder) -> None:
        target_df = build(source_df)
        if days is None:
            target.overwrite(target_df)
        elif target.is_like(target_df):
            target.replace(target_df, usage_start_date=days)
        else:
            # External readers need one schema across files, so a new column or wider decimal forces a full rewrite.
            target.overwrite(build(source.read()))

    run_concurrently(
        source.spark, *[partial(write_target, *entry) for entry in builders]
    )


def rebuild_summary(warehouse: Warehouse, days: Days) -> None:
    """Recompute the given days of the daily summary from the detail table."""

    def summarize(detail_df: DataFrame) -> DataFrame:
        return summary.daily_summary(
            detail_df.where(F.col(USAGE_DATE_COLUMN) >= warehouse.settings.start_date),
            abridged=True,
        )

    _rebuild(warehouse.usage_detail, days, (warehouse.daily_summary, summarize))


def rebuild_project_spend(warehouse: Warehouse, days: Days) -> None:
    """Refresh the sliding window of project spend.

    Besides recomputing the given days, this backfills missing days and deletes those outside the window.
    The result matches a full rebuild without scanning the whole year's summary every day.
    """
    settings = warehouse.settings
    table = warehouse.project_daily_spend
    first_day = settings.first_spend_day

    def build_project_spend(df: DataFrame) -> DataFrame:
        return summary.project_daily_spend(
            summary.with_net_cost(df, settings.net_cost), first_day, by_day=True
        )

    if days is not None:
        existing_days = set(
            table.read().agg(F.collect_set(USAGE_DATE_COLUMN)).first()[0]
        )
        summary_days = {
            date.fromisoformat(day) for (day,) in warehouse.daily_summary.partitions()
        }
        stale_days = {
            day for day in {*days, *(summary_days - existing_days)} if day >= first_day
        }
        days = sorted(stale_days | {day for day in existing_days if day < first_day})
    _rebuild(warehouse.daily_summary, days, (table.unshuffled(), build_project_spend))


def get_label_builders(warehouse: Warehouse) -> dict[str, tuple[Table, TableBuilder]]:
    """Return the label tables and the wide table by name, each with the summary projection that populates it."""
    pivots = warehouse.pivots
    tables = warehouse.label_tables
    builders = {
        name: (tables[name], partial(labels.label_table, pivot=pivot))
        for name, pivot in pivots.items()
    }
    return {
        "wide_summary": (
            warehouse.wide_summary,
            partial(labels.wide_summary, chosen=pivots.values()),
        )
    } | builders


def rebuild_label_tables(warehouse: Warehouse, days: Days) -> None:
    """Concurrently recompute the given days of the label tables and the wide table from the summary."""
    _rebuild(warehouse.daily_summary, days, *get_label_builders(warehouse).values())


def rebuild_derived_tables(warehouse: Warehouse, days: Days) -> None:
    """Recompute the given days of all tables derived from the summary."""
    stages = rebuild_label_tables, rebuild_project_spend
    run_concurrently(
        warehouse.spark, *[partial(stage, warehouse, days) for stage in stages]
    )


SUMMARY_ONLY: tuple[Stage, ...] = (rebuild_summary,)
ALL_STAGES: tuple[Stage, ...] = (rebuild_summary, rebuild_derived_tables)


def run_stages(warehouse: Warehouse, stages: Sequence[Stage], days: Days) -> None:
    for stage in stages:
        stage(warehouse, days)


def _get_product_arrivals(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    settings = warehouse.settings
    items_df = line_items.with_usage_day(
        line_items.filter_by_ingest_date(export, settings.start_date),
        settings.time_zone,
    )
    return taxonomy.product_arrivals(
        line_items.flatten(items_df, "ingest_date"), settings.provider
    )


def rebuild_taxonomy(warehouse: Warehouse, export: DataFrame) -> None:
    """Overwrite the product dimension, including products first seen on the ingest day that is still open."""
    warehouse.product_arrivals.overwrite(_get_product_arrivals(warehouse, export))


def extend_taxonomy(warehouse: Warehouse, *batches: DataFrame) -> None:
    """Add any new products in the line items of ``batches`` to the product dimension."""
    table = warehouse.product_arrivals
    table.finish_update()
    # Materialize first, or Spark would push the comparison, and with it the classification, down to the line items.
    product_dfs = [
        materialize(_get_product_arrivals(warehouse, batch_df)) for batch_df in batches
    ]

    def merge_products(existing_df: DataFrame) -> DataFrame:
        return taxonomy.get_earliest_arrivals(
            reduce(lambda acc, df: acc.unionByName(df), product_dfs, existing_df)
        )

    if (
        not table.exists()
        or not merge_products(table.read()).subtract(table.read()).isEmpty()
    ):
        table.update(merge_products)


def remove_products_since(warehouse: Warehouse, since: date) -> None:
    """Delete the products first ingested on or after ``since``, without reading any line items."""
    table = warehouse.product_arrivals
    if table.exists():
        table.update(
            lambda df: df.where(
                ~(F.col(taxonomy.FIRST_INGESTED) >= since).eqNullSafe(True)
            )
        )


def rebuild_recommendations(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Overwrite the table of current recommendations."""
    settings = warehouse.settings
    if settings.snapshot_per_organization:
        current_df = recommendations.get_current_per_organization(snapshots)
    else:
        current_df = recommendations.get_current_recommendations(snapshots)
    warehouse.latest_recommendations.overwrite(
        recommendations.flatten(current_df, settings.provider)
    )

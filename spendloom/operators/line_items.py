"""Transform nested billing export rows into flat cost rows.

*Cost rows* have the columns of the daily summary at any grain. `to_cost_rows` derives them from line
items without a shuffle, and the stored summary uses the same columns, so every additive report runs
unchanged on either. Column pruning limits the scan to the export fields that a report needs.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.functions.dates import (
    days_between,
    local_day,
    local_midnight,
    on_local_days,
)
from spendloom.functions.entries import ENTRY_LISTS, EntryList, compact_lists
from spendloom.sources.exports import with_decimal_amounts

# Summary dimensions, mapped to their source export field or entry list.
DIMENSIONS: dict[str, str | EntryList] = {
    "billing_account_id": "billing_account_id",
    "usage_start_date": "usage_start_date",
    "project_id": "project.id",
    "project_name": "project.name",
    "sku_description": "sku.description",
    "sku_id": "sku.id",
    "service_description": "service.description",
    "service_id": "service.id",
    **{entry_list.text_column: entry_list for entry_list in ENTRY_LISTS},
    "location_region": "location.region",
    "project_ancestry_numbers": "project.ancestry_numbers",
    "transaction_type": "transaction_type",
    "usage_unit": "usage.unit",
    "usage_pricing_unit": "usage.pricing_unit",
    "invoice_month": "invoice.month",
    "consumption_model_id": "consumption_model.id",
    "consumption_model_description": "consumption_model.description",
}

# Summary measures, mapped to the export field or credit type they aggregate.
COST_FIELDS = {
    "total_cost": "cost",
    "total_cost_at_list": "cost_at_list",
    "total_cost_at_effective_price_default": "cost_at_effective_price_default",
    "total_cost_at_list_consumption_model": "cost_at_list_consumption_model",
}
CREDIT_TYPES = {
    "total_discount": "DISCOUNT",
    "total_promotion": "PROMOTION",
    "total_sud": "SUSTAINED_USAGE_DISCOUNT",
    "total_rcud": "COMMITTED_USAGE_DISCOUNT",
    "total_fcud_legacy": "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE",
    "total_fee_utilization_offset_credits": "FEE_UTILIZATION_OFFSET",
    "total_free_tier": "FREE_TIER",
    "total_reseller_margin": "RESELLER_MARGIN",
    "total_subscription_benefit": "SUBSCRIPTION_BENEFIT",
}
USAGE_FIELDS = {
    "total_usage_amount": "usage.amount",
    "total_usage_amount_in_pricing_units": "usage.amount_in_pricing_units",
}
MEASURES = (*COST_FIELDS, "total_credits", *CREDIT_TYPES, *USAGE_FIELDS)


def filter_by_ingest_date(
    export_df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return rows ingested from ``start_date`` through the optional ``end_date``, inclusive."""
    ingest_date = F.col("ingest_date")
    return export_df.where(
        ingest_date >= start_date
        if end_date is None
        else ingest_date.between(start_date, end_date)
    )


def with_usage_day(items_df: DataFrame, time_zone: str) -> DataFrame:
    """Add ``usage_start_date``, the usage date in the billing time zone."""
    return items_df.withColumn(
        "usage_start_date", local_day("usage_start_time", time_zone)
    )


def filter_reportable(
    export_df: DataFrame, settings: Settings, since: date | None = None
) -> DataFrame:
    """Return line items from closed ingest dates with usage on or after the configured start date.

    ``since`` sets a later minimum usage date. Both filters are pushed down to the scan as simple comparisons.
    """
    min_usage_time = local_midnight(
        max(since or date.min, settings.start_date), settings.time_zone
    )
    closed_df = filter_by_ingest_date(
        export_df, settings.start_date, settings.last_closed_day
    )
    return with_usage_day(
        closed_df.where(F.col("usage_start_time") >= min_usage_time), settings.time_zone
    )


def filter_reportable_on_days(
    export_df: DataFrame, settings: Settings, days: Collection[date]
) -> DataFrame:
    """Return reportable line items for the given usage dates, pushed down as ``usage_start_time`` ranges."""
    reportable_days = [day for day in days if day >= settings.start_date]
    return filter_reportable(
        export_df.where(
            on_local_days("usage_start_time", reportable_days, settings.time_zone)
        ),
        settings,
    )


def filter_reportable_in_range(
    export_df: DataFrame, settings: Settings, date_range: tuple[date, date] | None
) -> DataFrame:
    """Return reportable line items in the inclusive ``date_range``, or all of them if it is None."""
    return (
        filter_reportable(export_df, settings)
        if date_range is None
        else filter_reportable_on_days(export_df, settings, days_between(*date_range))
    )


@cache
def _flat_columns() -> list[Column]:
    dimensions = [
        (
            F.col(source)
            if isinstance(source, str)
            else source.as_text(F.col(source.export_field))
        ).alias(name)
        for name, source in DIMENSIONS.items()
    ]
    amounts = [
        F.expr(f"coalesce({field}, 0)").alias(name)
        for name, field in (COST_FIELDS | USAGE_FIELDS).items()
    ]
    return [
        *dimensions,
        *amounts,
        F.lit(1).cast("long").alias("line_items"),
        F.col("credits"),
    ]


def _entry_columns(items_df: DataFrame) -> list[Column]:
    """Return the entry list columns, dropping any struct fields other than the key and value."""
    columns = []
    source_schema = items_df.select(
        *[entry_list.export_field for entry_list in ENTRY_LISTS]
    ).schema
    for entry_list, field in zip(ENTRY_LISTS, source_schema):
        column = F.col(entry_list.export_field)
        if field.dataType.elementType.names != [
            entry_list.key_field,
            entry_list.value_field,
        ]:
            column = F.arrays_zip(
                column[entry_list.key_field], column[entry_list.value_field]
            ).cast(entry_list.data_type)
        columns.append(column.alias(entry_list.column))
    return columns


def flatten(items_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten each line item to one row, leaving ``credits`` as an array. Requires ``usage_start_date``."""
    return with_decimal_amounts(items_df).select(
        *_flat_columns(), *_entry_columns(items_df), *passthrough_cols
    )


@cache
def _credit_columns() -> dict[str, Column]:
    first_row_measures = {
        name: F.expr(f"CASE WHEN credit_position > 0 THEN 0 ELSE {name} END")
        for name in (*COST_FIELDS, *USAGE_FIELDS, "line_items")
    }
    credits_by_type = {
        name: F.expr(
            f"CASE WHEN credit.type = '{credit_type}' THEN coalesce(credit.amount, 0) ELSE 0 END"
        )
        for name, credit_type in CREDIT_TYPES.items()
    }
    return {
        **first_row_measures,
        "total_credits": F.expr("coalesce(credit.amount, 0)"),
        **credits_by_type,
    }


def to_cost_rows(
    items_df: DataFrame, *passthrough_cols: str, abridged: Collection[EntryList] = ()
) -> DataFrame:
    """Explode line items with ``usage_start_date`` into cost rows, one per credit and at least one per item.

    Item-level amounts appear only on an item's first row, so multiple credits do not double-count its cost.
    Exploding the array keeps the scan and partial aggregation in one whole-stage codegen stage, which a
    higher-order function would break. Entry lists in ``abridged`` are null wherever their text column
    fully represents them.
    """
    # Compact the lists before that stage, or its generated code grows too large for the JVM to compile.
    return (
        compact_lists(flatten(items_df, *passthrough_cols), abridged)
        .select("*", F.posexplode_outer("credits").alias("credit_position", "credit"))
        .withColumns(_credit_columns())
        .drop("credits", "credit_position", "credit")
    )

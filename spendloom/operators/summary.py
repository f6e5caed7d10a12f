"""Daily summary, net cost and per-project spend aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from spendloom import bundles
from spendloom.config import NET_COST_FORMULA
from spendloom.functions.entries import ENTRY_LISTS, restore_lists
from spendloom.functions.keys import concatenated_key, row_key
from spendloom.functions.money import (
    MONEY,
    widen_decimal_columns,
    cast_or_fail,
    exact_decimal_type,
    zero_if_null,
    subtotal,
    subtotals,
    totals,
)
from spendloom.operators.line_items import (
    DIMENSIONS,
    MEASURES,
    USAGE_FIELDS,
    to_cost_rows,
)

# Summary columns exposed to reporting tools.
PUBLISHED_COLUMNS = ("pk", *DIMENSIONS, *MEASURES)
PUBLISHED_SCHEMA = ", ".join(
    f"{name} {MONEY if name in MEASURES else 'date' if name == 'usage_start_date' else 'string'}"
    for name in PUBLISHED_COLUMNS
)
# The stored summary also keeps the entry lists, because their serialized form cannot always be parsed back.
SUMMARY_SCHEMA = ", ".join(
    [
        PUBLISHED_SCHEMA,
        "line_items bigint",
        *(f"{entry_list.column} {entry_list.data_type}" for entry_list in ENTRY_LISTS),
    ]
)
PROJECT_SPEND_SCHEMA = f"project_id string, project_name string, usage_start_date date, total_net_cost {MONEY}"

# Cost rows that match on these columns also share most of their other dimensions.
_CLUSTER_COLUMNS = ("project_id", "all_labels", "sku_id")

# Fields of the legacy summary key, in the order that existing reports hash them.
LEGACY_KEY_FIELDS = (
    "billing_account_id",
    "project_id",
    "project_name",
    "usage_start_date",
    "invoice_month",
    "sku_description",
    "sku_id",
    "service_description",
    "service_id",
    "all_labels",
    "all_system_labels",
    "all_project_labels",
    "all_tags",
    "location_region",
    "project_ancestry_numbers",
    "usage_unit",
    "consumption_model_id",
)


@cache
def summary_key() -> Column:
    """Return the primary key column ``pk``, derived from the dimensions."""
    return row_key(list(DIMENSIONS)).alias("pk")


@cache
def _measure(name: str, delivered: DataType) -> Column:
    return cast_or_fail(
        subtotal(name), exact_decimal_type(delivered, is_quantity=name in USAGE_FIELDS)
    )


def sum_measure(costs_df: DataFrame, name: str) -> Column:
    """Sum a measure and cast it to its storage type, preserving the input scale with a minimum of six."""
    return _measure(name, costs_df.schema[name].dataType)


def _aggregate_costs(
    costs_df: DataFrame,
    keys: Sequence[str],
    colocate_by: str | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Group cost rows by ``keys`` and sum the available measures, using the same types as `sum_measure`."""
    # With the list columns, Spark would use a sort-based aggregation, sorting wide rows on both sides of the shuffle.
    measure_types = {
        field.name: exact_decimal_type(
            field.dataType, is_quantity=field.name in USAGE_FIELDS
        )
        for field in costs_df.schema
        if field.name in MEASURES
    }
    return bundles.sum_by_day(
        costs_df,
        "usage_start_date",
        keys,
        measure_types | {"line_items": LongType()},
        colocate_by,
        cluster_by,
    )


def daily_summary(items_df: DataFrame, abridged: bool = False) -> DataFrame:
    """Aggregate cost, credits by type and usage over the 21 dimensions, with a unique ``pk`` per row.

    The output is partitioned by usage day, so writing it needs no further shuffle. Day counts are computed eagerly.
    Lists that can be restored from their serialized form are not shuffled. With ``abridged`` they stay null, as stored.
    """
    costs_df = to_cost_rows(items_df, abridged=ENTRY_LISTS)
    summary_df = _aggregate_costs(
        costs_df, list(DIMENSIONS), "project_id", _CLUSTER_COLUMNS
    ).select(summary_key(), "*")
    summary_df = summary_df.selectExpr(
        *PUBLISHED_COLUMNS,
        "line_items",
        *[entry_list.column for entry_list in ENTRY_LISTS],
    )
    return summary_df if abridged else restore_lists(summary_df, ENTRY_LISTS)


def summary_by_key(items_df: DataFrame, *columns: str) -> DataFrame:
    """Return the `daily_summary` rows without their dimensions, shuffling only the compact key in their place.

    ``columns`` selects the measures and lists to include besides ``line_items``. Defaults to all of them.
    """
    selected_columns = columns or (
        *MEASURES,
        "line_items",
        *[entry_list.column for entry_list in ENTRY_LISTS],
    )
    costs_df = to_cost_rows(items_df).select(
        summary_key(),
        "usage_start_date",
        *dict.fromkeys([*selected_columns, "line_items"]),
    )
    return _aggregate_costs(costs_df, ["pk", "usage_start_date"])


def published(summary_df: DataFrame) -> DataFrame:
    """Drop the summary's internal columns. Measures are not rounded, because consumers aggregate them further."""
    return widen_decimal_columns(summary_df.selectExpr(*PUBLISHED_COLUMNS))


def with_net_cost(costs_df: DataFrame, formula: str = NET_COST_FORMULA) -> DataFrame:
    """Add ``total_net_cost`` to cost rows."""
    return costs_df.withColumn("total_net_cost", F.expr(formula))


def reporting_columns(
    summary_df: DataFrame, formula: str = NET_COST_FORMULA
) -> list[str]:
    """Return the select list for the reporting view over ``summary_df``: the `published` columns plus net cost."""
    scales = {name: summary_df.schema[name].dataType.scale for name in MEASURES}
    max_money_scale = max(
        scale for name, scale in scales.items() if name not in USAGE_FIELDS
    )
    measure_exprs = [
        f"CAST({name} AS decimal(38,{scale})) AS {name}"
        for name, scale in scales.items()
    ]
    return [
        "pk",
        *DIMENSIONS,
        *measure_exprs,
        f"CAST({formula} AS decimal(38,{max_money_scale})) AS total_net_cost",
    ]


def cost_after_commitments() -> Column:
    """Return cost net of spend-based commitment credits, as used in finance reports and attribution."""
    return F.col("total_cost") + F.col("total_fcud_legacy")


def cost_after_credits() -> Column:
    """Return cost net of all credit types, which is the invoiced amount."""
    return F.col("total_cost") + F.col("total_credits")


def project_daily_spend(
    net_costs_df: DataFrame, since: date, by_day: bool = False
) -> DataFrame:
    """Sum net cost by project id, project name and usage day, on or after ``since``.

    With ``by_day`` the output is partitioned like `daily_summary`, so writing it needs no further shuffle.
    """
    date_col = "usage_start_date"
    amount_col = "total_net_cost"
    keys = ["project_id", "project_name", date_col]
    recent_df = net_costs_df.where(F.col(date_col) >= since)
    if not by_day:
        return recent_df.groupBy(keys).agg(*totals(amount_col))
    sum_type = recent_df.agg(F.sum(amount_col)).schema[0].dataType
    amounts_df = recent_df.select(
        *keys, zero_if_null(F.col(amount_col).cast(sum_type)).alias(amount_col)
    )
    totals_df = bundles.sum_by_day(
        amounts_df, date_col, keys, {amount_col: sum_type}, "project_id", ["project_id"]
    )
    return totals_df.withColumn(amount_col, F.col(amount_col).cast(MONEY))


def sku_daily_costs(costs_df: DataFrame) -> DataFrame:
    """Aggregate costs by project, day, service and SKU, as a smaller alternative to the summary for attribution."""
    keys = ("project_id", "usage_start_date", "service_description", "sku_description")
    return costs_df.groupBy(*keys).agg(*subtotals("total_cost", "total_fcud_legacy"))


def service_daily_totals(net_summary_df: DataFrame) -> DataFrame:
    """Return the summary row count, cost, credits and net cost per usage day, project and service."""
    return net_summary_df.groupBy(
        "usage_start_date", "project_id", "service_description"
    ).agg(
        F.count("*").alias("summary_rows"),
        *totals("total_cost", "total_credits", "total_net_cost"),
    )


def totals_by_legacy_key(summary_df: DataFrame) -> DataFrame:
    """Return the summary row count and cost per legacy 17-field key. A count above one indicates a key collision."""
    return summary_df.groupBy(
        concatenated_key(LEGACY_KEY_FIELDS).alias("legacy_pk"), "usage_start_date"
    ).agg(F.count("*").alias("summary_rows"), *totals("total_cost"))

"""Pivot selected label and tag keys into columns, and profile keys to decide which to pivot."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.config import ColumnKeys, Settings
from spendloom.functions.entries import (
    LABEL_LISTS,
    LABELS,
    PROJECT_LABELS,
    SYSTEM_LABELS,
    TAGS,
    EntryList,
)
from spendloom.functions.money import totals
from spendloom.operators.ranking import top_rows
from spendloom.operators.summary import PUBLISHED_COLUMNS

ROW_KEY = ["pk", "usage_start_date"]

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


@dataclass(frozen=True)
class PivotSpec:
    """The columns to pivot from one array of key-value entries."""

    entries: EntryList
    keys: ColumnKeys

    def column_types(self) -> list[str]:
        return [f"{name} string" for name in self.keys]


def pivots(settings: Settings) -> dict[str, PivotSpec]:
    """Return the pivot specs for the four label tables, keyed by table name."""
    return {
        "label_table": PivotSpec(LABELS, settings.labels.resource),
        "project_label_table": PivotSpec(PROJECT_LABELS, settings.labels.project),
        "system_label_table": PivotSpec(
            SYSTEM_LABELS, settings.provider.machine_columns
        ),
        "tag_table": PivotSpec(TAGS, settings.labels.tags),
    }


def _pivot_labels(
    summary: DataFrame,
    passthrough_columns: Collection[str],
    chosen: Collection[PivotSpec],
) -> DataFrame:
    """Pivot labels into columns, computing positions in a separate step so each row's keys are extracted only once."""
    column_specs = [
        (name, pivot.entries, keys)
        for pivot in chosen
        for name, keys in pivot.keys.items()
    ]
    positions = summary.withColumns(
        {name: entries.first_position(keys) for name, entries, keys in column_specs}
    )
    return positions.select(
        *passthrough_columns,
        *[
            entries.value_at(F.col(name)).alias(name)
            for name, entries, _ in column_specs
        ],
    )


def label_table(summary: DataFrame, pivot: PivotSpec) -> DataFrame:
    """Return each summary row's key and the first value for each pivoted label key."""
    return _pivot_labels(summary, ROW_KEY, [pivot])


def wide_summary(summary: DataFrame, chosen: Collection[PivotSpec]) -> DataFrame:
    """Add all chosen label columns to the summary using a projection, with no join or shuffle."""
    return _pivot_labels(summary, PUBLISHED_COLUMNS, chosen)


def join_label_tables(summary: DataFrame, *label_tables: DataFrame) -> DataFrame:
    """Left join stored label tables to the summary. The join key is unique, so there is no fan-out."""
    return reduce(
        lambda acc, labels: acc.join(labels, ROW_KEY, "left"), label_tables, summary
    )


def profile_label_values(wide_table: DataFrame, columns: Collection[str]) -> DataFrame:
    """Compute row count, cost and date range for each value, including null, of the given label columns."""
    return (
        wide_table.unpivot(
            ["usage_start_date", "total_cost"],
            list(columns),
            "column_name",
            "label_value",
        )
        .groupBy("column_name", "label_value")
        .agg(
            F.count("*").alias("summary_rows"),
            *totals("total_cost"),
            F.min("usage_start_date").alias("first_day"),
            F.max("usage_start_date").alias("last_day"),
        )
    )


def _explode_labels(costs: DataFrame) -> DataFrame:
    """Explode costs to one row per resource label. Unlabelled rows are kept once, with the key ``''``."""
    has_label = F.col("label_position").isNotNull()
    return costs.select(
        "*", F.posexplode_outer(LABELS.column).alias("label_position", "label")
    ).withColumns(
        {
            "label_key": F.when(has_label, LABELS.key_of(F.col("label"))).otherwise(""),
            "label_value": F.when(has_label, LABELS.value_of(F.col("label"))),
        }
    )


def count_label_keys(summary: DataFrame) -> DataFrame:
    """Count summary rows per resource label key."""
    return (
        _explode_labels(summary)
        .groupBy("label_key")
        .agg(F.count("*").alias("summary_rows"))
    )


def cost_by_key(net_costs: DataFrame) -> DataFrame:
    """Sum net cost per resource label key. A row is counted once per label, so the groups overlap."""
    return (
        _explode_labels(net_costs).groupBy("label_key").agg(*totals("total_net_cost"))
    )


def cost_by_value(net_costs: DataFrame) -> DataFrame:
    """Sum net cost per resource label key and value. Groups overlap, as in `cost_by_key`."""
    return (
        _explode_labels(net_costs)
        .groupBy("label_key", "label_value")
        .agg(*totals("total_net_cost"))
    )


def top_values(net_costs: DataFrame, n: int = 1000) -> DataFrame:
    """Return the top ``n`` label key-value pairs by net cost."""
    sort_order = [F.desc("total_net_cost"), F.asc("label_key"), F.asc("label_value")]
    return top_rows(cost_by_value(net_costs), sort_order, n, "cost_rank")


def _approx_count_distinct(value: Column) -> Column:
    # Hash values first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_PRECISION
    )
    return F.hll_sketch_estimate(sketch)


def key_cardinality(costs: DataFrame) -> DataFrame:
    """Compute the exact entry count and approximate distinct value and project counts per label list and key."""
    stack_args = [
        value
        for entries in LABEL_LISTS
        for value in (F.lit(entries.column), F.col(entries.column))
    ]
    return (
        costs.select(
            "*",
            F.stack(F.lit(len(LABEL_LISTS)), *stack_args).alias("list_name", "list"),
        )
        .select(
            "project_id",
            "line_items",
            "list_name",
            F.inline("list").alias("label_key", "label_value"),
        )
        .where(F.col("label_key").isNotNull())
        .groupBy("list_name", "label_key")
        .agg(
            F.sum("line_items").alias("entries"),
            _approx_count_distinct(F.col("label_value")).alias("distinct_values"),
            _approx_count_distinct(F.col("project_id")).alias("distinct_projects"),
        )
    )

"""Attribute anomalies to services and SKUs, processing all anomalies in one batch.

A *target* is a distinct project and anomaly date. Each target needs nine days of costs, and only those are
read. Costs are pre-aggregated by day before being shuffled to the targets, so all joins are equi-joins in
which a cost row matches at most nine targets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import zero_if_null, format_plain_dollars, total
from spendloom.operators.pruning import (
    MAX_BROADCAST_KEYS,
    CostSource,
    MaterializedRows,
    prune_to_project_days,
)
from spendloom.operators.ranking import top_k_per_group
from spendloom.operators.summary import cost_after_commitments
from spendloom.session import disable_broadcast

TARGET_KEY = ["project_id", "anomaly_date"]
SERVICE = "service_description"
SKU = "sku_description"
NO_PROJECT = "No Project ID"
NO_SERVICE = "No Service Description"
NO_GROWTH = "No significant service increases found."

# Maps each comparison offset, in days before the anomaly date, to its cost column.
COST_COLUMNS = {
    0: "cost_target_date",
    1: "cost_1_day_ago",
    **{days: f"cost_{days}_days_ago" for days in (2, 3, 4, 7, 14, 21, 30)},
}
RECENT_COST_COLUMNS = {days: name for days, name in COST_COLUMNS.items() if days <= 3}
TARGET_COST = COST_COLUMNS[0]


def get_targets(alerts: DataFrame) -> DataFrame:
    """Return the distinct project-days in ``alerts``, excluding null dates."""
    return alerts.select(TARGET_KEY).where(F.col("anomaly_date").isNotNull()).distinct()


def materialize_targets(targets: DataFrame) -> MaterializedRows:
    """Materialize ``targets`` and record their dates, which determine the days of cost data to read."""
    return MaterializedRows.stored(targets, "anomaly_date")


def _expand_comparison_days(targets: DataFrame, offsets: Sequence[int]) -> DataFrame:
    exploded = targets.withColumn("days_ago", F.explode(F.lit(list(offsets))))
    return exploded.withColumn(
        "usage_start_date", F.date_sub("anomaly_date", F.col("days_ago"))
    )


def _project_id_or_default() -> Column:
    return F.coalesce("project_id", F.lit(NO_PROJECT)).alias("project_id")


def daily_costs(costs: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate cost after commitments by project, day, service and any ``extra_keys``."""
    service = F.coalesce(SERVICE, F.lit(NO_SERVICE)).alias(SERVICE)
    return costs.groupBy(
        _project_id_or_default(), "usage_start_date", service, *extra_keys
    ).agg(total(cost_after_commitments()).alias("cost"))


def get_comparison_costs(
    costs: CostSource,
    targets: MaterializedRows,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prune ``costs`` to the projects and comparison days of ``targets``."""
    return prune_to_project_days(
        costs,
        targets,
        _project_id_or_default(),
        COST_COLUMNS.keys(),
        max_broadcast_keys,
    )


def get_comparison_sku_costs(costs: CostSource, targets: MaterializedRows) -> DataFrame:
    """Return `daily_costs` per SKU for the rows selected by `get_comparison_costs`."""
    return daily_costs(get_comparison_costs(costs, targets), SKU)


def get_comparison_service_costs(
    costs: CostSource, targets: MaterializedRows
) -> DataFrame:
    """Return `pivot_service_costs` for ``targets``, using only the rows selected by `get_comparison_costs`."""
    return pivot_service_costs(
        daily_costs(get_comparison_costs(costs, targets)), targets.rows
    )


def _pivot_costs_by_offset(
    daily_totals: DataFrame,
    targets: DataFrame,
    item_column: str,
    cost_columns: Mapping[int, str],
) -> DataFrame:
    """Pivot to one row per target and ``item_column`` value, with a cost column per offset. Missing days are null."""
    join_keys = [name for name in targets.columns if name in daily_totals.columns]
    return (
        disable_broadcast(_expand_comparison_days(targets, list(cost_columns)))
        .join(daily_totals, [*join_keys, "usage_start_date"])
        .groupBy(*targets.columns, item_column)
        .agg(
            *[
                F.sum(F.when(F.col("days_ago") == days, F.col("cost"))).alias(name)
                for days, name in cost_columns.items()
            ]
        )
    )


def _format_recent_history(item_column: str) -> Column:
    """Format the last four days as ``name (YYYY-MM-DD: $cost)``, oldest first, skipping days without a cost."""
    entries = [
        F.concat(
            F.col(item_column),
            F.lit(" ("),
            F.date_sub("anomaly_date", days).cast("string"),
            F.lit(": "),
            format_plain_dollars(F.col(name)),
            F.lit(")"),
        )
        for days, name in reversed(RECENT_COST_COLUMNS.items())
    ]
    return F.concat_ws(", ", *entries)


def _concat_histories(item_column: str, history: Column) -> Column:
    """Concatenate the histories of a target's top few items into one string, sorted by item name."""
    return F.concat_ws(
        ", ",
        F.sort_array(F.collect_list(F.struct(item_column, history.alias("text"))))[
            "text"
        ],
    )


def pivot_service_costs(daily_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each service's cost on the target date and eight earlier days, with its recent ``history``.

    In the cost columns, missing days are filled with 0. Negative costs (net refunds) are clamped to 0 unless
    the service has data for only one day. The history keeps the original amounts.
    """
    days_with_data = sum(
        F.col(name).isNotNull().cast("int") for name in COST_COLUMNS.values()
    )
    # `greatest` ignores nulls, so a service with only one day of data is not clamped.
    cost_floor = F.when(days_with_data > 1, 0)
    return (
        _pivot_costs_by_offset(
            daily_totals, targets.select(TARGET_KEY), SERVICE, COST_COLUMNS
        )
        .withColumns({"history": _format_recent_history(SERVICE), "floor": cost_floor})
        .withColumns(
            {
                name: F.greatest(zero_if_null(name), "floor")
                for name in COST_COLUMNS.values()
            }
        )
        .drop("floor")
    )


def most_likely_service(service_costs: DataFrame) -> DataFrame:
    """Return each target's service with the largest dollar increase over any comparison day, breaking ties by name."""
    min_previous_cost = F.least(*[name for days, name in COST_COLUMNS.items() if days])
    top_service = F.min(
        F.struct((min_previous_cost - F.col(TARGET_COST)).alias("fall"), SERVICE)
    )
    return (
        service_costs.groupBy(TARGET_KEY)
        .agg(top_service.alias("winner"))
        .select(
            *TARGET_KEY,
            f"winner.{SERVICE}",
            (-F.col("winner.fall")).alias("greatest_absolute_increase"),
        )
    )


def top_growing_services(service_costs: DataFrame, k: int = 5) -> DataFrame:
    """Return each target's top ``k`` services by relative growth over the mean of the previous three days."""
    previous_costs = [F.col(name) for days, name in RECENT_COST_COLUMNS.items() if days]
    previous_total = sum(previous_costs)
    growth = (F.col(TARGET_COST) * len(previous_costs) - previous_total).cast(
        "double"
    ) / previous_total.cast("double")
    candidates = service_costs.where(previous_total > 0).withColumns(
        {
            "previous_mean": previous_total.cast("double") / len(previous_costs),
            "percent_increase": F.round(growth, 9),
        }
    )
    return top_k_per_group(
        candidates,
        TARGET_KEY,
        [F.desc("percent_increase"), F.asc(SERVICE)],
        k,
        "growth_rank",
    ).select(
        *TARGET_KEY,
        "growth_rank",
        SERVICE,
        TARGET_COST,
        "previous_mean",
        "percent_increase",
        "history",
    )


def service_evidence(service_costs: DataFrame) -> DataFrame:
    """Return each target's ``most_likely_service`` and the ``service_history`` of its fastest-growing services."""
    history = _concat_histories(SERVICE, F.col("history"))
    histories = (
        top_growing_services(service_costs)
        .groupBy(TARGET_KEY)
        .agg(history.alias("service_history"))
    )
    return (
        most_likely_service(service_costs)
        .join(histories, TARGET_KEY, "left")
        .select(
            *TARGET_KEY,
            F.col(SERVICE).alias("most_likely_service"),
            F.coalesce("service_history", F.lit(NO_GROWTH)).alias("service_history"),
        )
    )


def top_skus(sku_costs: DataFrame, services: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` SKUs by target-date cost, with their recent costs. Expects one service per target."""
    skus = _pivot_costs_by_offset(
        sku_costs, services.select(*TARGET_KEY, SERVICE), SKU, RECENT_COST_COLUMNS
    )
    billed_skus = skus.where(F.col(TARGET_COST).isNotNull())
    return top_k_per_group(
        billed_skus,
        TARGET_KEY,
        [F.desc(TARGET_COST), F.asc_nulls_last(SKU)],
        k,
        "sku_rank",
    ).select(*TARGET_KEY, "sku_rank", SERVICE, SKU, *RECENT_COST_COLUMNS.values())


def sku_evidence(skus: DataFrame) -> DataFrame:
    """Return each target's ``sku_history`` and ``leading_sku`` by dollar increase, from its non-null `top_skus`."""
    previous_costs = [
        zero_if_null(name) for days, name in RECENT_COST_COLUMNS.items() if days
    ]
    baseline = sum(previous_costs) / len(previous_costs)
    candidate = F.struct(
        (baseline - F.col(TARGET_COST)).alias("fall"),
        SKU,
        TARGET_COST,
        baseline.alias("usual_cost"),
    )
    return (
        skus.where(F.col(SKU).isNotNull())
        .groupBy(TARGET_KEY)
        .agg(
            _concat_histories(SKU, _format_recent_history(SKU)).alias("sku_history"),
            F.min(candidate).alias("leading_sku"),
        )
    )

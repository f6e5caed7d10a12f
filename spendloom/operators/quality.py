"""Data quality and reconciliation checks for the billing export and its downstream tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import local_day, usage_month
from spendloom.functions.keys import fingerprint
from spendloom.functions.money import (
    MONEY,
    widen_decimal_columns,
    zero_if_null,
    total,
    totals,
)
from spendloom.operators.line_items import CREDIT_TYPES
from spendloom.operators.summary import cost_after_credits, sum_measure

DAY = "usage_start_date"
INVOICE_SERVICE = "Invoice"
USUAL_LAG_DAYS = 3
COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_EXACT_AS_DOUBLE = 10**9


def _entry_count(array_col: str) -> Column:
    return zero_if_null(F.sum(F.array_size(array_col)))


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: zero_if_null(name) for name in columns})


def item_totals(items_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute control totals per group: line items, cost, label and credit entries, and rows with a resource name."""
    return items_df.groupBy(*keys).agg(
        F.count("*").alias("line_items"),
        total("cost").alias("total_cost"),
        _entry_count("labels").alias("label_entries"),
        _entry_count("credits").alias("credit_entries"),
        F.count("resource.name").alias("rows_with_resource"),
    )


def ingest_day_counts(detail_df: DataFrame, since: date) -> DataFrame:
    """Count line items per ingest date, where both the usage and ingest dates are on or after ``since``."""
    recent_df = detail_df.where((F.col(DAY) >= since) & (F.col("ingest_date") >= since))
    return recent_df.groupBy("ingest_date").agg(F.count("*").alias("line_items"))


def delivery_report(items_df: DataFrame, malformed_df: DataFrame) -> DataFrame:
    """Count a file delivery's valid and malformed records per ingest date, with control totals for valid records."""
    zero = F.lit(0).cast(MONEY)
    credit_sum = F.aggregate(
        F.col("credits.amount"), zero, lambda acc, amount: acc + zero_if_null(amount)
    )
    valid_totals_df = items_df.groupBy("ingest_date").agg(
        F.count("*").alias("line_items"),
        total("cost").alias("total_cost"),
        total(credit_sum).alias("total_credits"),
        _entry_count("labels").alias("label_entries"),
        F.count_distinct("project.id").alias("projects"),
        F.max("usage_start_time").alias("last_usage_time"),
    )
    malformed_counts_df = malformed_df.groupBy("ingest_date").agg(
        F.count("*").alias("bad_lines")
    )
    metric_cols = (
        "line_items",
        "bad_lines",
        "total_cost",
        "total_credits",
        "label_entries",
        "projects",
    )
    joined_df = valid_totals_df.join(malformed_counts_df, "ingest_date", "full")
    return _fill_nulls_with_zero(joined_df, *metric_cols).select(
        "ingest_date", *metric_cols, "last_usage_time"
    )


def export_quality(export_df: DataFrame, time_zone: str) -> DataFrame:
    """Report null fields, negative costs, unknown credit types, exact duplicates and late arrivals per ingest date.

    Duplicates are detected by fingerprint, so a few dozen bytes per distinct row are shuffled rather than
    the whole export.
    """
    known_types = F.array(*map(F.lit, CREDIT_TYPES.values()))
    checks = {
        "null_usage_time": F.col("usage_start_time").isNull(),
        "null_project": F.col("project.id").isNull(),
        "null_service": F.col("service.description").isNull(),
        "null_cost": F.col("cost").isNull(),
        "negative_cost": F.col("cost") < 0,
        "unknown_credit_rows": F.array_size(
            F.array_except(F.col("credits.type"), known_types)
        )
        > 0,
    }
    distinct_df = export_df.groupBy(
        "ingest_date",
        fingerprint(export_df.columns).alias("fingerprint"),
        F.datediff("ingest_date", local_day("usage_start_time", time_zone)).alias(
            "lag"
        ),
        *[check.alias(name) for name, check in checks.items()],
    ).agg(F.count("*").alias("copies"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return distinct_df.groupBy("ingest_date").agg(
        F.sum("copies").alias("line_items"),
        *[count_rows_where(F.col(name)).alias(name) for name in checks],
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        count_rows_where(F.col("lag") > USUAL_LAG_DAYS).alias("late_rows"),
        F.max("lag").cast("long").alias("max_lag_days"),
    )


def cost_quantiles(items_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute line item cost min, max and quantiles per service and month, with a rank error of ``1 / accuracy``."""
    group_key = F.struct(
        F.col("service.description").alias("service_description"), usage_month()
    )
    cost = F.col("cost")
    costs_df = items_df.where(cost.isNotNull()).select(
        group_key.alias("group"), cost, cost.cast("double").alias("rounded")
    )
    stats_df = costs_df.groupBy("group").agg(
        F.count("*").alias("line_items"),
        F.min(cost).cast(MONEY).alias("min_cost"),
        F.max(cost).cast(MONEY).alias("max_cost"),
        F.percentile_approx("rounded", list(COST_QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    # The quantile sketch uses doubles, which preserve 15 digits. Join back to recover the exact value of larger costs.
    large_cost_groups = costs_df.where(
        ~cost.between(-_EXACT_AS_DOUBLE, _EXACT_AS_DOUBLE)
    ).groupBy("group", "rounded")
    estimates_df = stats_df.select(
        "*", F.posexplode("estimates").alias("position", "rounded")
    )
    joined_df = estimates_df.join(
        large_cost_groups.agg(F.min(cost).alias("cost")), ["group", "rounded"], "left"
    )
    exact_cost = F.coalesce(cost.cast(MONEY), F.col("rounded").cast(MONEY))
    metric_cols = ["line_items", "min_cost", "max_cost"]
    quantiles = [
        F.max(F.when(F.col("position") == i, exact_cost)).alias(name)
        for i, name in enumerate(COST_QUANTILES)
    ]
    return (
        joined_df.groupBy("group", *metric_cols)
        .agg(*quantiles)
        .select("group.*", *metric_cols, *COST_QUANTILES)
    )


def daily_health(summary_df: DataFrame) -> DataFrame:
    """Compute summary row count and cost per usage date. A missing or duplicate load shows as a dip or spike."""
    return summary_df.groupBy(DAY).agg(
        F.count("*").alias("summary_rows"),
        *totals("total_cost"),
        total(cost_after_credits()).alias("cost_after_credits"),
    )


def _join_daily_totals(
    export_costs_df: DataFrame, summary_df: DataFrame, measures: dict[str, str]
) -> DataFrame:
    """Join unrounded daily totals as ``export_<name>`` and ``summary_<name>``, null where a side lacks the date."""

    def aggregate_daily(prefix: str, costs_df: DataFrame) -> DataFrame:
        sums = [
            sum_measure(costs_df, column).alias(f"{prefix}_{name}")
            for name, column in measures.items()
        ]
        return costs_df.groupBy(DAY).agg(*sums)

    return aggregate_daily("export", export_costs_df).join(
        aggregate_daily("summary", summary_df), DAY, "full"
    )


def reconcile_cost(export_costs_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Compare export and summary cost per usage date, reporting the difference at full source precision."""
    joined_df = _join_daily_totals(export_costs_df, summary_df, {"cost": "total_cost"})
    return widen_decimal_columns(
        _fill_nulls_with_zero(joined_df, "export_cost", "summary_cost")
        .withColumn("difference", F.col("export_cost") - F.col("summary_cost"))
        .withColumn("matches", F.col("difference") == 0)
    )


def reconcile_usage(export_costs_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Compare daily usage cost and commitment credits, marking each date ``match``, ``differs`` or ``missing``."""
    is_usage = F.col("service_description") != INVOICE_SERVICE
    joined_df = _join_daily_totals(
        export_costs_df.where(is_usage),
        summary_df.where(is_usage),
        {"cost": "total_cost", "fcud": "total_fcud_legacy"},
    )
    is_match = (F.col("export_cost") == F.col("summary_cost")) & (
        F.col("export_fcud") == F.col("summary_fcud")
    )
    status = (
        F.when(is_match.isNull(), "missing")
        .when(is_match, "match")
        .otherwise("differs")
    )
    metric_cols = ("export_cost", "summary_cost", "export_fcud", "summary_fcud")
    return widen_decimal_columns(
        joined_df.select(DAY, *metric_cols, status.alias("status"))
    )


def reconcile_detail_with_summary(
    detail_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Return detail and summary row counts and costs for each usage date in the summary."""
    detail_totals_df = detail_df.groupBy(DAY).agg(
        F.count("*").alias("line_items"), total("cost").alias("detail_cost")
    )
    summary_totals_df = daily_health(summary_df).select(
        DAY, "summary_rows", F.col("total_cost").alias("summary_cost")
    )
    return _fill_nulls_with_zero(
        detail_totals_df.join(summary_totals_df, DAY, "right"),
        "line_items",
        "detail_cost",
    )


def daily_table_totals(
    detail_df: DataFrame, net_summary_df: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Return detail, summary and wide table row counts, cost and net cost for each usage date in the summary."""
    daily_df = net_summary_df.groupBy(DAY).agg(
        F.count("*").alias("summary_rows"), *totals("total_cost", "total_net_cost")
    )
    for df, name in ((detail_df, "line_items"), (wide_df, "wide_rows")):
        daily_df = _fill_nulls_with_zero(
            daily_df.join(df.groupBy(DAY).agg(F.count("*").alias(name)), DAY, "left"),
            name,
        )
    return daily_df.select(
        DAY, "line_items", "summary_rows", "wide_rows", "total_cost", "total_net_cost"
    )


def withdrawal_report(withdrawn_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Report the remaining summary row count and cost for each usage date with ``rows_withdrawn``."""
    remaining_df = withdrawn_df.join(
        daily_health(summary_df).select(DAY, "summary_rows", "total_cost"), DAY, "left"
    )
    return _fill_nulls_with_zero(remaining_df, "summary_rows", "total_cost").withColumn(
        "day_removed", F.col("summary_rows") == 0
    )


def project_day_totals(summary_df: DataFrame) -> DataFrame:
    """Aggregate line item count, summary row count and cost by usage date and project."""
    return summary_df.groupBy(DAY, "project_id").agg(
        F.sum("line_items").alias("line_items"),
        F.count("*").alias("summary_rows"),
        total("total_cost").alias("cost"),
    )


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the project-days that gained line items between two snapshots of `project_day_totals`."""
    join_condition = F.expr(
        f"after.{DAY} = before.{DAY} AND after.project_id <=> before.project_id"
    )
    return (
        after_df.alias("after")
        .join(before_df.alias("before"), join_condition, "left")
        .select(
            f"after.{DAY}",
            "after.project_id",
            (F.col("after.line_items") - zero_if_null("before.line_items")).alias(
                "new_line_items"
            ),
            zero_if_null("before.summary_rows").alias("summary_rows_before"),
            F.col("after.summary_rows").alias("summary_rows_after"),
            zero_if_null("before.cost").alias("cost_before"),
            F.col("after.cost").alias("cost_after"),
        )
        .where(F.col("new_line_items") > 0)
    )


def daily_file_stats(detail_df: DataFrame) -> DataFrame:
    """Compute row count, cost, ingest month count and file count per usage date of the stored detail table."""
    ingest_month = F.trunc("ingest_date", "month").alias("ingest_month")
    with_file_df = detail_df.select(
        DAY, "cost", ingest_month, F.input_file_name().alias("file")
    )
    return with_file_df.groupBy(DAY).agg(
        F.count("*").alias("line_items"),
        total("cost").alias("total_cost"),
        F.count_distinct("ingest_month").alias("ingest_months"),
        F.count_distinct("file").alias("data_files"),
    )


def field_counts(detail_df: DataFrame, **fields: str) -> DataFrame:
    """Count line items per usage date, with a ``rows_with_<name>`` non-null count for each of ``fields``."""
    non_null_counts = [
        F.count(field).alias(f"rows_with_{name}") for name, field in fields.items()
    ]
    return detail_df.groupBy(DAY).agg(
        F.count("*").alias("line_items"), *non_null_counts
    )


def table_stats(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row with a table's row count and usage date range (null if it has no usage date column)."""
    usage_date = F.col(DAY) if DAY in df.columns else F.lit(None).cast("date")
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(usage_date).alias("first_day"),
        F.max(usage_date).alias("last_day"),
    )

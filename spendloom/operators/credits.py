"""Finance reports on cost and credits by type."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import format_dollars, totals
from spendloom.operators.line_items import CREDIT_TYPES
from spendloom.operators.summary import cost_after_commitments

_MEASURES = ("total_cost", "total_credits", "add_all_credit_types", *CREDIT_TYPES)


def daily_credits(costs: DataFrame, after: date | None = None) -> DataFrame:
    """Aggregate cost and credits by type per usage day, optionally only for days after ``after``.

    ``add_all_credit_types`` is a reconciliation check: it differs from ``total_credits`` when the
    provider starts using a credit type that has no column.
    """
    if after is not None:
        costs = costs.where(F.col("usage_start_date") > after)
    return (
        costs.groupBy("usage_start_date")
        .agg(*totals("total_cost", "total_credits", *CREDIT_TYPES))
        .withColumn(
            "add_all_credit_types", reduce(operator.add, map(F.col, CREDIT_TYPES))
        )
        .select(
            "usage_start_date",
            cost_after_commitments().alias("total_net_cost"),
            *_MEASURES,
        )
    )


def monthly_credit_report(daily_totals: DataFrame) -> DataFrame:
    """Add full-month totals to each `daily_credits` row and format all amounts as dollars."""
    month_window = Window.partitionBy(F.trunc("usage_start_date", "month"))
    report = daily_totals.withColumns(
        {f"monthly_{name}": F.sum(name).over(month_window) for name in _MEASURES}
    )
    amount_columns = [name for name in report.columns if name != "usage_start_date"]
    return report.withColumns(
        {name: format_dollars(F.col(name), prefix="$ ") for name in amount_columns}
    )

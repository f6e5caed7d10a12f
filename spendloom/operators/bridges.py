"""Cost bridges: list price to effective cost, and month-over-month cost changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import usage_month
from spendloom.functions.money import MONEY, exact_decimal_type, zero_if_null, total
from spendloom.operators.quality import INVOICE_SERVICE
from spendloom.sources.exports import with_decimal_amounts

_SERVICE_MONTH_KEY = ("project_id", "service_description", "usage_month")
_PRICED_ITEM_KEY = ("sku_id", "usage_pricing_unit")
_QUANTITY = "total_usage_amount_in_pricing_units"


def list_price_savings(line_items: DataFrame) -> DataFrame:
    """Break down savings from list price per account, service and month, given line items with usage dates.

    Negotiated savings are list price minus default price, consumption model savings are default price minus cost,
    and credits reduce cost to effective cost. A missing price falls back to the next one in that order. The fallback
    applies per line item, so the summary totals cannot be used as input. Invoice-level charges are excluded.
    """
    paid_cost = zero_if_null("cost")
    default_cost = F.coalesce("cost_at_effective_price_default", paid_cost)
    prices = {
        "list_cost": F.coalesce("cost_at_list", default_cost),
        "default_cost": default_cost,
        "paid": paid_cost,
    }
    service = F.col("service.description").alias("service_description")
    # Exploding credits repeats the line item, so count its prices on the first row only.
    is_first_row = zero_if_null("position") == 0
    monthly_totals = (
        with_decimal_amounts(line_items.where(service != INVOICE_SERVICE))
        .select("*", F.posexplode_outer("credits.amount").alias("position", "credit"))
        .groupBy("billing_account_id", service, usage_month())
        .agg(
            *[
                total(F.when(is_first_row, price)).alias(name)
                for name, price in prices.items()
            ],
            total(-F.col("credit")).alias("credit_savings"),
        )
    )
    list_cost = F.col("list_cost")
    effective_cost = F.col("paid") - F.col("credit_savings")
    return monthly_totals.select(
        "billing_account_id",
        "service_description",
        "usage_month",
        list_cost,
        (list_cost - F.col("default_cost")).alias("negotiated_savings"),
        (F.col("default_cost") - F.col("paid")).alias("consumption_model_savings"),
        "credit_savings",
        effective_cost.alias("effective_cost"),
        F.when(
            list_cost > 0,
            (list_cost - effective_cost).cast("double") / list_cost.cast("double"),
        ).alias("savings_share"),
    )


def _aggregate_monthly_items(costs: DataFrame, after: date, through: date) -> DataFrame:
    """Sum each priced item's ``cost`` and ``quantity`` for each month and the previous one; null if not billed.

    Each row is exploded into its own month and the next, which avoids a self-join.
    """
    exploded = costs.withColumn("months_ago", F.explode(F.lit([0, 1])))
    with_month = exploded.withColumn(
        "usage_month", F.add_months(usage_month(), F.col("months_ago"))
    )

    def sum_for_month(name: str, months_ago: int) -> Column:
        decimal_type = exact_decimal_type(
            costs.schema[name].dataType, is_quantity=name == _QUANTITY
        )
        return F.sum(F.when(F.col("months_ago") == months_ago, F.col(name))).cast(
            decimal_type
        )

    measures = {"cost": "total_cost", "quantity": _QUANTITY}
    return (
        with_month.where(
            (F.col("usage_month") > after) & (F.col("usage_month") <= through)
        )
        .groupBy(*_SERVICE_MONTH_KEY, *_PRICED_ITEM_KEY)
        .agg(
            *[
                sum_for_month(column, 0).alias(name)
                for name, column in measures.items()
            ],
            *[
                sum_for_month(column, 1).alias(f"previous_{name}")
                for name, column in measures.items()
            ],
        )
    )


def cost_change_drivers(costs: DataFrame, after: date, through: date) -> DataFrame:
    """Decompose monthly cost changes per project and service, for months starting in ``(after, through]``.

    An item is a SKU in one pricing unit, and has either started, stopped, or been billed in both months. In the last
    case, ``usage_effect`` is the quantity change at the previous unit price and ``price_effect`` is the remainder.
    Without a previous unit price, the whole change is attributed to usage. The components sum exactly to the change.
    """
    cost = F.col("cost")
    previous_cost = F.col("previous_cost")
    previous_quantity = F.col("previous_quantity")
    # Spark reduces a decimal product this wide to scale 6. Multiply quantities by 10**6 to avoid precision loss.
    change_at_previous_price = (
        (F.col("quantity") - previous_quantity)
        * 10**6
        * previous_cost
        / (previous_quantity * 10**6)
    )
    usage_effect = F.when(previous_quantity > 0, change_at_previous_price).otherwise(
        cost - previous_cost
    )
    components = {
        "previous_cost": previous_cost,
        "started_cost": F.when(previous_cost.isNull(), cost),
        "stopped_cost": F.when(cost.isNull(), previous_cost),
        "usage_effect": usage_effect,
    }
    explained_cost = (
        F.col("previous_cost")
        + F.col("started_cost")
        - F.col("stopped_cost")
        + F.col("usage_effect")
    )
    price_effect = (
        (F.col("total_cost") - explained_cost).cast(MONEY).alias("price_effect")
    )
    return (
        _aggregate_monthly_items(costs, after, through)
        .groupBy(*_SERVICE_MONTH_KEY)
        .agg(
            *[total(component).alias(name) for name, component in components.items()],
            total(cost).alias("total_cost"),
        )
        .select(*_SERVICE_MONTH_KEY, *components, price_effect, "total_cost")
    )

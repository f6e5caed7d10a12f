"""Tests for the list price and cost change bridges against hand-calculated results."""

from datetime import date

from pyspark.sql import functions as F

from spendloom.operators import bridges
from tests.builders import make_costs_df, item, make_items_df, money, october, values


def make_usage_item(day, sku, quantity, cost, unit="hour", **fields):
    return item(
        day,
        cost,
        sku=sku,
        usage={"amount_in_pricing_units": money(quantity), "pricing_unit": unit},
        **fields
    )


def compute_cost_drivers(costs_df, after=date(2025, 9, 1)):
    return bridges.cost_change_drivers(costs_df, after, october(23))


def test_savings_reconcile_list_price_to_net_cost(spark):
    prices = {"cost_at_list": money(100), "cost_at_effective_price_default": money(80)}
    items_df = make_items_df(
        spark,
        item(
            1, 70, credits=[("PROMOTION", -5), (None, -2), ("DISCOUNT", None)], **prices
        ),
        item(2, 10, cost_at_effective_price_default=money(15)),
        item(3, None, cost_at_list=money(4)),
        item(4, 6),
        item(5, 1000, service="Invoice"),
        item(5, 1000, service=None),
        item(5, -3, service="Refunded"),
    )
    assert [row[1:] for row in values(bridges.list_price_savings(items_df))] == [
        ("Compute Engine", october(1), 125, 24, 15, 7, 79, 46 / 125),
        ("Refunded", october(1), -3, 0, 0, 0, -3, None),
    ]


def test_savings_are_exact_for_double_typed_costs(spark):
    items_df = make_items_df(
        spark, *[item(1, 0.1, cost_at_list=money(0.3))] * 3
    ).withColumn("cost", F.expr("double(cost)"))
    assert values(bridges.list_price_savings(items_df), "negotiated_savings") == [
        money(0.6)
    ]


def test_cost_change_decomposes_into_usage_price_started_and_stopped_costs(spark):
    previous_items = [
        make_usage_item(-9, "Core", 10, 20),
        make_usage_item(-9, "Old", 1, 7),
        make_usage_item(-9, None, 0, 3),
        make_usage_item(-9, "Disk", 5, 5, "byte"),
    ]
    current_items = [
        make_usage_item(1, "Core", 10, 25),
        make_usage_item(2, "Core", 5, 20),
        make_usage_item(1, None, 2, 4),
        make_usage_item(1, "Disk", 5, 11, "gibibyte"),
    ]
    # Core: usage effect is 5 extra hours at the old price of 2; price effect is 15. The null SKU had no unit price.
    assert values(
        compute_cost_drivers(make_costs_df(spark, *previous_items, *current_items))
    ) == [("p", "Compute Engine", october(1), 35, 11, 7 + 5, 10 + 1, 15, 60)]


def test_service_is_reported_as_stopped_once_and_as_started_after_gap(spark):
    costs_df = make_costs_df(
        spark,
        make_usage_item(-70, "Core", 1, 5, project=None),
        make_usage_item(1, "Core", 1, 6, project=None),
    )
    actual = values(
        compute_cost_drivers(costs_df, date(2025, 7, 1)),
        "project_id",
        "usage_month",
        "started_cost",
        "stopped_cost",
    )
    assert actual == [(None, date(2025, 8, 1), 0, 5), (None, october(1), 6, 0)]


def test_tiny_previous_quantity_does_not_amplify_rounding_error(spark):
    costs_df = make_costs_df(
        spark,
        make_usage_item(-9, "Core", "0.000003", "0.000001"),
        make_usage_item(1, "Core", "999999999.400003", 1),
    )
    (usage_effect, price_effect), expected = values(
        compute_cost_drivers(costs_df), "usage_effect", "price_effect"
    )[0], money("333333333.133333")
    assert (usage_effect, price_effect) == (expected, money("0.999999") - expected)

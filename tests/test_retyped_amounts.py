"""Tests for amount type changes between loads that Parquet type widening does not support."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendloom.plans import compaction, refresh
from spendloom.plans.load_index import MAIN_EXPORT
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.sources.registers import AtomicDocument
from tests.builders import (
    data_files,
    collect_daily_costs,
    make_export_df,
    item,
    october,
    stop,
    values,
)


def make_export_with_amount_type(spark, amount_type, cost, day=1, arrives=None):
    """Build a one-row export whose cost, usage and credit amounts are ``cost`` cast to ``amount_type``."""
    amount = F.lit(cost).cast(amount_type)
    export_df = make_export_df(
        spark, item(day, arrives=arrives, usage={"unit": "hour"})
    )
    credits = F.array(
        F.struct(F.lit("DISCOUNT").alias("type"), amount.alias("amount")), F.lit(None)
    )
    return export_df.withColumns(
        {
            "cost": amount,
            "usage": F.col("usage").withField("amount", amount),
            "credits": credits,
        }
    )


def count_scans(table):
    return table.read()._jdf.queryExecution().optimizedPlan().collectLeaves().size()


@pytest.mark.parametrize(
    ("before", "after", "schemas_read"),
    [
        ("double", "decimal(38,9)", 2),
        ("decimal(38,6)", "decimal(38,9)", 2),
        ("decimal(18,6)", "decimal(18,9)", 1),
    ],
)
def test_type_change_preserves_precision_without_rewriting_files(
    spark, warehouse, before, after, schemas_read
):
    table = warehouse.usage_detail
    old = Decimal("1.000001")
    new = Decimal("2.000000002")
    refresh.load_increment(
        warehouse, make_export_with_amount_type(spark, before, old), SUMMARY_ONLY
    )
    old_files = data_files(table)
    retyped_df = make_export_with_amount_type(spark, after, new, arrives=2)
    refresh.load_increment(
        warehouse,
        retyped_df.withColumn("usage", retyped_df.usage.withField("tier", F.lit(3))),
        SUMMARY_ONLY,
    )

    assert old_files < data_files(table) and count_scans(table) == schemas_read
    fields = (
        "cost",
        "usage.amount",
        "credits.amount",
        "usage.unit",
        "usage.tier",
        F.col("credits")[1].isNull(),
    )
    expected = [
        (old, old, [old, None], "hour", None, True),
        (new, new, [new, None], "hour", 3, True),
    ]
    assert values(table.read(), *fields) == expected
    totals = values(
        warehouse.daily_summary.read(),
        "total_cost",
        "total_credits",
        "total_usage_amount",
    )
    assert totals == [(old + new,) * 3]


def test_compaction_withdrawal_and_full_refresh_handle_type_change(spark, warehouse):
    table = warehouse.usage_detail
    doubles_df = make_export_with_amount_type(spark, "double", 1.5).union(
        make_export_with_amount_type(spark, "double", 2.5, day=2)
    )
    refresh.load_increment(warehouse, doubles_df, ())
    refresh.load_increment(
        warehouse,
        make_export_with_amount_type(spark, "decimal(18,6)", 4, arrives=3),
        (),
    )
    assert compaction.compact(warehouse).days == 1
    assert values(table.read(), "cost") == [1.5, 2.5, 4]
    refresh.withdraw(warehouse, october(2), ())
    assert values(table.read(), "cost") == [1.5]
    refresh.full_refresh(warehouse, doubles_df)
    assert values(table.read(), "cost") == [1.5, 2.5] and count_scans(table) == 1


@pytest.mark.parametrize("main_kind", ["decimal(38,6)", "double"])
def test_exports_with_different_amount_types_resolve_to_common_type(
    spark, warehouse, main_kind
):
    amount_types = {MAIN_EXPORT: main_kind, "acquired": "decimal(38,9)"}
    for day in (1, 2, 3):
        refresh.load_exports(
            warehouse,
            {
                name: make_export_with_amount_type(spark, dtype, day, day)
                for name, dtype in amount_types.items()
            },
            (),
        )
    assert (
        values(warehouse.usage_detail.read(), "cost") == [1, 1, 2, 2, 3, 3]
        and count_scans(warehouse.usage_detail) == 2
    )


def test_interrupted_type_change_can_be_retried(spark, warehouse, monkeypatch):
    refresh.load_increment(
        warehouse, make_export_with_amount_type(spark, "double", 1), SUMMARY_ONLY
    )
    original_set = AtomicDocument.set
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            AtomicDocument,
            "set",
            lambda document, value: (
                stop if "_schema" in document.path else original_set
            )(document, value),
        )
        refresh.load_increment(
            warehouse,
            make_export_with_amount_type(spark, "decimal(18,6)", 2, arrives=2),
            SUMMARY_ONLY,
        )
    assert values(warehouse.usage_detail.read(), "cost") == [1]
    refresh.load_increment(
        warehouse, make_export_with_amount_type(spark, "double", 2, arrives=2), ()
    )
    refresh.load_increment(
        warehouse,
        make_export_with_amount_type(spark, "decimal(18,6)", 4, arrives=3),
        SUMMARY_ONLY,
    )
    assert collect_daily_costs(warehouse) == {october(1): 7}

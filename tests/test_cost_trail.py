"""Tests that the cost trail distinguishes costs not yet loaded from costs missing from a table."""

from spendloom.cli import main
from spendloom.plans import refresh
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.sources.schemas import create_local_df
from tests.builders import make_export_df, item, money, october, values
from tests.test_evolving_exports import write_export


def flat(spark, cost_type, *rows):
    """Build a cost DataFrame from ``(day of October, cost[, is_loaded])`` tuples; ``is_loaded`` defaults to True."""
    schema = f"usage_start_date date, total_cost {cost_type}, line_items long, is_loaded boolean"
    records = [
        {
            "usage_start_date": october(day),
            "total_cost": money(cost),
            "line_items": 1,
            "is_loaded": all(is_loaded),
        }
        for day, cost, *is_loaded in rows
    ]
    return create_local_df(spark, schema, records).coalesce(1)


def test_each_export_is_checked_against_its_own_bookmark(spark, warehouse, tmp_path):
    first_path = write_export(
        tmp_path / "first", make_export_df(spark, item(1, 1), item(2, 2), item(3, 4))
    )
    refresh.load_increment(warehouse, first_path, SUMMARY_ONLY)
    write_export(
        first_path,
        make_export_df(
            spark, item(2, 8), item(3, 16, arrives=4), item(3, 64, arrives=23)
        ),
    )
    second_path = write_export(tmp_path / "second", make_export_df(spark, item(3, 32)))

    options = [
        "--warehouse",
        warehouse.root,
        "--as-of",
        warehouse.settings.as_of.isoformat(),
    ]
    options += [
        "--export",
        first_path,
        "--further-export",
        "second",
        second_path,
        "--period",
        "2025-10-02..2025-10-03",
    ]
    assert (
        main(["trail", *options, "--output", output_path := str(tmp_path / "trail")])
        == 0
    )
    assert values(spark.read.parquet(output_path)) == [
        (october(2), 10, 0, 8, 0, 2, "reload"),
        (october(3), 52, 48, 0, 0, 4, "refresh"),
    ]

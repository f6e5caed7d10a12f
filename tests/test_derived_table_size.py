"""Tests for the shuffle and storage size of tables derived from the summary during a refresh."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendloom.config import NET_COST_FORMULA
from spendloom.operators import summary
from spendloom.plans import refresh
from spendloom.sources.tables import Table
from tests.builders import (
    make_costs_df,
    data_files,
    make_export_df,
    item,
    october,
    values,
)
from tests.test_bundles import shuffles_only_bundles


def test_daily_refresh_writes_project_spend_with_one_bundled_shuffle(
    spark, warehouse, monkeypatch
):
    shuffle_checks = []
    original_writer = Table._writer

    def spy_writer(table, df):
        if table.path == warehouse.project_daily_spend.path:
            shuffle_checks.append(shuffles_only_bundles(df))
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    refresh.daily_refresh(
        warehouse,
        make_export_df(
            spark, item(1, 2), item(1, 3, sku="Ram"), item(2, 7, project=None)
        ),
    )
    assert shuffle_checks == [True]
    assert values(warehouse.project_daily_spend.read()) == [
        (None, None, october(2), 7),
        ("p", "P", october(1), 5),
    ]


@pytest.mark.parametrize(
    "formula",
    [
        NET_COST_FORMULA,
        "total_cost / 3",
        "total_cost * 0.5D",
        "nullif(total_cost, 7)",
        "CAST(total_cost AS int)",
    ],
)
def test_project_spend_is_unchanged_when_partitioned_by_day(spark, formula):
    items = [
        item(0, 9),
        item(1, 1),
        item(1, 1),
        item(2, 7, project=None),
        item(2, None),
        item(2, project={"id": "p"}),
    ]
    costs_df = summary.with_net_cost(make_costs_df(spark, *items), formula)
    expected_df, partitioned_df = (
        summary.project_daily_spend(costs_df, october(1), by_day)
        for by_day in (False, True)
    )
    assert partitioned_df.dtypes == expected_df.dtypes and values(
        partitioned_df
    ) == values(expected_df)


def test_label_table_stores_16_byte_row_keys_with_minimal_overhead(spark, warehouse):
    keys_df = spark.range(50_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("pk")
    )
    table = warehouse.label_tables["tag_table"]
    table.overwrite(keys_df.withColumn("usage_start_date", F.lit(october(2))))
    assert (
        sum(Path(table.path, name).stat().st_size for name in data_files(table))
        < 17 * 50_000
    )
    assert values(table.read(), "pk") == values(keys_df)

"""Tests that loads minimize shuffle and storage size and clean up their shuffle files."""

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendloom import bundles
from spendloom.operators import line_items, summary
from spendloom.plans import detail, label_columns, rebuild, refresh
from spendloom.plans.reports import Reports
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources.tables import Table
from tests.builders import data_files, make_export_df, item, values


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the DataFrame of bundles from each shuffle the test triggers."""
    captured_dfs = []
    original_shuffled = bundles._shuffled

    def spy_shuffled(*args, **kwargs):
        captured_dfs.append(original_shuffled(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(bundles, "_shuffled", spy_shuffled)
    return captured_dfs


@pytest.fixture
def mixed(spark):
    """Return a single-day export with interleaved rows for three projects and five SKUs."""
    return make_export_df(
        spark, *[item(2, n, project=f"p{n % 3}", sku=f"s{n % 5}") for n in range(60)]
    ).coalesce(1)


def carried(bundles_df):
    return pa.Table.from_batches(
        bundles._deserialize_bundles(bundles_df.toArrow().to_batches())
    )


def count_value_runs(column):
    entries = column.to_pylist()
    return 1 + sum(
        previous != current for previous, current in zip(entries, entries[1:])
    )


def test_line_items_are_clustered_by_project_and_sku_in_shuffle_and_storage(
    warehouse, mixed, shuffles
):
    detail.append(warehouse, mixed, "billing-000000")
    table = warehouse.usage_detail
    (file_name,) = data_files(table)
    for arrow_table in (
        carried(*shuffles),
        pq.ParquetFile(f"{table.path}/{file_name}").read(),
    ):
        assert [
            count_value_runs(arrow_table[mixed.columns.index(field)])
            for field in ("project", "sku")
        ] == [3, 15]
    assert values(table.read(), "project.id", "sku.id", "cost") == values(
        mixed, "project.id", "sku.id", "cost"
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_write_cleans_up_shuffle_files_and_restores_spark_conf(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", partition_by=("odd",))
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    table.overwrite(spark.range(10).selectExpr("id", "id % 2 AS odd"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.getAll == conf_before and values(table.read(), "id") == list(
        range(10)
    )


def test_wide_table_has_summary_row_keys_without_shuffling_them(
    warehouse, mixed, shuffles
):
    refresh.load_increment(warehouse, mixed, rebuild.SUMMARY_ONLY)
    label_columns.add_label_columns(
        warehouse, {"label_table": {"label_deploy_id": ["deploy-id"]}}
    )
    summary_df = warehouse.daily_summary.read()
    columns = ("pk", "project_id", "sku_id", "total_cost")
    assert values(warehouse.wide_summary.read(), *columns) == values(
        summary_df, *columns
    )
    shuffled_values = {
        value
        for column in carried(shuffles[-1]).columns
        for value in column.to_pylist()
    }
    assert "p0" in shuffled_values and not shuffled_values & set(
        values(summary_df, "pk")
    )


def test_partial_sums_are_clustered_by_project_in_shuffle(mixed, shuffles):
    items_df = line_items.filter_reportable(mixed, DEFAULT_SETTINGS)
    assert sum(values(summary.daily_summary(items_df), "total_cost")) == sum(range(60))
    assert (
        count_value_runs(
            carried(*shuffles)[
                line_items.to_cost_rows(items_df).columns.index("project_id")
            ]
        )
        == 3
    )


def test_reports_use_same_compression_codec_as_tables(warehouse, mixed, tmp_path):
    warehouse.daily_summary.overwrite(
        summary.daily_summary(line_items.filter_reportable(mixed, DEFAULT_SETTINGS))
    )
    (report_df,) = (
        Reports(warehouse).write(["daily_health"], f"{tmp_path}/reports").values()
    )
    assert {path.split(".")[-2] for path in report_df.inputFiles()} == {"zstd"}
    assert values(report_df, "total_cost") == [sum(range(60))]

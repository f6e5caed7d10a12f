"""Tests that splitting a large day across many tasks does not increase shuffle or storage bytes per row."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendloom import bundles
from spendloom.plans import compaction, detail, rebuild, refresh
from tests.builders import data_files, make_export_df, item, october, values

PROJECTS, SKUS = 40, 8


@pytest.fixture
def export(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 100)
    return make_export_df(
        spark,
        *[
            item(2, n, project=f"p{n % PROJECTS}", sku=f"s{n}")
            for n in range(PROJECTS * SKUS)
        ],
    )


def count_distinct_per_project(df, project_col, partition_expr):
    assignments_df = df.select(
        F.col(project_col).alias("project"), partition_expr.alias("place")
    )
    assert (
        max(values(assignments_df.groupBy("place").count(), "count"))
        <= bundles.ROWS_PER_TASK
    )
    return dict(
        values(assignments_df.groupBy("project").agg(F.count_distinct("place")))
    )


def test_large_day_is_repartitioned_by_project(export):
    repartitioned_df = bundles.repartition_by_day(export, "ingest_date", "project.id")
    assert (
        list(
            count_distinct_per_project(
                repartitioned_df, "project.id", F.spark_partition_id()
            ).values()
        )
        == [1] * PROJECTS
    )
    assert values(repartitioned_df, "project.id", "cost") == values(
        export, "project.id", "cost"
    )


def test_null_project_rows_are_split_when_over_task_row_limit(spark, export):
    export = export.unionByName(
        make_export_df(spark, *[item(2, cost, project=None) for cost in range(210)])
    )
    repartitioned_df = bundles.repartition_by_day(export, "ingest_date", "project.id")
    assert (
        count_distinct_per_project(
            repartitioned_df, "project.id", F.spark_partition_id()
        )[None]
        == 3
    )
    assert values(repartitioned_df, "project.id", "cost") == values(
        export, "project.id", "cost"
    )


def count_files_per_project(df, project_col):
    return list(
        count_distinct_per_project(df, project_col, F.input_file_name()).values()
    )


def test_append_writes_each_project_day_to_one_file(warehouse, export):
    detail.append(warehouse, export, "billing-000000")
    assert (
        count_files_per_project(warehouse.usage_detail.read(), "project.id")
        == [1] * PROJECTS
    )


def test_late_arriving_rows_are_aggregated_and_colocated_by_project(
    spark, warehouse, export
):
    late_df = make_export_df(spark, item(2, 1000, arrives=9, project="p0", sku="s0"))
    for export_df in (export, export.unionByName(late_df)):
        refresh.load_increment(warehouse, export_df, rebuild.SUMMARY_ONLY)
    summary_df = warehouse.daily_summary.read()
    assert count_files_per_project(summary_df, "project_id") == [1] * PROJECTS
    assert values(summary_df, "total_cost") == [*range(1, PROJECTS * SKUS), 1000]


def get_bundle_sizes(df):
    shuffled_df = bundles._shuffled(df, bundles._bucket_id("day", None), F.col("id"))
    return values(shuffled_df.select(F.length("bundle")))


def test_rows_are_buffered_until_bundle_is_full_or_buffer_limit_is_reached(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 10_000)
    monkeypatch.setattr(bundles, "_BYTES_AT_ONCE", 1000)
    df = spark.range(60_000, numPartitions=1).withColumn("day", F.lit(october(2)))
    assert len(get_bundle_sizes(df)) == 6

    monkeypatch.setattr(bundles, "_BYTES_WAITING", 600_000)
    assert 6 < len(get_bundle_sizes(df)) < 6 * 6
    assert values(bundles.repartition_by_day(df, "day"), "id") == list(range(60_000))


def test_duplicate_column_adds_little_to_full_bundle_size(spark):
    df = spark.range(20_000, numPartitions=1).withColumn("day", F.lit(october(2)))
    named_df = df.withColumn("name", F.md5(F.col("id").cast("string")))
    assert sum(
        get_bundle_sizes(named_df.withColumn("again", F.col("name")))
    ) < 1.1 * sum(get_bundle_sizes(named_df))


def get_dictionary_encoded_columns(table):
    row_groups = [
        pq.read_metadata(f"{table.path}/{filename}").row_group(0)
        for filename in data_files(table)
    ]
    column_chunks = [
        row_group.column(index)
        for row_group in row_groups
        for index in range(row_group.num_columns)
    ]
    return {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    }


def test_line_items_dictionary_encode_identifiers_but_not_amounts(spark, warehouse):
    detail.append(
        warehouse,
        make_export_df(spark, *[item(2, 5, credits=[("DISCOUNT", -1)])] * 50),
        "billing-000000",
    )
    encoded_columns = get_dictionary_encoded_columns(warehouse.usage_detail)
    assert encoded_columns & {"sku.id", "cost", "credits.list.element.amount"} == {
        "sku.id"
    }


def test_wide_summary_stores_each_project_day_in_one_file(warehouse, export):
    refresh.load_increment(
        warehouse, export, [rebuild.rebuild_summary, rebuild.rebuild_label_tables]
    )
    assert (
        count_files_per_project(warehouse.wide_summary.read(), "project_id")
        == [1] * PROJECTS
    )


def test_compaction_does_not_dictionary_encode_amounts(spark, warehouse):
    for day in (2, 3):
        refresh.load_increment(
            warehouse, make_export_df(spark, *[item(2, 5, arrives=day)] * 50), stages=()
        )
    assert compaction.compact(warehouse).days == 1
    assert get_dictionary_encoded_columns(warehouse.usage_detail) & {
        "sku.id",
        "cost",
    } == {"sku.id"}

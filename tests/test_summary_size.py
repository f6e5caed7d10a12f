"""Tests that rebuilt daily partitions store labels and amounts without redundancy or data loss."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from spendloom import bundles
from spendloom.functions.entries import (
    ENTRY_LISTS,
    LABELS,
    compact_lists,
    restore_lists,
)
from spendloom.operators import line_items, summary
from spendloom.plans import rebuild, refresh
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from tests.builders import make_export_df, item, october, make_key_value_pairs, values
from tests.test_disk_use import carried
from tests.test_large_days import get_bundle_sizes, get_dictionary_encoded_columns

LIST_COLUMNS = [entries.column for entries in ENTRY_LISTS]


@pytest.fixture
def export(spark):
    ancestors = [{"resource_name": "folders/1", "display_name": "Nord: é"}]
    project = {
        "id": "p",
        "labels": make_key_value_pairs(("roles", "a,b")),
        "ancestors": ancestors,
    }
    return make_export_df(
        spark,
        item(
            -1,
            1,
            project=project,
            labels=make_key_value_pairs(("team", "red"), ("team", "")),
            tags=make_key_value_pairs(("tier", "a:::b")),
        ),
        item(
            -1,
            2,
            arrives=2,
            labels=make_key_value_pairs(("team", "red, app:::web")),
            system_labels=[],
        ),
    )


def collect_total_cost_and_lists(df):
    return values(df, "total_cost", *LIST_COLUMNS)


def test_backfill_shuffles_and_stores_only_lists_not_recoverable_from_text(
    spark, warehouse, export, monkeypatch
):
    shuffles, original_shuffle = [], bundles._shuffled

    def shuffle_spy(*args, **kwargs):
        shuffles.append(original_shuffle(*args, **kwargs))
        return shuffles[-1]

    monkeypatch.setattr(bundles, "_shuffled", shuffle_spy)
    assert len(list(refresh.backfill(warehouse, export, rebuild.SUMMARY_ONLY))) == 2
    costs_df = line_items.to_cost_rows(
        line_items.filter_reportable(export, DEFAULT_SETTINGS)
    )
    assert collect_total_cost_and_lists(
        warehouse.daily_summary.read()
    ) == collect_total_cost_and_lists(costs_df)
    assert collect_total_cost_and_lists(
        spark.read.parquet(warehouse.daily_summary.path)
    ) == [
        (1, None, None, None, None, None),
        (2, [("team", "red, app:::web")], [], None, None, None),
    ]
    shuffled = carried(shuffles[1])
    assert [
        shuffled[costs_df.columns.index(name)].to_pylist() for name in LIST_COLUMNS
    ] == [[None]] * len(LIST_COLUMNS)


def test_summary_written_without_list_compaction_preserves_all_lists(
    spark, warehouse, export
):
    items_df = line_items.filter_reportable(export, DEFAULT_SETTINGS)
    warehouse.daily_summary.overwrite(summary.daily_summary(items_df))
    for df in (
        spark.read.parquet(warehouse.daily_summary.path),
        warehouse.daily_summary.read(),
    ):
        assert collect_total_cost_and_lists(df) == collect_total_cost_and_lists(
            line_items.to_cost_rows(items_df)
        )


def test_list_compaction_round_trip_is_lossless(spark):
    # Synthetic edge cases: separator fragments and invalid UTF-8 bytes.
    fragments = [
        None,
        b"",
        b"a",
        b":",
        b":::",
        b",",
        b" ",
        b", ",
        "é\n".encode(),
        b"\xff",
    ]
    entries = [None, *product(fragments, fragments)]
    label_lists = [
        None,
        [],
        *([entry] for entry in entries),
        *map(list, product(entries, entries)),
    ]
    df = spark.createDataFrame(
        [(input_labels,) for input_labels in label_lists],
        "given array<struct<key: binary, value: binary>>",
    )
    input_labels = F.col("given").cast(LABELS.data_type)
    compacted_df = compact_lists(
        df.withColumns(
            {"labels": input_labels, "all_labels": LABELS.as_text(input_labels)}
        ),
        [LABELS],
    )
    assert (
        compacted_df.where("labels IS NULL AND given IS NOT NULL").count()
        == 35 + 35 * 35
    )
    assert restore_lists(compacted_df, [LABELS]).where(
        F.col("labels").eqNullSafe(input_labels)
    ).count() == len(label_lists)


def test_near_duplicate_amount_column_adds_little_to_bundle_size(spark):
    df = spark.range(20_000, numPartitions=1).withColumn("day", F.lit(october(2)))
    costs_df = df.withColumn("cost", F.expr("CAST(hash(id) / 1000 AS decimal(18,6))"))
    with_list_cost_df = costs_df.withColumn(
        "at_list", F.struct(F.when(F.col("id") % 50 > 0, F.col("cost")).otherwise(0))
    )
    assert (
        sum(get_bundle_sizes(with_list_cost_df)) - sum(get_bundle_sizes(costs_df))
        < 0.5 * 20_000
    )


def test_columns_with_only_consecutive_repeats_are_not_dictionary_encoded(
    spark, warehouse
):
    export_df = make_export_df(
        spark, *[item(2, project=f"p{n % 9}", sku=f"s{n % 10}") for n in range(90)]
    )
    refresh.load_increment(warehouse, export_df, rebuild.SUMMARY_ONLY)
    assert get_dictionary_encoded_columns(warehouse.usage_detail) & {
        "project.id",
        "sku.id",
    } == {"sku.id"}
    assert get_dictionary_encoded_columns(warehouse.daily_summary) & {
        "project_id",
        "sku_id",
    } == {"sku_id"}

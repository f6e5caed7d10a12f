"""Tests for maintenance of live tables: additional exports, compaction, load rollbacks and new label columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.plans import detail, refresh, run_log
from spendloom.plans.compaction import CompactionResult, compact
from spendloom.plans.label_columns import add_label_columns
from spendloom.plans.load_index import MAIN_EXPORT, LoadIndex, make_load_id
from spendloom.plans.rebuild import SUMMARY_ONLY, extend_taxonomy
from spendloom.plans.warehouse import Warehouse
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources.tables import Table
from tests.builders import (
    data_files,
    collect_daily_costs,
    make_export_df,
    item,
    october,
    make_key_value_pairs,
    corrupt_data_files,
    stop,
    values,
)

# Days 1 and 2 and the undated rows arrive over several days; day 3 arrives in a single load.
INCREMENTAL_ITEMS = [
    *[item(1, 1)] * 2,
    item(None, 5, arrives=1),
    item(1, 10, arrives=2),
    item(2, 20),
    item(1, 100, arrives=3),
    item(2, 200, arrives=3),
    item(None, 500, arrives=3),
    item(3, 300),
]


@pytest.fixture
def export(spark):
    return make_export_df(spark, *INCREMENTAL_ITEMS).withColumn(
        "currency", F.lit("USD")
    )


def load_daily(warehouse, export_df, days=(1, 2, 3), stages=()):
    for day in days:
        refresh.load_increment(warehouse, export_df, stages, through=october(day))


def rows_of(table):
    return Counter(map(repr, table.read().drop("load_id").collect()))


def count_files_per_day(warehouse):
    return sorted(
        Counter(
            name.split("/")[0] for name in data_files(warehouse.usage_detail)
        ).values()
    )


def assert_log_agrees_with_position(warehouse):
    assert run_log.get_load_state(warehouse) == run_log.position(
        warehouse.batch_log.read(), DEFAULT_SETTINGS.start_date
    )


def test_newly_added_lagging_export_keeps_its_own_bookmark(spark, warehouse):
    main_df = make_export_df(spark, item(1, 1), item(9, 2), item(20, 4))
    new_df = make_export_df(
        spark,
        *[
            item(*entry, billing_account_id="new")
            for entry in ((1, 10), (12, 20), (20, 40))
        ]
    )
    refresh.load_increment(warehouse, main_df, SUMMARY_ONLY, through=october(10))
    detail_files_before = data_files(warehouse.usage_detail)
    summary_files_before = data_files(warehouse.daily_summary)

    lagging_df = new_df.where(F.col("ingest_date") <= october(5))
    runs = refresh.load_exports(
        warehouse, {MAIN_EXPORT: main_df, "new": lagging_df}, SUMMARY_ONLY
    )
    assert [(run.source, run.bookmark) for run in runs] == [
        (MAIN_EXPORT, october(20)),
        ("new", october(1)),
    ]
    for expected_counts in ([0, 2], [0, 0]):
        runs = refresh.load_exports(
            warehouse, {MAIN_EXPORT: main_df, "new": new_df}, SUMMARY_ONLY
        )
        assert [run.records_added for run in runs] == expected_counts

    assert collect_daily_costs(warehouse) == {
        october(1): 11,
        october(9): 2,
        october(12): 20,
        october(20): 44,
    }
    assert detail_files_before < data_files(warehouse.usage_detail)
    assert len(summary_files_before & data_files(warehouse.daily_summary)) == 1
    assert_log_agrees_with_position(warehouse)


def test_failure_recovery_rollback_and_full_refresh_apply_to_all_exports(
    spark, warehouse
):
    exports = {
        MAIN_EXPORT: make_export_df(spark, item(2, 1)),
        "new": make_export_df(spark, item(2, 10), item(9, 20)),
    }
    with pytest.raises(OSError):
        refresh.load_exports(warehouse, exports, [stop])
    refresh.load_exports(warehouse, exports, ())
    refresh.withdraw(warehouse, october(5), ())
    assert run_log.get_load_state(warehouse).bookmarks == {
        MAIN_EXPORT: october(2),
        "new": october(4),
    }
    assert values(warehouse.usage_detail.read(), "cost") == [1, 10]
    assert_log_agrees_with_position(warehouse)

    refresh.full_refresh(warehouse, exports[MAIN_EXPORT])
    assert_log_agrees_with_position(warehouse)
    refresh.load_exports(warehouse, exports, ())
    assert values(warehouse.usage_detail.read(), "cost") == [1, 10, 20]
    with pytest.raises(SettingsError, match="name of an export"):
        refresh.load_exports(warehouse, {"a/b": exports["new"]})


def test_compaction_sizes_files_by_row_count_and_preserves_data_and_state(
    warehouse, export
):
    load_daily(warehouse, export)
    tables = warehouse.usage_detail, warehouse.batch_log
    state_before = [*map(rows_of, tables), run_log.get_load_state(warehouse)]
    assert count_files_per_day(warehouse) == [1, 2, 2, 3]

    assert compact(warehouse, rows_per_file=3) == CompactionResult(
        days=3, detail_folders=7, log_folders=3
    )

    assert [*map(rows_of, tables), run_log.get_load_state(warehouse)] == state_before
    assert (
        count_files_per_day(warehouse) == [1, 1, 1, 2]
        and len(data_files(warehouse.batch_log)) == 1
    )
    assert (
        len(warehouse.usage_detail.partitions())
        == sum(map(len, LoadIndex.of(warehouse).newest.values()))
        == 4
    )
    compacted_files = list(map(data_files, tables))
    replay_result = detail.append(
        warehouse,
        export.where(F.col("ingest_date") == october(3)),
        make_load_id(october(3)),
    )
    assert (replay_result.rows, compact(warehouse), list(map(data_files, tables))) == (
        0,
        CompactionResult(0, 0, 0),
        compacted_files,
    )


def test_compaction_skips_days_with_unfinished_or_too_few_loads(warehouse, export):
    load_daily(warehouse, export, (1, 2))
    with pytest.raises(OSError):
        refresh.load_increment(warehouse, export, [stop])
    assert compact(warehouse).days == 0

    refresh.load_increment(warehouse, export, ())
    assert compact(warehouse, min_loads=3).days == 1
    assert warehouse.usage_detail.read().count() == len(INCREMENTAL_ITEMS)


@pytest.mark.parametrize("dies_in", ["usage_detail", "batch_log"])
def test_next_load_completes_interrupted_compaction(
    spark, warehouse, export, monkeypatch, dies_in
):
    load_daily(warehouse, export, stages=SUMMARY_ONLY)
    original_overwrite = Table._overwrite

    def clear_partition_and_fail(table, staged, value, files):
        if value == str(october(1)):
            export.limit(0).write.mode("overwrite").partitionBy("currency").parquet(
                table._folder(value)
            )
        raise OSError("connection lost")

    def clear_log_and_fail(table, df, *args):
        result = original_overwrite(
            table, df.limit(0) if table == warehouse.batch_log else df, *args
        )
        return stop() if table == warehouse.batch_log else result

    failure_patches = {
        "usage_detail": ("_put_merged", clear_partition_and_fail),
        "batch_log": ("_overwrite", clear_log_and_fail),
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, *failure_patches[dies_in])
        compact(warehouse)
    assert getattr(warehouse, dies_in).read().count() in (0, len(INCREMENTAL_ITEMS) - 4)

    refresh.load_increment(
        warehouse, make_export_df(spark, item(1, 1000, arrives=4)), SUMMARY_ONLY
    )
    assert collect_daily_costs(warehouse) == {
        october(1): 1112,
        october(2): 220,
        october(3): 300,
    }
    assert warehouse.usage_detail.read().count() == len(INCREMENTAL_ITEMS) + 1
    assert values(warehouse.batch_log.read(), "process_id") == [1, 2, 3, 4]


def test_compacted_rows_can_be_rolled_back_and_reloaded(warehouse, export):
    load_daily(warehouse, export)
    expected_rows = rows_of(warehouse.usage_detail)
    compact(warehouse)

    refresh.withdraw(warehouse, october(2), ())
    assert values(warehouse.usage_detail.read(), "cost") == [1, 1, 5]
    load_daily(warehouse, export, (2, 3))
    compact(warehouse)
    assert rows_of(warehouse.usage_detail) == expected_rows and count_files_per_day(
        warehouse
    ) == [1, 1, 1, 1]


def test_load_index_tracks_compacted_streaming_batches():
    index = LoadIndex({}, {}).absorbing(
        [("2025-10-01", "billing-1000000"), (None, "billing-999999")]
    )
    load_ids = (
        "billing-000002",
        "billing-1000000",
        "billing-1000001",
        "billing-from-2025-10-01",
    )
    assert [index.has_absorbed(load_id) for load_id in load_ids] == [
        True,
        True,
        False,
        False,
    ]


def test_rollback_reads_only_affected_partitions(spark, warehouse):
    export_df = make_export_df(
        spark,
        item(-30),
        item(1),
        item(5),
        item(5, arrives=6, sku="New"),
        item(1, arrives=7),
    )
    load_daily(warehouse, export_df, (1, 6, 7))
    extend_taxonomy(warehouse, export_df)
    input_files = {
        "/".join(path.split("/")[-3:])
        for path in detail.ingested_since(warehouse, october(6)).inputFiles()
    }
    assert sorted(name.rpartition("/")[0] for name in input_files) == [
        "usage_start_date=2025-10-01/load_id=from-2025-10-07",
        "usage_start_date=2025-10-05/load_id=from-2025-10-02",
    ]

    corrupt_data_files(warehouse.usage_detail, lambda name: name not in input_files)
    assert values(refresh.withdraw(warehouse, october(6), ())) == [
        (october(1), 1),
        (october(5), 1),
    ]
    assert values(warehouse.product_taxonomy.read(), "id") == ["Core"]


def test_rollback_finds_rows_from_unindexed_load(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LoadIndex, "with_load", stop)
        refresh.load_increment(warehouse, make_export_df(spark, item(1), item(2)), ())
    assert values(refresh.withdraw(warehouse, october(2), ())) == [(october(2), 1)]
    assert values(refresh.withdraw(warehouse, october(9), ())) == []


def test_new_label_columns_are_backfilled_and_populated_by_later_runs(spark, warehouse):
    label_fields = {
        "labels": make_key_value_pairs(("squad", "a, b:::é ")),
        "tags": make_key_value_pairs(("Tier", "")),
    }
    export_df = make_export_df(
        spark, item(1, **label_fields), item(2), item(3, **label_fields)
    )
    refresh.load_increment(warehouse, export_df, through=october(2))
    state_before = (
        data_files(warehouse.daily_summary),
        run_log.get_load_state(warehouse),
        rows_of(warehouse.wide_summary),
    )
    corrupt_data_files(warehouse.usage_detail)

    new_columns = {
        "label_table": {"label_squad": ["squad"]},
        "tag_table": {"tag_tier": ["tier", "Tier"]},
    }
    assert add_label_columns(warehouse, new_columns) == [
        "wide_summary",
        "label_table",
        "tag_table",
    ]
    assert add_label_columns(warehouse, new_columns) == []
    rows_without_new_columns = Counter(
        map(
            repr,
            warehouse.wide_summary.read().drop("label_squad", "tag_tier").collect(),
        )
    )
    assert (
        data_files(warehouse.daily_summary),
        run_log.get_load_state(warehouse),
        rows_without_new_columns,
    ) == state_before

    reopened_warehouse = Warehouse(spark, warehouse.root, DEFAULT_SETTINGS)
    files_before = data_files(warehouse.wide_summary)
    refresh.load_increment(reopened_warehouse, export_df)
    assert values(
        reopened_warehouse.wide_summary.read(), "label_squad", "tag_tier"
    ) == [(None, None), *[("a, b:::é ", "")] * 2]
    assert values(reopened_warehouse.label_tables["tag_table"].read(), "tag_tier") == [
        None,
        "",
        "",
    ]
    assert files_before < data_files(reopened_warehouse.wide_summary)
    for table, column_name in (
        ("tag_table", "Label_Squad"),
        ("label_table", "project_id"),
        ("summary", "new"),
    ):
        with pytest.raises(SettingsError):
            add_label_columns(warehouse, {table: {column_name: ["other"]}})

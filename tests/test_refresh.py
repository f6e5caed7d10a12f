"""Tests that any sequence of loads, failures and withdrawals gives the same result as a full refresh."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendloom.errors import SchemaError, SpendloomError
from spendloom.plans import refresh, run_log
from spendloom.plans.rebuild import (
    SUMMARY_ONLY,
    rebuild_project_spend,
    rebuild_taxonomy,
)
from spendloom.plans.warehouse import Warehouse
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from tests.builders import (
    data_files,
    collect_daily_costs,
    make_export_df,
    item,
    money,
    noon_utc,
    october,
    make_key_value_pairs,
    stop,
    values,
)

ITEMS = [
    item(-20, 1),
    item(1, 10, labels=make_key_value_pairs(("team-name", "core"))),
    item(2, 20),
    item(2, 20),
    item(-20, -1, arrives=21, sku="Correction"),
    item(2, 5, arrives=21),
    item(None, 7, arrives=21),
    item(-500, 8, arrives=21),
    item(22, 30, service="Cloud Run"),
    item(22, 99, arrives=23, sku="Only on the open day"),
]


def snapshot_tables(warehouse):
    tables = {
        name: table
        for name, table in warehouse.reporting_tables.items()
        if table.exists()
    }
    return {
        name: sorted(map(repr, table.read().drop("load_id").collect()))
        for name, table in tables.items()
    }


def test_daily_refresh_matches_full_refresh_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    export_df = make_export_df(spark, *ITEMS)
    refresh.daily_refresh(
        warehouse.at(noon_utc(october(3))),
        export_df.where(F.col("ingest_date") <= october(3)),
    )
    unaffected_files = {
        name for name in data_files(warehouse.wide_summary) if "2025-10-01" in name
    }

    run = refresh.daily_refresh(warehouse, export_df)
    assert (run.records_added, run.bookmark) == (5, october(22))
    assert run.usage_days == [october(-20), october(2), october(22)]
    assert unaffected_files and unaffected_files < data_files(warehouse.wide_summary)

    files_before = data_files(warehouse.daily_summary)
    noop_run = refresh.daily_refresh(warehouse, export_df)
    assert (
        noop_run.process_id,
        noop_run.records_added,
        noop_run.usage_days,
        noop_run.bookmark,
    ) == (3, 0, [], october(22))
    assert data_files(warehouse.daily_summary) == files_before

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"), DEFAULT_SETTINGS)
    refresh.full_refresh(
        rebuilt_warehouse, make_export_df(spark, item(9, 1000, sku="Must not survive"))
    )
    refresh.full_refresh(rebuilt_warehouse, export_df)
    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt_warehouse)


def test_project_spend_drops_days_outside_sliding_window(spark, tmp_path):
    settings = replace(
        DEFAULT_SETTINGS, model=replace(DEFAULT_SETTINGS.model, history_days=21)
    )
    warehouse = Warehouse(spark, str(tmp_path), settings)
    stages = [*SUMMARY_ONLY, rebuild_project_spend]
    for today, expected in ((22, [october(1), october(2)]), (23, [october(2)])):
        refresh.load_increment(
            warehouse.at(noon_utc(october(today))),
            make_export_df(spark, item(1), item(2)),
            stages,
        )
        assert (
            values(warehouse.project_daily_spend.read(), "usage_start_date") == expected
        )


def test_failed_run_is_logged_and_recovered_on_retry(spark, warehouse):
    export_df = make_export_df(spark, *ITEMS)
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY, through=october(2))
    with pytest.raises(OSError):
        refresh.load_increment(warehouse, export_df, [stop])
    assert run_log.get_load_state(warehouse).bookmark == october(2)

    # The retry covers fewer days than the failed attempt. The remaining days must not be loaded twice.
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY, through=october(21))
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)

    assert warehouse.usage_detail.read().count() == 9
    assert collect_daily_costs(warehouse) == {
        october(-20): 0,
        october(1): 10,
        october(2): 45,
        october(22): 30,
    }
    log = values(warehouse.batch_log.read(), "process_id", "status", "process_msg")
    assert [entry[1] for entry in log] == [
        "succeeded",
        "failed",
        "succeeded",
        "succeeded",
    ]
    assert "out of quota" in log[1][2]


def test_backfill_resumes_after_last_completed_month(spark, warehouse):
    export_df = make_export_df(
        spark, item(-70, 1), item(-70, 2, arrives=-10), item(1, 4)
    )
    assert next(
        refresh.backfill(warehouse, export_df, SUMMARY_ONLY)
    ).bookmark == october(-70)
    assert [
        run.bookmark for run in refresh.backfill(warehouse, export_df, SUMMARY_ONLY)
    ] == [october(-10), october(1)]
    assert collect_daily_costs(warehouse) == {october(-70): 3, october(1): 4}


def test_withdrawn_days_are_deleted_and_can_be_reloaded(spark, warehouse):
    refresh.load_increment(warehouse, make_export_df(spark, *ITEMS))

    withdrawn_df = refresh.withdraw(warehouse, october(21))

    assert values(withdrawn_df) == [
        (october(-20), 1),
        (october(2), 1),
        (october(22), 1),
    ]
    assert values(warehouse.usage_detail.read(), "cost") == [1, 10, 20, 20]
    for table in (
        warehouse.wide_summary,
        warehouse.label_tables["tag_table"],
        warehouse.project_daily_spend,
    ):
        assert values(table.read(), "usage_start_date") == [
            october(-20),
            october(1),
            october(2),
        ]

    refresh.load_increment(
        warehouse, make_export_df(spark, *ITEMS[:4], item(21, 3)), SUMMARY_ONLY
    )
    assert collect_daily_costs(warehouse) == {
        october(-20): 1,
        october(1): 10,
        october(2): 40,
        october(21): 3,
    }


def test_incomplete_withdrawal_blocks_loads_until_retried(spark, warehouse):
    export_df = make_export_df(spark, item(1, 1), item(2, 2))
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)
    with pytest.raises(OSError):
        refresh.withdraw(warehouse, october(2), [stop])
    with pytest.raises(SpendloomError, match="did not finish"):
        refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)

    refresh.withdraw(warehouse, october(2), SUMMARY_ONLY)
    assert collect_daily_costs(warehouse) == {october(1): 1}
    assert run_log.get_load_state(warehouse).bookmark == october(1)


def test_only_successful_runs_update_bookmark(spark):
    outcomes = [
        ("succeeded", 5),
        ("succeeded", 3),
        ("failed", 8),
        ("running", 9),
        (None, 10),
    ]
    rows = [
        {
            "process_id": process_id,
            "process_name": "load",
            "status": status,
            "max_source_date": october(day),
        }
        for process_id, (status, day) in enumerate(outcomes, 1)
    ]
    assert run_log.position(
        create_local_df(spark, schemas.BATCH_LOG, rows), october(1)
    ).bookmark == october(5)
    assert run_log.position(
        create_local_df(spark, schemas.BATCH_LOG, rows), october(20)
    ).bookmark == october(19)
    initial_state = run_log.position(
        create_local_df(spark, schemas.BATCH_LOG, []), october(1)
    )
    assert (initial_state.bookmark, initial_state.next_process_id) == (october(0), 1)


def test_load_keeps_extra_columns_and_rejects_missing_columns(spark, warehouse):
    export_df = make_export_df(spark, item())
    with pytest.raises(SchemaError, match="cost is missing"):
        refresh.load_increment(warehouse, export_df.drop("cost"))
    refresh.load_increment(
        warehouse, export_df.withColumn("currency", F.lit("USD")), stages=()
    )
    assert values(warehouse.usage_detail.read_all_columns(), "currency") == ["USD"]


def test_reporting_view_uses_configured_net_cost_formula(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "tables"),
        replace(DEFAULT_SETTINGS, net_cost="total_cost + total_credits"),
    )
    refresh.load_increment(
        warehouse,
        make_export_df(spark, item(1, 10, credits=[("FREE_TIER", -4)])),
        SUMMARY_ONLY,
    )
    spark.sql(f"CREATE DATABASE finance LOCATION '{tmp_path / 'finance'}'")
    for database in (None, "finance"):
        assert values(
            spark.table(warehouse.publish_reporting_view(database)), "total_net_cost"
        ) == [6]


@pytest.mark.parametrize(
    ("ansi", "cost_type"),
    [("true", "double"), ("false", "double"), ("true", "decimal(38,9)")],
)
def test_amounts_are_stored_without_precision_loss(spark, tmp_path, ansi, cost_type):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    amount_columns = {
        "cost": F.lit(4e-7).cast(cost_type),
        "usage": F.col("usage").withField("amount", F.lit(1e18)),
    }
    export_df = make_export_df(
        session, *[item(usage={"unit": "byte-seconds"})] * 5
    ).withColumns(amount_columns)
    warehouse = Warehouse(session, str(tmp_path), DEFAULT_SETTINGS)
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)
    assert values(warehouse.usage_detail.read(), "cost", "usage.amount") == values(
        export_df, "cost", "usage.amount"
    )
    assert values(
        warehouse.daily_summary.read(), "total_cost", "total_usage_amount"
    ) == [(money("2e-6"), 5 * 10**18)]


def test_load_allows_decimal_widening_but_rejects_change_to_double(spark, warehouse):
    def load(day, cost_expr):
        refresh.load_increment(
            warehouse,
            make_export_df(spark, item(1, arrives=day)).withColumn(
                "cost", F.expr(cost_expr)
            ),
            (),
        )

    load(1, "CAST(1.5 AS decimal(18,6))")
    load(2, "CAST(1e-9 AS decimal(38,9))")
    with pytest.raises(SchemaError, match="no common type"):
        load(3, "1.5D")
    assert values(warehouse.usage_detail.read(), "cost") == [money("1e-9"), money(1.5)]


def test_withdrawal_matches_load_without_withdrawn_rows(spark, warehouse, tmp_path):
    extra_columns = {
        "currency": F.lit("USD"),
        "location": F.struct(F.lit("north").alias("region"), F.lit("b").alias("zone")),
    }
    export_df = make_export_df(
        spark, item(1), item(1, arrives=5, sku="Withdrawn"), item(2)
    ).withColumns(extra_columns)
    baseline = Warehouse(spark, str(tmp_path / "unaffected"), DEFAULT_SETTINGS)
    refresh.load_increment(baseline, export_df, (), through=october(4))
    refresh.load_increment(warehouse, export_df, ())
    rebuild_taxonomy(warehouse, export_df)

    refresh.withdraw(warehouse, october(5), ())

    actual_df, expected_df = (
        wh.usage_detail.read_all_columns().orderBy("ingest_date")
        for wh in (warehouse, baseline)
    )
    assert (
        actual_df.collect() == expected_df.collect()
        and values(actual_df, "currency", "location.zone") == [("USD", "b")] * 2
    )
    assert values(warehouse.product_taxonomy.read(), "id") == ["Core"]
    assert run_log.get_load_state(warehouse) == run_log.position(
        warehouse.batch_log.read(), DEFAULT_SETTINGS.start_date
    )

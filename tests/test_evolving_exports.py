"""Schema evolution tests: new fields and higher precision must not cause data loss between export and summary."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendloom.cli import main
from spendloom.errors import SchemaError
from spendloom.operators import allocation, line_items, quality, summary, taxonomy
from spendloom.plans import refresh
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import exports, files
from spendloom.sources.tables import Table
from tests.builders import data_files, make_export_df, item, money, october, values

NEW_SCHEMA_COLUMNS = (
    "consumption_model",
    "cost_at_effective_price_default",
    "cost_at_list_consumption_model",
)


def older(spark, *items):
    return (
        make_export_df(spark, *items)
        .drop(*NEW_SCHEMA_COLUMNS, "tags")
        .withColumn("attempt", F.lit(1))
    )


def make_new_schema_export(spark, *items):
    return make_export_df(spark, *items).withColumns(
        {
            "cost": F.expr("CAST(cost + 0.000000001 AS decimal(38,9))"),
            "currency": F.lit("USD"),
            "location": F.struct(
                F.lit("north").alias("region"), F.lit("north-b").alias("zone")
            ),
            "attempt": F.lit(2**40),
        }
    )


def make_export_with_cost_type(spark, cost_type, *costs, **fields):
    """Build an export with one SKU per cost and the cost column cast to ``cost_type``."""
    df = make_export_df(
        spark, *[item(sku=str(index), **fields) for index in range(len(costs))]
    )
    return df.withColumn(
        "cost", F.lit(list(costs))[F.col("sku.id").cast("int")].cast(cost_type)
    )


def write_files(directory, *dfs):
    """Write one Parquet file per DataFrame to an unpartitioned directory, named to sort in argument order."""
    directory.mkdir()
    for index, df in enumerate(dfs):
        df.coalesce(1).write.parquet(
            str(staging_dir := directory.parent / f"staged-{index}")
        )
        (directory / f"{index} [100%].parquet").write_bytes(
            next(staging_dir.glob("*.parquet")).read_bytes()
        )
    return str(directory)


def write_export(directory, *dfs):
    for df in dfs:
        df.write.mode("append").partitionBy("ingest_date").parquet(str(directory))
    return str(directory)


def reconcile_cost_and_usage(warehouse, export_df):
    costs_df = line_items.to_cost_rows(
        line_items.filter_reportable(export_df, DEFAULT_SETTINGS)
    )
    summary_df = warehouse.daily_summary.read()
    return quality.reconcile_cost(costs_df, summary_df), quality.reconcile_usage(
        costs_df, summary_df
    )


@pytest.mark.parametrize(
    "order",
    [(0, 1, 2), (2, 0, 1), (0, 2, 1)],
    ids=["new last", "new first", "new between"],
)
def test_schema_merge_preserves_values_regardless_of_file_order(spark, tmp_path, order):
    new_fields = {
        "consumption_model": {"id": "spot"},
        "cost_at_effective_price_default": money(4),
    }
    dfs = [
        older(spark, item(1, 1)),
        older(spark, item(2, 2)),
        make_new_schema_export(spark, item(3, 3, **new_fields)),
    ]
    export_df = exports.read_billing_export(
        spark, write_files(tmp_path / "export", *[dfs[index] for index in order])
    )
    fields = (
        "cost",
        "currency",
        "location.zone",
        "consumption_model.id",
        "cost_at_effective_price_default",
        "attempt",
    )
    assert values(export_df, *fields) == [
        (1, None, None, None, None, 1),
        (2, None, None, None, None, 1),
        (Decimal("3.000000001"), "USD", "north-b", "spot", 4, 2**40),
    ]


def test_schema_merge_keeps_field_present_only_in_middle_file(spark, tmp_path):
    base_df = make_export_df(spark, item())
    export_dir = write_files(
        tmp_path / "export",
        base_df,
        base_df.withColumn("currency", F.lit("USD")),
        base_df,
    )
    assert values(exports.read_source(spark, export_dir), "currency") == [
        None,
        None,
        "USD",
    ]


def test_amounts_without_common_wider_type_are_cast_to_exact_decimals(spark, tmp_path):
    cost_by_type = {
        "decimal(38,6)": "1.000001",
        "decimal(38,9)": "2.000000001",
        "double": "3.000000000001",
    }
    export_dir = write_files(
        tmp_path / "export",
        *[
            make_export_with_cost_type(spark, dtype, cost)
            for dtype, cost in cost_by_type.items()
        ],
    )
    assert values(exports.read_billing_export(spark, export_dir), "cost") == list(
        map(Decimal, cost_by_type.values())
    )


def test_incompatible_types_in_non_amount_field_raise_schema_error(spark, tmp_path):
    dfs = [
        make_export_df(spark, item()).withColumn("currency", F.lit(value))
        for value in ("USD", 840)
    ]
    with pytest.raises(SchemaError, match="no common type: currency"):
        exports.read_billing_export(spark, write_files(tmp_path / "export", *dfs))


def test_since_prunes_earlier_partitions(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "run=1" / "export",
        older(spark, item(1), item(2)),
        make_new_schema_export(spark, item(3)),
    )
    # Deliberately corrupted for this test: opening the file would fail.
    next(
        (tmp_path / "run=1" / "export" / "ingest_date=2025-10-01").glob("*.parquet")
    ).write_bytes(b"not parquet")
    recent_df = exports.read_billing_export(spark, export_dir, since=october(2))
    assert values(recent_df, "ingest_date", "currency") == [
        (october(2), None),
        (october(3), "USD"),
    ]
    assert (
        "run" not in recent_df.columns
        and exports.read_billing_export(spark, export_dir, since=october(9)).isEmpty()
    )


def test_files_with_same_schema_share_one_scan(spark, tmp_path):
    dfs = [
        older(spark, *map(item, range(1, 9))),
        make_new_schema_export(spark, item(9), item(10)),
        older(spark, item(11)),
    ]
    assert sorted(
        df.count()
        for df in files.read_by_schema(spark, write_export(tmp_path / "export", *dfs))
    ) == [2, 9]


def test_stream_command_handles_new_fields_and_higher_precision(
    spark, warehouse, tmp_path
):
    for export_df in (
        make_export_df(spark, item(1, 1)),
        make_new_schema_export(spark, item(2, 2)),
    ):
        inbox_dir = write_export(tmp_path / "inbox", export_df)
        assert (
            main(
                [
                    "stream",
                    "billing",
                    "--inbox",
                    inbox_dir,
                    "--warehouse",
                    warehouse.root,
                ]
            )
            == 0
        )
    assert values(warehouse.usage_detail.read(), "cost", "currency") == [
        (1, None),
        (Decimal("2.000000001"), "USD"),
    ]


@pytest.mark.parametrize("kind", ["decimal(38,9)", "decimal(38,18)", "double"])
def test_small_amounts_reconcile_at_full_precision(spark, warehouse, kind):
    export_df = make_export_with_cost_type(
        spark, kind, *["0.000000404"] * 10, credits=[("PROMOTION", -1)]
    )
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)
    cost_check_df, usage_check_df = reconcile_cost_and_usage(warehouse, export_df)
    assert values(cost_check_df, "summary_cost", "matches") == [
        (Decimal("0.00000404"), True)
    ]
    assert values(usage_check_df, "status") == ["match"]
    for extra_cost in ("0.01", "0.000000001"):
        cost_check_df, usage_check_df = reconcile_cost_and_usage(
            warehouse,
            export_df.union(make_export_with_cost_type(spark, kind, extra_cost)),
        )
        assert values(cost_check_df, "difference", "matches") == [
            (money(extra_cost), False)
        ]
        assert values(usage_check_df, "status") == ["differs"]

    view_df = spark.table(warehouse.publish_reporting_view())
    assert view_df.agg(F.sum("total_net_cost")).first()[0] == Decimal("10.00000404")


def test_reports_round_only_after_final_aggregation(spark):
    sku = F.col("sku.id")
    per_sku_columns = {
        "project": F.col("project").withField("id", sku),
        "invoice": F.struct(sku.alias("month")),
    }
    export_df = make_export_with_cost_type(
        spark, "decimal(38,9)", *["0.0000004"] * 10, service="Cloud Run"
    ).withColumns(per_sku_columns)
    costs_df = summary.with_net_cost(
        summary.daily_summary(line_items.filter_reportable(export_df, DEFAULT_SETTINGS))
    )
    categories_df = taxonomy.category_spend(
        taxonomy.monthly_product_spend(costs_df, DEFAULT_SETTINGS.provider)
    )
    invoices_df = allocation.invoice_bridge(costs_df).where("month = '202510'")
    reports = {
        "total_net_cost": allocation.folder_spend(costs_df),
        "total_cost": categories_df,
        "usage_total": invoices_df,
    }
    for amount_col, report_df in reports.items():
        assert (values(report_df, amount_col), dict(report_df.dtypes)[amount_col]) == (
            [money("0.000004")],
            "decimal(38,6)",
        )


def test_standard_export_is_published_with_six_decimal_places(spark, warehouse):
    export_df = make_export_df(spark, item())
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY)
    published_dfs = summary.published(warehouse.daily_summary.read()), spark.table(
        warehouse.publish_reporting_view()
    )
    for df in (*published_dfs, *reconcile_cost_and_usage(warehouse, export_df)):
        assert {dtype for _, dtype in df.dtypes if dtype.startswith("decimal")} == {
            "decimal(38,6)"
        }


def test_higher_precision_rewrites_summary_once_despite_failed_write(
    spark, warehouse, monkeypatch
):
    refresh.load_increment(warehouse, make_export_df(spark, item(1, 1)), SUMMARY_ONLY)
    detail_files = data_files(warehouse.usage_detail)
    original_writer = Table._writer

    def fail_summary_write(table, df):
        is_summary = table == warehouse.daily_summary
        return original_writer(
            table, df.where("raise_error(pk) IS NULL") if is_summary else df
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setattr(Table, "_writer", fail_summary_write)
        refresh.load_increment(
            warehouse, make_new_schema_export(spark, item(2, 2)), SUMMARY_ONLY
        )
    refresh.load_increment(
        warehouse, make_new_schema_export(spark, item(2, 2)), SUMMARY_ONLY
    )
    summary_files = data_files(warehouse.daily_summary)
    refresh.load_increment(warehouse, make_export_df(spark, item(3, 3)), SUMMARY_ONLY)

    assert detail_files < data_files(
        warehouse.usage_detail
    ) and summary_files < data_files(warehouse.daily_summary)
    assert values(spark.read.parquet(warehouse.daily_summary.path), "total_cost") == [
        1,
        Decimal("2.000000001"),
        3,
    ]

"""Tests for schemas, readers and stored tables."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendloom.errors import SchemaError, SpendloomError
from spendloom.functions.keys import LOSSLESS_JSON
from spendloom.operators import line_items, quality
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import exports, schemas
from spendloom.sources.json_lines import load_json_export
from spendloom.sources.registers import AtomicDocument
from spendloom.sources.schemas import create_local_df
from spendloom.sources.tables import Table
from tests.builders import (
    data_files,
    make_export_df,
    item,
    noon_utc,
    october,
    make_key_value_pairs,
    values,
)


def test_schema_error_lists_all_missing_and_mistyped_fields(spark):
    export_df = make_export_df(spark, item())
    invalid_df = export_df.drop("credits").withColumns(
        {"sku": F.col("sku").dropFields("id"), "cost": F.lit("free")}
    )
    expected_error = (
        r"sku.id is missing; cost is string, not decimal\(18,6\); credits is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        exports.billing_export(invalid_df)


def test_double_amounts_sum_without_floating_point_error(spark):
    export_df = make_export_df(
        spark, *[item(cost=0.1, credits=[("PROMOTION", -0.3)])] * 3
    )
    credits = F.col("credits").cast("array<struct<type: string, amount: double>>")
    doubles_df = export_df.withColumns(
        {"cost": F.col("cost").cast("double"), "credits": credits}
    )
    for billing_df in (
        exports.billing_export(doubles_df),
        exports.union_billing_exports(doubles_df.limit(1), export_df.limit(2)),
    ):
        costs_df = line_items.to_cost_rows(
            line_items.filter_reportable(billing_df, DEFAULT_SETTINGS)
        )
        assert costs_df.agg(F.sum("total_cost"), F.sum("total_promotion")).first() == (
            Decimal("0.3"),
            Decimal("-0.9"),
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises_instead_of_returning_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        exports.with_decimal_amounts(
            make_export_df(session, item()).withColumn("cost", F.lit(1e40))
        ).collect()


def test_exports_are_unioned_by_column_name(spark):
    export_df = make_export_df(spark, item(resource={"name": "disk"}))
    combined_df = exports.union_billing_exports(
        export_df.drop("resource"),
        export_df.select(export_df.columns[::-1]),
        export_df.withColumn("currency", F.lit("USD")),
    )
    assert values(combined_df, "resource.name", "currency") == [
        (None, None),
        ("disk", None),
        ("disk", "USD"),
    ]


def test_reads_billing_export_from_catalog_table(spark):
    make_export_df(spark, item(), item()).createOrReplaceTempView("some_export")
    assert exports.read_billing_export(spark, "some_export").count() == 2


def test_json_lines_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    export_df = make_export_df(
        spark,
        item(
            1,
            "999999999999.999999",
            labels=make_key_value_pairs(("é\n分", None), None),
            credits=[(None, "-0.000001")],
        ),
        item(
            1,
            None,
            project=None,
            tags=[],
            usage_start_time=noon_utc(october(1)).replace(microsecond=123456),
        ),
        item(0),
    )
    json_line = F.to_json(
        F.struct(*export_df.drop("ingest_date").columns), LOSSLESS_JSON
    )
    export_df.select("ingest_date", json_line).write.partitionBy("ingest_date").text(
        str(tmp_path / "export")
    )
    # Synthetic lines, deliberately malformed for this test.
    malformed_lines = [
        '{"cost": "a lot"}',
        '{"cost": 1',
        '{"cost": 1} junk',
        '{"cost": 1}{"cost": 2}',
    ]
    (tmp_path / "export" / "ingest_date=2025-10-02").mkdir()
    (tmp_path / "export" / "ingest_date=2025-10-02" / "part.json").write_text(
        "\n".join(malformed_lines)
    )

    directories = [str(tmp_path / name) for name in ("export", "quarantine")]
    load_json_export(spark, *directories, since=october(2))
    delivery = load_json_export(spark, *directories, since=october(1))

    assert sorted(delivery.items.collect(), key=repr) == sorted(
        export_df.limit(2).collect(), key=repr
    )
    quarantined = [
        json.loads(line)
        for path in (tmp_path / "quarantine").glob("*.json")
        for line in path.open()
    ]
    assert sorted(entry["broken_line"] for entry in quarantined) == malformed_lines
    report_df = quality.delivery_report(delivery.items, delivery.broken_lines)
    assert values(report_df, "ingest_date", "line_items", "bad_lines") == [
        (october(1), 2, 0),
        (october(2), 0, 4),
    ]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "amount int, day date", ("day",))


def amounts(spark, *rows):
    return create_local_df(
        spark,
        "amount int, day date",
        [{"amount": amount, "day": day and october(day)} for amount, day in rows],
    )


def test_missing_or_empty_table_reads_with_declared_schema(spark, table):
    assert table.read().schema == schemas.parse(table.schema)
    table.overwrite(amounts(spark))
    assert table.read().schema == schemas.parse(table.schema) and table.read().isEmpty()


def test_create_does_not_overwrite_existing_table(spark, table):
    table.create(amounts(spark, (1, 1)))
    table.create(amounts(spark, (2, 2)))
    assert values(table.read(), "amount") == [1]


def test_replace_overwrites_or_clears_only_listed_partitions(spark, table):
    table.overwrite(amounts(spark, (1, 1), (2, 2), (3, 3), (4, None)))
    unaffected_files = {name for name in data_files(table) if "10-01" in name}

    table.replace(
        amounts(spark, (20, 2)), day=[october(2), october(3), None, date(2030, 1, 1)]
    )

    assert values(table.read()) == [(1, october(1)), (20, october(2))]
    assert unaffected_files < data_files(table)


def test_overwrite_replaces_all_partitions_in_dynamic_overwrite_mode(spark, table):
    table.overwrite(amounts(spark, (1, 1)))
    dynamic_session = spark.newSession()
    dynamic_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(amounts(dynamic_session, (2, 2)))
    assert values(table.read(), "amount") == [2]


def test_update_recovers_from_failed_swap_without_data_loss(spark, table, monkeypatch):
    table.overwrite(amounts(spark, (1, 1), (2, 1)))
    original_replace = Table.replace

    def clear_partition_and_fail(self, df, **scope):
        original_replace(self, df.limit(0), **scope)
        raise OSError("connection lost")

    def add_row(existing_df):
        return existing_df.union(amounts(spark, (3, 1))).distinct()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", clear_partition_and_fail)
        table.update(add_row, day=[october(1)])
    assert table.read().isEmpty()

    table.update(add_row, day=[october(1)])
    assert values(table.read(), "amount") == [1, 2, 3]


def test_finish_update_raises_and_preserves_data_when_staged_rows_are_missing(
    spark, table
):
    table.overwrite(amounts(spark, (1, 1)))
    table._swap.set({"scope": {}})
    with pytest.raises(SpendloomError, match="halfway through an update"):
        table.finish_update()
    assert values(table.read(), "amount") == [1]


def test_atomic_document_returns_latest_value(spark, tmp_path):
    document = AtomicDocument(spark, str(tmp_path / "new folder" / "state.json"))
    assert document.get() is None
    document.set({"first": 1})
    document.set({"day": october(1), "name": "é"})
    assert document.get() == {"day": "2025-10-01", "name": "é"}

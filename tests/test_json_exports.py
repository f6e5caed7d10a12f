"""Schema evolution tests for JSON Lines exports. All records, valid or malformed, are synthetic."""

import json
from decimal import Decimal

import pytest

from spendloom.cli import main
from spendloom.errors import SchemaError
from spendloom.plans import refresh
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.sources import exports, schemas
from spendloom.sources.json_lines import JsonExport
from tests.builders import (
    collect_daily_costs,
    make_export_df,
    item,
    noon_utc,
    october,
    values,
)


def make_json_line(day=1, cost=1, **fields):
    base_fields = {
        "billing_account_id": "account",
        "usage_start_time": noon_utc(october(day)).isoformat(),
    }
    return json.dumps({**base_fields, "cost": cost, **fields})


@pytest.fixture
def deliver(tmp_path):
    def write_partition(day, *lines):
        partition_dir = tmp_path / "export" / f"ingest_date={october(day)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.json").write_text("\n".join(lines))
        return JsonExport(str(tmp_path / "export"), str(tmp_path / "quarantine"))

    return write_partition


def test_extra_fields_are_preserved_at_any_nesting_depth(spark, deliver):
    deliver(
        1, make_json_line(1, 1, location={"region": "north"}, tags=[{"key": "tier"}])
    )
    extra_fields = {
        "currency": "USD",
        "location": {"region": "north", "zone": "north-b"},
        "tags": [{"key": "tier", "inherited": True}],
        "price": {"tiers": [{"from": 2**62}], "rate": "RATE"},
        "OBJECT<a.b>": "odd name",
    }
    export = deliver(
        2,
        make_json_line(2, 2, **extra_fields).replace(
            '"RATE"', "1234567890.123456789012"
        ),
    )
    fields = (
        "cost",
        "currency",
        "location.zone",
        "tags.inherited",
        "price.tiers.from",
        "price.rate",
        "`OBJECT<a.b>`",
    )
    assert values(exports.read_billing_export(spark, export), *fields) == [
        (1, None, None, [None], None, None, None),
        (
            2,
            "USD",
            "north-b",
            [True],
            [2**62],
            Decimal("1234567890.123456789012"),
            "odd name",
        ),
    ]


def test_extra_field_with_mixed_types_is_read_as_string(spark, deliver):
    export = deliver(
        1,
        make_json_line(note="plain"),
        make_json_line(note=7),
        make_json_line(note={"by": "hand"}),
    )
    assert values(exports.read_billing_export(spark, export), "note") == [
        "7",
        "plain",
        '{"by":"hand"}',
    ]


def test_malformed_lines_and_empty_values_do_not_affect_inferred_schema(spark, deliver):
    malformed_lines = [
        make_json_line(junk=1) + " and more",
        make_json_line(cost="a lot", junk=1),
        make_json_line(location="north"),
        '[{"junk": 1}]',
        "{",
    ]
    valid_line = make_json_line(
        location={"zone": "north-b"},
        nothing=None,
        none=[],
        blank={"inner": None},
        ingest_date="1999-01-01",
    )
    parsed = deliver(1, valid_line, *malformed_lines).delivered_since(spark, october(1))
    assert parsed.items.columns == schemas.column_names(schemas.BILLING_EXPORT)
    assert values(parsed.items, "location.zone", "ingest_date") == [
        ("north-b", october(1))
    ]
    assert values(parsed.broken_lines, "broken_line") == sorted(malformed_lines)


@pytest.mark.parametrize("name", ["Cost", "broken_line"])
def test_conflicting_field_name_raises_schema_error(spark, deliver, name):
    with pytest.raises(SchemaError, match=name):
        exports.read_billing_export(spark, deliver(1, make_json_line(**{name: 2})))


def test_schema_is_inferred_only_from_selected_partitions(spark, deliver):
    deliver(1, make_json_line(1, retired=True))
    export = deliver(2, make_json_line(2, currency="USD"))
    recent_df, empty_df = (
        exports.read_billing_export(spark, export, since=october(day)) for day in (2, 3)
    )
    assert "retired" not in recent_df.columns and values(recent_df, "currency") == [
        "USD"
    ]
    assert empty_df.isEmpty() and empty_df.columns == schemas.column_names(
        schemas.BILLING_EXPORT
    )


def test_schema_evolves_after_switch_from_parquet_to_json(spark, warehouse, deliver):
    refresh.load_increment(warehouse, make_export_df(spark, item(1, 1)), SUMMARY_ONLY)
    refresh.load_increment(
        warehouse, deliver(2, make_json_line(1, 2, rate=1)), SUMMARY_ONLY
    )
    refresh.load_increment(
        warehouse,
        deliver(3, make_json_line(3, 4e-9, rate=0.5, currency="EUR")),
        SUMMARY_ONLY,
    )
    detail_rows = values(warehouse.usage_detail.read(), "cost", "rate", "currency")
    assert detail_rows == [
        (Decimal("4e-9"), Decimal("0.5"), "EUR"),
        (1, None, None),
        (2, 1, None),
    ]
    assert collect_daily_costs(warehouse) == {
        october(1): 3,
        october(3): Decimal("4e-9"),
    }


def test_refresh_and_reconcile_commands_accept_json_export(
    spark, warehouse, deliver, capsys
):
    export = deliver(1, make_json_line(1, 5, currency="USD"), '{"cost": ')
    common_args = [
        "--export",
        f"json:{export.source}",
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2025-10-23",
    ]
    assert main(["refresh", *common_args]) == main(["reconcile", *common_args]) == 0
    assert "|   true|" in capsys.readouterr().out
    assert values(warehouse.usage_detail.read(), "cost", "currency") == [(5, "USD")]
    assert values(spark.read.json(f"{warehouse.root}/quarantine"), "broken_line") == [
        '{"cost": '
    ]


def test_parsed_lines_are_stored_with_zstd_compression(spark, deliver):
    items_df = exports.read_billing_export(
        spark, deliver(1, make_json_line(1, 1), make_json_line(1, 2))
    )
    assert {path.split(".")[-2] for path in items_df.inputFiles()} == {"zstd"}
    assert values(items_df, "cost") == [1, 2]

"""Tests for reconciling the export with the stored tables and rebuilding only the mismatched data."""

import pytest

from spendloom.cli import main
from spendloom.operators import export_fields, line_items
from spendloom.plans import refresh
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.plans.warehouse import USAGE_DATE_COLUMN
from spendloom.sources.schemas import create_local_df
from tests.builders import make_export_df, item, october, make_key_value_pairs, values


def test_field_history_tracks_intermittently_populated_field(spark):
    tag_fields = {"tags": make_key_value_pairs(None, ("tier", None))}
    export_df = make_export_df(
        spark,
        item(1),
        item(2, **tag_fields),
        item(2),
        item(4, **tag_fields),
        item(5),
        item(6, **tag_fields),
    )
    history_df = export_fields.field_history(export_df)
    assert values(history_df.where("field = 'cost' OR field LIKE 'tags%'")) == [
        ("cost", october(1), october(6), 6, 6, False, False),
        ("tags.key", october(2), october(4), 3, 2, True, True),
        ("tags.key", october(6), october(6), 1, 1, True, False),
    ]


def test_cli_detects_and_repairs_mismatch(spark, warehouse, tmp_path, capsys):
    def run_cli(*args):
        assert (
            main(
                [
                    *map(str, args),
                    "--warehouse",
                    warehouse.root,
                    "--as-of",
                    "2025-10-23",
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    export_df = make_export_df(spark, item(1, 1), item(1, 2, arrives=2, project="late"))
    export_df.write.parquet(export_path := str(tmp_path / "export"))
    refresh.load_increment(warehouse, export_df, SUMMARY_ONLY, through=october(1))
    refresh.load_increment(warehouse, export_df, stages=())
    reconcile_args = ["reconcile", "--export", export_path, "--by", "project_id"]
    assert "late|total_cost|2.000000|0.000000" in run_cli(*reconcile_args)
    assert "2025-10" not in run_cli(
        "deliveries", "--export", export_path
    ) and "sku.id|" in run_cli("fields")
    assert "daily_summary" in run_cli(
        "repair", "--dry-run"
    ) and "daily_summary" in run_cli("repair")
    assert "late" not in run_cli(*reconcile_args)

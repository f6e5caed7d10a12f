"""Tests for settings and the end-to-end CLI workflow, from initial load to alerting."""

from datetime import UTC, date, datetime

import pytest

from spendloom import Settings
from spendloom.cli import main
from spendloom.errors import SettingsError
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from tests.builders import make_export_df, item, october, make_key_value_pairs, values


def test_ingest_dates_use_utc_and_usage_dates_use_local_time():
    settings = Settings(as_of=datetime(2025, 10, 23, 0, 15, tzinfo=UTC))
    assert (settings.last_closed_day, settings.local_today) == (
        october(22),
        october(22),
    )
    assert settings.training_days == (date(2024, 9, 17), october(20))


@pytest.mark.parametrize(
    "text",
    [
        "colour = 1",
        "[alerts]\nlimit = 1",
        'time_zone = "Mars"',
        "=",
        '[labels.tags]\na = "b"',
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SettingsError):
        Settings.from_file(
            str(tmp_path / "settings.toml"), datetime(2025, 1, 1, tzinfo=UTC)
        )


def test_end_to_end_from_initial_load_to_alert(spark, tmp_path, capsys):
    def run_cli(*args, exit_code=0):
        common_args = [
            "--warehouse",
            f"{tmp_path}/tables",
            "--as-of",
            "2025-10-23T12:00",
            "--settings",
            settings_path,
        ]
        assert main([*map(str, args), *map(str, common_args)]) == exit_code
        return "".join(capsys.readouterr())

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'start_date = 2025-10-01\n[labels.resource]\nlabel_squad = ["squad"]\n'
    )
    squad_labels = make_key_value_pairs(("squad", "red"))
    items = [
        item(day, 2000 if day == 22 else 200, project=p, labels=squad_labels)
        for day in range(14, 23)
        for p in "pq"
    ]
    make_export_df(spark, *items).write.parquet(f"{tmp_path}/export")
    threshold_override = {
        "project_id": "q",
        "setting_start_date": october(1),
        "absolute_delta_threshold": 5000.0,
    }
    create_local_df(
        spark, schemas.THRESHOLD_OVERRIDES, [threshold_override]
    ).write.parquet(f"{tmp_path}/overrides")

    assert "run 'refresh' first" in run_cli("alert", exit_code=1)
    assert "18 rows added, 9 usage days rebuilt" in run_cli(
        "refresh", "--export", tmp_path / "export"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/tables/wide_summary")
        .select("label_squad")
        .distinct()
    ) == ["red"]
    assert "setting_start_date is missing" in run_cli(
        "thresholds", tmp_path / "export", exit_code=1
    )
    run_cli("thresholds", tmp_path / "overrides")
    assert "fitted True: 2" in run_cli("train")
    run_cli(
        "alert", "--dry-run", "--scores", "models", "--output", tmp_path / "dry-run"
    )
    assert values(spark.read.parquet(f"{tmp_path}/dry-run"), "project_id") == ["p"]
    assert "|   true|" in run_cli(
        "reconcile", "--export", tmp_path / "export", "--period", "2025-10-22"
    )
    assert "2025-10-22|           2|4000.000000|" in run_cli(
        "query", "daily_health", "--period", "2025-10"
    )
    assert "cannot be narrowed" in run_cli(
        "query", "daily_health", "--project", "p", exit_code=1
    )
    assert "total_forecast: 30 rows" in run_cli(
        "reports", "folder_spend", "total_forecast", "--output", tmp_path / "out"
    )
    assert "status sent: 1" in run_cli("alert", "--scores", "models")
    assert "nothing to alert" in run_cli("alert")

    assert "rewrote wide_summary, tag_table" in run_cli(
        "labels", "--column", "tag_table", "tag_tier", "tier,Tier"
    )
    make_export_df(
        spark, item(14, 5, project="r", tags=make_key_value_pairs(("Tier", "gold")))
    ).write.parquet(f"{tmp_path}/acquired")
    cycle_args = [
        "cycle",
        "--export",
        tmp_path / "export",
        "--further-export",
        "acquired",
        tmp_path / "acquired",
    ]
    assert "run 3 of acquired: 1 rows added" in run_cli(*cycle_args)
    assert values(
        spark.read.parquet(f"{tmp_path}/tables/wide_summary")
        .select("tag_tier")
        .dropna()
    ) == ["gold"]
    assert "2 folders of 1 usage days merged, and 3 of the run log" in run_cli(
        "compact"
    )
    assert "list_price_savings: 1 rows" in run_cli(
        "reports", "list_price_savings", "--output", tmp_path / "out"
    )

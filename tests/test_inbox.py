"""Tests for streaming from an export that changes mid-run. All records, valid or malformed, are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spendloom.cli import main
from spendloom.plans import detail
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.json_lines import JsonExport
from spendloom.sources.tables import Table
from spendloom.streaming import anomaly_flags, billing, runner
from spendloom.streaming.inbox import FileSource
from tests.builders import (
    collect_daily_costs,
    make_export_df,
    item,
    october,
    make_spend_df,
    corrupt_data_files,
    stop,
    values,
)
from tests.test_bundles import get_physical_plan
from tests.test_evolving_exports import (
    write_export,
    make_new_schema_export,
    make_export_with_cost_type,
    write_files,
)
from tests.test_json_exports import make_json_line


def write_inbox_file(inbox_dir, day, filename, *lines):
    path = inbox_dir / f"ingest_date={october(day)}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def test_running_stream_preserves_new_fields_and_higher_precision(
    spark, warehouse, tmp_path
):
    inbox_dir = write_export(tmp_path / "inbox", make_export_df(spark, item(1, 1)))
    continuous_mode = runner.ContinuousMode(
        "100 milliseconds", lambda: DEFAULT_SETTINGS.as_of
    )
    query = billing.stream_billing_export(
        warehouse, FileSource(inbox_dir), SUMMARY_ONLY, continuous=continuous_mode
    )
    try:
        query.processAllAvailable()
        corrupt_data_files(Table(spark, inbox_dir))
        write_export(inbox_dir, make_new_schema_export(spark, item(1, 2, arrives=2)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.usage_detail.read(),
        "cost",
        "currency",
        "location.zone",
        "ingest_date",
    ) == [
        (1, None, None, october(1)),
        (Decimal("2.000000001"), "USD", "north-b", october(2)),
    ]
    assert collect_daily_costs(warehouse) == {october(1): Decimal("3.000000001")}


def test_retried_mixed_schema_batch_is_written_exactly_once(spark, warehouse, tmp_path):
    source = FileSource(
        write_files(
            tmp_path / "inbox",
            make_export_with_cost_type(spark, "double", "0.25"),
            make_new_schema_export(spark, item(1, 2)),
        )
    )
    with pytest.raises(StreamingQueryException, match="out of quota"):
        billing.stream_billing_export(warehouse, source, [stop]).awaitTermination()
    billing.stream_billing_export(warehouse, source, SUMMARY_ONLY).awaitTermination()
    assert values(warehouse.usage_detail.read(), "currency") == [None, "USD"]
    assert collect_daily_costs(warehouse) == {october(1): Decimal("2.250000001")}


def test_dataframe_stream_can_resume_with_file_source(spark, warehouse, tmp_path):
    inbox_dir = write_export(tmp_path / "inbox", make_export_df(spark, item(1, 1)))
    stream_df = runner.read_parquet_stream(spark, inbox_dir, schemas.BILLING_EXPORT)
    billing.stream_billing_export(warehouse, stream_df, ()).awaitTermination()
    write_export(inbox_dir, make_new_schema_export(spark, item(2, 2), item(3, 3)))
    billing.stream_billing_export(
        warehouse, FileSource(inbox_dir, max_files=1), (), through=october(2)
    ).awaitTermination()
    assert values(warehouse.usage_detail.read(), "ingest_date", "currency") == [
        (october(1), None),
        (october(2), "USD"),
    ]


def test_stream_fails_on_missing_required_column(spark, warehouse, tmp_path):
    source = FileSource(
        write_export(
            tmp_path / "inbox",
            make_export_df(spark, item(1, 1)).withColumnRenamed("cost", "price"),
        )
    )
    with pytest.raises(StreamingQueryException, match="cost is missing"):
        billing.stream_billing_export(warehouse, source, ()).awaitTermination()
    assert not warehouse.usage_detail.exists()


def test_json_stream_loads_valid_lines_and_quarantines_malformed_line_once(
    spark, warehouse, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    quarantine_dir = tmp_path / "quarantine"
    source = FileSource(JsonExport(str(inbox_dir), str(quarantine_dir)))
    write_inbox_file(inbox_dir, 1, "first [1].json", make_json_line(1, 1), "{")
    with pytest.raises(StreamingQueryException, match="out of quota"):
        billing.stream_billing_export(warehouse, source, [stop]).awaitTermination()
    billing.stream_billing_export(warehouse, source, ()).awaitTermination()

    quarantined_paths = set(quarantine_dir.iterdir())
    for filename, lines in {
        "empty.json": [],
        "blank.json": [" "],
        "more.json": [make_json_line(1, 2, currency="USD")],
    }.items():
        write_inbox_file(inbox_dir, 1, filename, *lines)
        billing.stream_billing_export(warehouse, source, ()).awaitTermination()
    assert values(warehouse.usage_detail.read(), "cost", "currency") == [
        (1, None),
        (2, "USD"),
    ]
    assert values(spark.read.json(str(quarantine_dir)), "broken_line") == ["{"]
    assert set(quarantine_dir.iterdir()) == quarantined_paths


def test_running_totals_preserve_higher_precision(spark, warehouse, tmp_path):
    anomaly_flags.store_bands(
        warehouse, make_spend_df(spark, {"p": dict.fromkeys(range(-60, 0), 100)})
    )
    inbox_dir = write_export(
        tmp_path / "inbox",
        make_export_df(spark, item(1, 1)),
        make_new_schema_export(spark, item(1, 2, arrives=2)),
    )
    anomaly_flags.stream_anomaly_flags(
        warehouse, FileSource(inbox_dir, max_files=1)
    ).awaitTermination()
    assert values(warehouse.running_spend.read(), "total_net_cost") == [
        Decimal("3.000000001")
    ]


def test_stream_command_accepts_json_only_for_billing(warehouse, tmp_path):
    (inbox_dir := tmp_path / "inbox").mkdir()
    options = ["--inbox", f"json:{inbox_dir}", "--warehouse", warehouse.root]
    assert main(["stream", "calls", *options]) == 1
    assert (
        main(["stream", "billing", *options]) == 0
        and not warehouse.usage_detail.exists()
    )
    write_inbox_file(inbox_dir, 1, "part.json", make_json_line(1, 5))
    assert main(["stream", "billing", *options]) == 0
    assert (
        collect_daily_costs(warehouse) == {october(1): 5}
        and Path(warehouse.root, "quarantine").exists()
    )


def test_file_source_applies_explicit_schema_and_prunes_columns(
    spark, warehouse, tmp_path, monkeypatch
):
    read_schemas, original_append = [], detail.append

    def spy_append(warehouse, batch_df, load_id):
        read_schemas.append(
            get_physical_plan(batch_df.select("cost")).split("ReadSchema: ")[1].strip()
        )
        return original_append(warehouse, batch_df, load_id)

    monkeypatch.setattr(detail, "append", spy_append)
    inbox_dir = write_export(
        tmp_path / "inbox",
        make_export_df(spark, item(1, 2), item(1, 2)).selectExpr(
            "*", "'USD' AS currency"
        ),
    )
    billing.stream_billing_export(
        warehouse, FileSource(inbox_dir, schema=schemas.BILLING_EXPORT), ()
    ).awaitTermination()
    detail_df = warehouse.usage_detail.read()
    assert (
        values(detail_df, "cost", "ingest_date") == [(2, october(1))] * 2
        and "currency" not in detail_df.columns
    )
    assert read_schemas == ["struct<cost:decimal(18,6)>"]

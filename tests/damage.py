"""Generate a small copy of the sample tables with injected nulls and duplicates for testing."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendloom.queries.snapshot import TABLE_SCHEMAS

NULL_RATE = 0.02
DUPLICATE_RATE = 0.05

# The only columns that jobs may assume are non-null.
REQUIRED_COLUMNS = {
    "billing_export": {"billing_account_id", "ingest_date"},
    "recommendations_export": {"name", "ingest_date"},
    "query_jobs": {"project_id", "job_id", "creation_time"},
    "project_owners": set(),
    "threshold_settings": {"setting_creation_timestamp"},
    "alert_log": {"alert_log_timestamp", "project_id", "usage_start_date"},
    "alert_calls": {"call_id", "received_at"},
    "delivery_receipts": {"receipt_id", "received_at"},
    "model_evaluation": {
        "model_name",
        "date_created",
        "project_id",
        "is_latest_model_version",
    },
    "model_info": {
        "model_name",
        "model_type",
        "date_created",
        "horizon",
        "is_latest_model_version",
    },
    "batch_log": {"process_id", "process_name", "process_start_time"},
    "geo_regions": {"region_code", "geo_name", "geo_type"},
}
TABLES_ALLOWING_DUPLICATES = {
    "billing_export",
    "recommendations_export",
    "project_owners",
    "threshold_settings",
    "alert_log",
}


def _inject_nulls(value, rng):
    if rng.random() < NULL_RATE:
        return None
    if isinstance(value, dict):
        return {name: _inject_nulls(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return [_inject_nulls(entry, rng) for entry in value]
    return value


def _is_in_sample_window(item):
    """Check whether an item is near the start date or in the last five weeks. This keeps the stored tables small."""
    days = [
        item["ingest_date"],
        *([item["usage_start_time"].date()] if item["usage_start_time"] else []),
    ]
    return all(
        date(2024, 7, 30) <= day <= date(2024, 8, 3) or day >= date(2025, 9, 18)
        for day in days
    )


def write_damaged_copy(source: str, target: Path) -> None:
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = [
            {
                column: (
                    value
                    if column in REQUIRED_COLUMNS[name]
                    else _inject_nulls(value, rng)
                )
                for column, value in row.items()
            }
            for row in table.to_pylist()
            if name != "billing_export" or _is_in_sample_window(row)
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += [row for row in rows if rng.random() < DUPLICATE_RATE]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )

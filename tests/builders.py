"""Test data builders. All projects, accounts, addresses and amounts are synthetic."""

import json
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from spendloom.operators import line_items, summary
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df


def october(day):
    """Return the given day of October 2025. Zero and negative values count back into September."""
    return date(2025, 9, 30) + timedelta(days=day)


def noon_utc(day):
    """Return noon UTC on ``day``, which falls on the same date in the billing time zone."""
    return datetime.combine(day, time(12), UTC)


def money(amount):
    return None if amount is None else Decimal(str(amount))


def make_key_value_pairs(*entries):
    return [
        None if entry is None else {"key": entry[0], "value": entry[1]}
        for entry in entries
    ]


def item(
    day=1,
    cost=1,
    *,
    arrives=None,
    project="p",
    service="Compute Engine",
    sku="Core",
    credits=(),
    **fields
):
    """Build a line item with usage on October ``day``, ingested on October ``arrives`` (the same day by default)."""
    return {
        "billing_account_id": "account",
        "usage_start_time": None if day is None else noon_utc(october(day)),
        "ingest_date": october(day if arrives is None else arrives),
        "project": (
            {"id": project, "name": project.upper()}
            if isinstance(project, str)
            else project
        ),
        "service": {"id": service, "description": service},
        "sku": {"id": sku, "description": sku},
        "cost": money(cost),
        "credits": [
            {"type": credit_type, "amount": money(amount)}
            for credit_type, amount in credits
        ],
        **fields,
    }


def make_export_df(spark, *items):
    return create_local_df(spark, schemas.BILLING_EXPORT, list(items))


def make_items_df(spark, *items):
    return line_items.filter_reportable(make_export_df(spark, *items), DEFAULT_SETTINGS)


def make_costs_df(spark, *items):
    return summary.with_net_cost(line_items.to_cost_rows(make_items_df(spark, *items)))


def make_spend_df(spark, costs_by_project):
    """Build a project daily spend DataFrame from ``{project: {day of October: cost}}``."""
    rows = [
        {
            "project_id": project_id,
            "usage_start_date": october(day),
            "total_net_cost": money(round(float(cost), 6)),
        }
        for project_id, costs in costs_by_project.items()
        for day, cost in costs.items()
    ]
    return create_local_df(spark, summary.PROJECT_SPEND_SCHEMA, rows)


def make_alert_log_row(
    day,
    anomaly_id="earlier",
    *,
    project="p",
    service="Compute Engine",
    sent=True,
    suppressed=False,
    **fields
):
    return {
        "alert_log_timestamp": noon_utc(october(day + 1)),
        "project_id": project,
        "usage_start_date": october(day),
        "slack_alert_success": sent,
        "alert_suppressed": suppressed,
        "anomaly_id": anomaly_id,
        "most_likely_service": service,
        **fields,
    }


def make_alert_log_df(spark, *rows):
    return create_local_df(spark, schemas.ALERT_LOG, list(rows))


def make_failure_receipts(messages_df):
    return messages_df.selectExpr(
        "anomaly_id", "alert_log_timestamp", "false AS delivered"
    )


def request(day, project="p", **fields):
    return json.dumps(
        {"project_id": project, "anomaly_date": str(october(day)), **fields}
    )


def make_alert_calls_df(spark, *payloads, first_id=1):
    rows = [
        {"call_id": call_id, "payload": payload}
        for call_id, payload in enumerate(payloads, first_id)
    ]
    return create_local_df(spark, schemas.ALERT_CALLS, rows)


def values(df, *columns):
    """Collect the selected columns as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def data_files(table):
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }


def collect_daily_costs(warehouse):
    return dict(
        values(
            warehouse.daily_summary.read().groupBy("usage_start_date").sum("total_cost")
        )
    )


def stop(*_):
    raise OSError("out of quota")


def corrupt_data_files(table, predicate=lambda name: True):
    """Deliberately corrupt data files, so that any job that opens one fails."""
    for name in filter(predicate, data_files(table)):
        Path(table.path, name).write_bytes(b"not parquet")

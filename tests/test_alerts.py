"""Tests for alert requests, attribution, incidents, recommendations and alert runs."""

import json
import random
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spendloom.operators import alert_calls, alert_log, attribution, incidents, messages
from spendloom.operators.anomalies import ALERT_FIELDS
from spendloom.operators.baseline import baseline_scores
from spendloom.plans import alerting
from spendloom.queries import alerts, anomalies, catalogue, forecasts
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.sources import schemas
from spendloom.sources.schemas import create_local_df
from spendloom.sources.tables import Table
from tests.builders import (
    make_alert_calls_df,
    make_costs_df,
    make_failure_receipts,
    item,
    make_alert_log_df,
    make_alert_log_row,
    money,
    noon_utc,
    october,
    request,
    make_spend_df,
    values,
)
from tests.comparison import assert_same_rows, run_sql

CAUSES_SCHEMA = "project_id string, anomaly_date date, most_likely_service string"
EVIDENCE_SCHEMA = """
    absolute_distance_from_threshold double,
    leading_sku struct<sku_description: string, cost_target_date: double, usual_cost: double>
"""


@pytest.fixture
def handler(spark, warehouse):
    return alerting.AlertHandler(
        warehouse, make_costs_df(spark, *[item(day, 10 * day) for day in range(1, 23)])
    )


def collect_outcomes(outcomes_df):
    return [
        (row.status, row.anomaly_id)
        for row in outcomes_df.orderBy("call_id", "owner").collect()
    ]


def make_incident_id(day):
    return f"p~{october(day)}~Compute Engine"


def test_skips_payloads_that_are_not_a_single_json_object(spark):
    # Synthetic, deliberately malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        "{} trailing",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    decoded_df = alert_calls.decode(
        make_alert_calls_df(spark, " {}\n", '{"owner": "a", "owner": "b"}', *malformed)
    )
    assert values(alert_calls.select_valid_calls(decoded_df), "call_id") == [1, 2]
    assert values(alert_calls.skipped(decoded_df)) == list(enumerate(malformed, 3))


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    original = request(
        1,
        "a\n, b",
        owner=["x", "y"],
        total_net_cost=-1.5e3,
        trace={"tries": [1, True, None]},
    )
    payloads = []
    for _ in range(20_000):
        # Deliberately corrupt a copy of the synthetic request.
        characters = list(original)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*'{}[],:"\\ x1\t', ""]
            )
        payloads.append("".join(characters))
    valid_ids = set(
        values(
            alert_calls.select_valid_calls(
                alert_calls.decode(make_alert_calls_df(spark, *payloads, first_id=0))
            ),
            "call_id",
        )
    )
    assert [
        text
        for call_id, text in enumerate(payloads)
        if is_json_object(text) != (call_id in valid_ids)
    ] == []


def test_invalid_field_does_not_affect_other_fields(spark):
    fields = {
        "total_net_cost": "12.5",
        "forecast_upper_bound": 1e21,
        "forecast_lower_bound": 3,
        "owner": ["a", "ü"],
    }
    dates = [
        "2025-02-30",
        "2025-2-3",
        "2025-02-03T00:00",
        "0000-01-01",
        20250203,
        "2024-02-29",
    ]
    calls_df = make_alert_calls_df(
        spark,
        *[
            json.dumps({"anomaly_date": day, "project_name": None, **fields})
            for day in dates
        ],
    )
    rows = (
        alert_calls.select_valid_calls(alert_calls.decode(calls_df))
        .orderBy("call_id")
        .collect()
    )
    assert [row.anomaly_date and str(row.anomaly_date) for row in rows] == [
        None
    ] * 5 + ["2024-02-29"]
    assert rows[0][1:3] + rows[0][6:] == (
        "unknown",
        "N/A",
        None,
        None,
        1e21,
        3.0,
        "a,ü",
        "#default-channel",
    )


def test_anomalies_round_trip_through_payloads(spark, tables):
    payloads_df = alerts.alert_payloads(spark, tables).withColumn("call_id", F.lit(0))
    assert all(
        tuple(json.loads(text)) == ALERT_FIELDS
        for text in values(payloads_df, "payload")
    )
    expected_df = anomalies.unalerted_anomalies(spark, tables)
    expected_df = expected_df.withColumn(
        "total_net_cost", F.col("total_net_cost").cast("double")
    )
    assert (
        values(alert_calls.decode(payloads_df), *ALERT_FIELDS)
        == values(expected_df.fillna({"project_name": "N/A"}))
        != []
    )


def test_ranks_services_by_absolute_and_relative_increase(spark):
    costs_df = make_costs_df(
        spark,
        *[item(day, cost, service="large") for day, cost in ((9, 900), (10, 1000))],
        *[
            item(day, cost, service="refunded")
            for day, cost in ((8, -3.205), (9, 3), (10, 30))
        ],
        item(10, 1000, service="new"),
        item(9, -5, service=None),
        item(5, 7, service="on no compared day"),
    )
    targets_df = create_local_df(
        spark, CAUSES_SCHEMA, [{"project_id": "p", "anomaly_date": october(10)}]
    )
    pivoted_df = attribution.pivot_service_costs(
        attribution.daily_costs(costs_df), targets_df
    )

    assert values(
        pivoted_df,
        "service_description",
        "cost_target_date",
        "cost_1_day_ago",
        "cost_2_days_ago",
    ) == [
        ("No Service Description", 0, -5, 0),
        ("large", 1000, 900, 0),
        ("new", 1000, 0, 0),
        ("refunded", 30, 3, 0),
    ]
    growth = values(
        attribution.top_growing_services(pivoted_df),
        "growth_rank",
        "service_description",
        "percent_increase",
    )
    assert growth == [(1, "refunded", 29), (2, "large", 2.333333333)]
    evidence = attribution.service_evidence(pivoted_df).first()
    assert evidence.most_likely_service == "large"
    assert evidence.service_history == (
        "large (2025-10-09: $900.00), large (2025-10-10: $1000.00), "
        "refunded (2025-10-08: $-3.20), refunded (2025-10-09: $3.00), refunded (2025-10-10: $30.00)"
    )


def assign_incident_ids_sequentially(causes, log_rows, chained, retry_failed):
    """Reference implementation: assign incident IDs by looking up and then logging one anomaly at a time."""
    entries = [
        (
            row["project_id"],
            row["most_likely_service"],
            row["usage_start_date"],
            row["anomaly_id"],
        )
        for row in log_rows
        if row["slack_alert_success"] is not False or not retry_failed
    ]
    assignments = []
    for project, day, service in sorted(causes):
        recent = [
            entry
            for entry in entries
            if entry[:2] == (project, service) and 0 <= (day - entry[2]).days <= 7
        ]
        existing_id = (
            sorted(recent, key=lambda entry: entry[2])[-1][3] if recent else None
        )
        assignments.append(
            (
                project,
                day,
                service,
                existing_id or f"{project}~{day}~{service}",
                existing_id is None,
            )
        )
        if chained:
            entries.append((project, service, day, assignments[-1][3]))
    return assignments


@pytest.mark.parametrize(
    ("chained", "retry_failed"), [(True, True), (True, False), (False, True)]
)
def test_incident_assignment_matches_sequential_reference(spark, chained, retry_failed):
    rng = random.Random(3)
    project_days = [(f"p{i}", day) for i in range(60) for day in range(-60, 20)]
    causes = [
        (project, october(day), rng.choice("ab"))
        for project, day in rng.sample(project_days, 900)
    ]
    log_rows = [
        make_alert_log_row(
            day,
            rng.choice([None, f"logged {day}"]),
            project=project,
            service=rng.choice(["a", "b", None]),
            sent=rng.choice([True, False, None]),
        )
        for project, day in rng.sample(project_days, 700)
    ]
    history_df = incidents.history(
        make_alert_log_df(spark, *log_rows),
        replace(DEFAULT_SETTINGS.alerts, retry_failed=retry_failed),
    )
    assigned_df = incidents.assign_incidents(
        spark.createDataFrame(causes, CAUSES_SCHEMA), history_df, 7, chained
    )
    assert values(assigned_df) == assign_incident_ids_sequentially(
        causes, log_rows, chained, retry_failed
    )


def test_handle_calls_sends_suppresses_and_logs_idempotently(spark, warehouse, handler):
    amounts = {
        "total_net_cost": 1234.50005,
        "forecast_upper_bound": 0.00015,
        "absolute_distance_from_threshold": 1e99,
    }
    payloads = [request(20), request(12), request(5), request(1, **amounts), request(1)]
    calls_df = make_alert_calls_df(
        spark, *payloads, request(1, "no such project"), "{}", "not json"
    )

    outcomes_df = handler.handle_calls(calls_df)

    suppressed = ("suppressed", make_incident_id(1))
    errors = [("error", None), ("error", None), ("skipped", None)]
    assert collect_outcomes(outcomes_df) == [
        ("sent", make_incident_id(20)),
        suppressed,
        suppressed,
        ("sent", make_incident_id(1)),
        suppressed,
        *errors,
    ]
    assert len(set(values(outcomes_df.where("status = 'error'"), "error"))) == 2
    assert handler.handle_calls(calls_df).isEmpty()

    assert values(alerting.read_committed_messages(warehouse), "anomaly_id") == [
        make_incident_id(1),
        make_incident_id(20),
    ]
    log_df = warehouse.alert_log.read()
    assert (
        values(log_df.where("alert_suppressed"), "ai_recommendation")
        == ["N/A (Suppressed)"] * 3
    )
    assert values(log_df, "actual_cost", "expected_spend")[-2:] == [
        (None, None),
        (Decimal("1234.5"), Decimal("0.0002")),
    ]


def test_out_of_range_dates_fail_without_affecting_other_calls(spark, handler):
    out_of_range = [
        request(1, anomaly_date=day)
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    outcomes_df = handler.handle_calls(
        make_alert_calls_df(spark, request(3), *out_of_range)
    )
    assert collect_outcomes(outcomes_df) == [
        ("sent", make_incident_id(3)),
        *[("error", None)] * 3,
    ]


def test_restart_sends_no_duplicates_and_failed_delivery_is_retried(
    spark, warehouse, handler, monkeypatch
):
    scores_df = baseline_scores(
        make_spend_df(spark, {"p": {**dict.fromkeys(range(-30, 22), 100), 22: 900}}),
        DEFAULT_SETTINGS,
    )
    owners_df = create_local_df(
        spark,
        schemas.PROJECT_OWNERS,
        [{"project_id": "p", "owner": name} for name in "ba"],
    )
    original_put_load = Table.put_load

    def run_alerts_on(day):
        daily_handler = replace(handler, warehouse=warehouse.at(noon_utc(october(day))))
        return collect_outcomes(
            daily_handler.run_daily(
                scores_df, warehouse.threshold_settings.read(), owners_df
            )
        )

    def fail_on_outcomes_write(table, *args):
        if table.path == warehouse.alert_outcomes.path:
            raise OSError("stopped")
        return original_put_load(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "put_load", fail_on_outcomes_write)
        run_alerts_on(23)
    assert alerting.read_committed_messages(warehouse).isEmpty()

    expected_outcomes = [
        ("sent", make_incident_id(22)),
        ("suppressed", make_incident_id(22)),
    ]
    assert run_alerts_on(24) == expected_outcomes
    assert run_alerts_on(25) == []
    assert (
        warehouse.alert_outbox.read().count(),
        warehouse.alert_log.read().count(),
    ) == (1, 2)

    first_failure_df = make_failure_receipts(
        alerting.read_committed_messages(warehouse)
    )
    alerting.record_failed_deliveries(warehouse, first_failure_df)
    alerting.record_failed_deliveries(warehouse, first_failure_df)
    assert warehouse.alert_log.read().count() == 3
    assert run_alerts_on(26) == expected_outcomes

    alerting.record_failed_deliveries(warehouse, first_failure_df)
    assert run_alerts_on(27) == []
    alerting.record_failed_deliveries(
        warehouse, make_failure_receipts(alerting.read_committed_messages(warehouse))
    )
    assert run_alerts_on(28) == expected_outcomes


def test_receipt_lookup_reads_only_referenced_project_days(
    spark, warehouse, monkeypatch
):
    undelivered_row = make_alert_log_row(5, "lost")
    original_failure_rows = alert_log.failure_rows
    captured_logs = []
    other_rows = (
        make_alert_log_row(5, "lost", sent=False, suppressed=True),
        make_alert_log_row(5, project="q"),
        make_alert_log_row(1),
        make_alert_log_row(9),
    )
    alerting.import_alert_log(
        warehouse, make_alert_log_df(spark, undelivered_row, *other_rows)
    )
    monkeypatch.setattr(
        alert_log,
        "failure_rows",
        lambda log_df, keys: captured_logs.append(log_df)
        or original_failure_rows(log_df, keys),
    )

    receipts_df = make_failure_receipts(make_alert_log_df(spark, undelivered_row))
    alerting.record_failed_deliveries(
        warehouse, receipts_df.withColumn("delivered", F.lit(True)).union(receipts_df)
    )
    alerting.record_failed_deliveries(warehouse, receipts_df)

    (log_df,) = captured_logs
    assert values(log_df, "anomaly_id") == ["lost", "lost"]
    assert all(
        "=2025-10-05/" in path for path in log_df.inputFiles() if "/alert_log/" in path
    )
    reopened_df = alert_log.get_latest_status(
        alerting.read_committed_alerts(warehouse)
    ).where("NOT handled")
    assert values(reopened_df, "project_id", "usage_start_date") == [("p", october(5))]


def test_retries_exactly_the_eligible_failed_messages(spark, tables):
    report_df = alerts.retry_failed_deliveries(spark, tables)
    expected = run_sql(catalogue.statement("message_deliveries"), tables)
    assert any(expected["retried"].to_pylist())
    actual_df = report_df.withColumn(
        "retried", F.col("retry_status").isNotNull()
    ).select(expected.column_names)
    assert_same_rows(actual_df.toArrow(), expected)


def test_model_run_alerts_on_costs_outside_forecast_bounds(spark, tables, tmp_path):
    history = forecasts.explain_forecast(spark, tables).toArrow()
    pq.write_table(history, tmp_path / "bands.parquet")
    model_scores_sql = f"""
        SELECT d.*, NULL AS expected_cost, lower_bound, upper_bound,
               total_net_cost::DOUBLE NOT BETWEEN lower_bound AND upper_bound AS is_anomaly
        FROM {{{{project_days}}}} d JOIN '{tmp_path}/bands.parquet' USING (project_id, usage_start_date)
    """
    expected = run_sql(
        catalogue.statement(
            "daily_alert_run", baseline_anomaly_scores=model_scores_sql
        ),
        tables,
    )
    assert set(expected["status"].to_pylist()) == {"sent", "suppressed"}
    assert_same_rows(alerts.model_alert_run(spark, tables).toArrow(), expected)


def test_generator_runs_only_for_sent_alerts_and_falls_back_on_error(
    spark, warehouse, handler
):
    def fake_generator(prompts, sampling):
        if any("Broken" in prompt for prompt in prompts):
            raise TimeoutError("the model is down")
        return [f"At {sampling['temperature']}: {prompt}" for prompt in prompts]

    handler = replace(handler, generator=fake_generator)
    handler.handle_calls(
        make_alert_calls_df(
            spark,
            request(4, project_name='Ada\'s "lab"'),
            request(5, project_name="Broken"),
        )
    )
    handler.handle_calls(
        make_alert_calls_df(spark, request(20, project_name="Broken"), first_id=3)
    )

    log_df = warehouse.alert_log.read().orderBy("usage_start_date")
    generated, suppressed, fallback = (
        row.ai_recommendation for row in log_df.collect()
    )
    for substring in (
        "At 0.3: ",
        "2025-10-04",
        'Ada\'s "lab"',
        "$0.00",
        "dollar rise",
        "Core (2025-10-01: $10.00)",
    ):
        assert substring in generated
    assert suppressed == "N/A (Suppressed)"
    assert (
        "Core cost $200.00, against $180.00" in fallback and fallback.count("<br>") == 3
    )
    sources = values(warehouse.alert_outcomes.read(), "call_id", "advice_source")
    assert sources == [(1, "generator"), (2, "none"), (3, "fallback")]


def test_message_has_header_eight_fields_divider_and_advice(spark):
    metrics = {
        "actual_cost": money(1234.5),
        "absolute_percent_from_threshold": money(0.67),
    }
    log_df = make_alert_log_df(
        spark,
        make_alert_log_row(1, None, ai_recommendation='"One"<br>two<BR>', **metrics),
        make_alert_log_row(2, suppressed=None),
    )
    (row,) = messages.render_messages(
        messages.with_project_names(log_df, make_costs_df(spark, item(1)))
    ).collect()
    header, details, divider, advice = json.loads(row.message)["blocks"]
    assert header["text"]["text"] == row.title == "Cost Anomaly Detected in P"
    field_values = [field["text"].split("\n")[1] for field in details["fields"]]
    assert field_values == [
        "P",
        "p",
        "2025-10-01",
        "N/A",
        "$1,234.50",
        "$0.00 (67.0%)",
        "Compute Engine",
        "N/A",
    ]
    assert divider == {"type": "divider"} and advice["text"]["text"] == '"One"\ntwo<BR>'

"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendloom.errors import SpendloomError
from spendloom.plans import alerting
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.sources import schemas, tables
from spendloom.sources.registers import AtomicDocument
from spendloom.sources.schemas import create_local_df
from spendloom.streaming import alerts, anomaly_flags, billing, recommendations, runner
from tests.builders import (
    make_alert_calls_df,
    make_costs_df,
    data_files,
    make_export_df,
    make_failure_receipts,
    item,
    make_alert_log_df,
    make_alert_log_row,
    money,
    october,
    request,
    make_spend_df,
    stop,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the input directory and runs the stream over them.

    With ``replay``, the query fails after writing the batch but before committing it to the checkpoint,
    and is then restarted.
    """
    input_dir = str(tmp_path / "inbox")
    original_start = runner.start

    def start_failing_query(stream_df, warehouse, name, write_batch, *options):
        def write_and_fail(*batch_args):
            write_batch(*batch_args)
            raise OSError("stopped before the checkpoint")

        return original_start(stream_df, warehouse, name, write_and_fail, *options)

    def run_stream(df, start_query, replay=False):
        df.write.mode("append").parquet(input_dir)
        stream_df = runner.read_parquet_stream(spark, input_dir, df.schema.toDDL())
        if replay:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="before the checkpoint"
            ):
                patch.setattr(runner, "start", start_failing_query)
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run_stream


def test_streamed_line_items_are_stored_and_logged_exactly_once(
    spark, warehouse, deliver
):
    def start_query(stream_df):
        return billing.stream_billing_export(warehouse, stream_df, SUMMARY_ONLY)

    deliver(make_export_df(spark, item(-300, 5), item(2, 7), item(2, 7)), start_query)
    deliver(
        make_export_df(spark, item(-300, -2, arrives=20), item(None, 1, arrives=20)),
        start_query,
        replay=True,
    )

    assert values(warehouse.usage_detail.read(), "cost") == [-2, 1, 5, 7, 7]
    assert values(warehouse.daily_summary.read(), "total_cost") == [3, 14]
    assert values(
        warehouse.batch_log.read(),
        "process_id",
        "records_added",
        "usage_dates_processed",
    ) == [
        (1, 3, [october(-300), october(2)]),
        (2, 2, [october(-300)]),
    ]


def test_cost_correction_clears_anomaly_flag(spark, warehouse, deliver):
    def start_query(stream_df):
        return anomaly_flags.stream_anomaly_flags(warehouse, stream_df)

    def collect_flags():
        return values(warehouse.anomaly_flags.read(), "usage_start_date", "overspend")

    with pytest.raises(SpendloomError, match="bands"):
        start_query(make_export_df(spark))
    anomaly_flags.store_bands(
        warehouse, make_spend_df(spark, {"p": dict.fromkeys(range(-20, 1), 100)})
    )
    deliver(
        make_export_df(
            spark,
            item(-1, 150),
            item(1, 120),
            item(2, 100),
            item(2, 999, project="no band"),
        ),
        start_query,
    )
    assert collect_flags() == [(october(-1), 50), (october(1), 20)]

    deliver(
        make_export_df(spark, item(-1, -50, arrives=9), item(2, 1)),
        start_query,
        replay=True,
    )
    assert collect_flags() == [(october(1), 20), (october(2), 1)]


def test_running_totals_preserve_precision_across_batches(spark, warehouse, deliver):
    anomaly_flags.store_bands(
        warehouse, make_spend_df(spark, {"p": dict.fromkeys(range(-20, 1), 100)})
    )
    export_df = make_export_df(spark, item(1, 100))
    for batch_df in (
        export_df,
        *[export_df.withColumn("cost", F.lit("0.0000004").cast("decimal(38,9)"))] * 2,
    ):
        deliver(batch_df, partial(anomaly_flags.stream_anomaly_flags, warehouse))
    assert values(warehouse.anomaly_flags.read(), "total_net_cost") == [
        money("100.000001")
    ]


def test_incidents_persist_across_batches_and_replay_does_not_suppress_own_alerts(
    spark, warehouse, deliver
):
    costs_df = make_costs_df(
        spark,
        item(1, 10),
        item(5, 10),
        item(6, 500, service="Cloud Run"),
        item(20, 900),
    )
    handler = alerting.AlertHandler(
        warehouse,
        costs_df,
        earlier_log=make_alert_log_df(
            spark, make_alert_log_row(1, service="Cloud Run")
        ),
    )

    def start_query(stream_df):
        return alerts.stream_alert_calls(handler, stream_df)

    deliver(make_alert_calls_df(spark, request(1), "not json"), start_query)
    deliver(
        make_alert_calls_df(spark, request(5), request(6), request(20), first_id=3),
        start_query,
        replay=True,
    )

    # Call 4 matches the previously logged incident, although call 1 has since logged another service for that day.
    assert values(
        alerting.call_outcomes(warehouse.alert_outcomes.read()),
        "call_id",
        "status",
        "anomaly_id",
    ) == [
        (1, "sent", "p~2025-10-01~Compute Engine"),
        (3, "suppressed", "p~2025-10-01~Compute Engine"),
        (4, "suppressed", "earlier"),
        (5, "sent", "p~2025-10-20~Compute Engine"),
    ]
    assert (
        alerting.read_committed_messages(warehouse).count(),
        warehouse.alert_log.read().count(),
    ) == (2, 4)


def test_stream_resends_undelivered_alert_once_without_clock_advancing(
    spark, warehouse, deliver
):
    def start_query(stream_df):
        return alerts.stream_alert_calls(
            alerting.AlertHandler(warehouse, make_costs_df(spark, item(1, 10))),
            stream_df,
        )

    deliver(make_alert_calls_df(spark, request(1)), start_query)
    receipts = make_failure_receipts(alerting.read_committed_messages(warehouse))
    for call_id in (2, 3):
        alerting.record_failed_deliveries(warehouse, receipts)
        deliver(make_alert_calls_df(spark, request(1), first_id=call_id), start_query)
    assert values(warehouse.alert_outcomes.read(), "call_id", "status") == [
        (1, "sent"),
        (2, "sent"),
        (3, "suppressed"),
    ]


@pytest.mark.parametrize("fold_after", [1, 2, alerts.COMPACT_AFTER_BATCHES])
def test_late_arriving_row_merges_two_incidents(spark, warehouse, deliver, fold_after):
    def start_query(stream_df):
        return alerts.stream_incidents(warehouse, stream_df, fold_after=fold_after)

    def collect_incidents():
        return values(
            alerts.read_incidents(warehouse),
            "first_day",
            "last_day",
            "anomaly_days",
            "log_rows",
        )

    deliver(
        make_alert_log_df(
            spark,
            make_alert_log_row(1),
            make_alert_log_row(8),
            make_alert_log_row(8),
            make_alert_log_row(16),
            make_alert_log_row(12, service=None),
        ),
        start_query,
    )
    assert collect_incidents() == [
        (october(1), october(8), 2, 3),
        (october(16), october(16), 1, 1),
    ]

    deliver(make_alert_log_df(spark, make_alert_log_row(9)), start_query, replay=True)
    assert collect_incidents() == [(october(1), october(16), 4, 5)]

    alerts.compact_incidents(warehouse)
    unaffected_files = data_files(warehouse.alert_incidents)
    deliver(
        make_alert_log_df(
            spark, make_alert_log_row(-40), make_alert_log_row(-3, project="q")
        ),
        start_query,
    )
    alerts.compact_incidents(warehouse)
    assert unaffected_files < data_files(warehouse.alert_incidents)

    # This incident's end date moves into another month, and therefore another partition.
    deliver(
        make_alert_log_df(spark, make_alert_log_row(2, project="q")),
        start_query,
        replay=True,
    )
    assert collect_incidents()[:2] == [
        (october(-40), october(-40), 1, 1),
        (october(-3), october(2), 2, 2),
    ]


def test_log_batch_is_written_and_counted_once_despite_interrupted_compaction(
    spark, warehouse, deliver, monkeypatch
):
    def collect_incidents():
        return values(
            alerts.read_incidents(warehouse),
            "project_id",
            "first_day",
            "last_day",
            "log_rows",
        )

    start_query = partial(alerts.stream_incidents, warehouse)
    original_set = AtomicDocument.set
    deliver(
        make_alert_log_df(
            spark,
            make_alert_log_row(-5),
            make_alert_log_row(9),
            make_alert_log_row(9, project=None),
            make_alert_log_row(-60),
        ),
        start_query,
    )
    alerts.compact_incidents(warehouse)
    compacted_files = data_files(warehouse.alert_incidents)
    deliver(
        make_alert_log_df(
            spark,
            make_alert_log_row(2),
            make_alert_log_row(9),
            make_alert_log_row(10, project=None),
        ),
        start_query,
    )
    assert (
        data_files(warehouse.alert_incidents),
        len(data_files(warehouse.incident_arrivals)),
    ) == (compacted_files, 1)
    expected = [(None, 9, 10, 2), ("p", -60, -60, 1), ("p", -5, 9, 4)]
    expected = [
        (project, october(first_day), october(last_day), row_count)
        for project, first_day, last_day, row_count in expected
    ]
    assert collect_incidents() == expected

    def fail_before_clearing_pending_batches(document, value):
        return (
            stop()
            if document == warehouse.waiting_batches
            else original_set(document, value)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AtomicDocument, "set", fail_before_clearing_pending_batches)
        alerts.compact_incidents(warehouse)
    assert collect_incidents() == expected
    alerts.compact_incidents(warehouse)
    assert collect_incidents() == expected and warehouse.waiting_batches.get() == []
    assert len(compacted_files & data_files(warehouse.alert_incidents)) == 1


def test_older_snapshot_does_not_overwrite_newer_state(spark, warehouse, deliver):
    def start_query(stream_df):
        return recommendations.stream_recommendation_state(warehouse, stream_df)

    def make_snapshot_df(day, **states):
        rows = [
            {"name": name, "state": state, "ingest_date": october(day)}
            for name, state in states.items()
        ]
        return create_local_df(spark, schemas.RECOMMENDATIONS_EXPORT, rows)

    deliver(make_snapshot_df(5, kept="CLAIMED", new="ACTIVE"), start_query)
    deliver(make_snapshot_df(1, kept="FAILED", gone="ACTIVE"), start_query, replay=True)

    assert values(
        recommendations.read_recommendation_states(warehouse),
        "name",
        "first_seen",
        "state",
        "is_current",
    ) == [
        ("gone", october(1), "ACTIVE", False),
        ("kept", october(1), "CLAIMED", True),
        ("new", october(5), "ACTIVE", True),
    ]

    unaffected_files = {
        name
        for name in data_files(warehouse.recommendation_state)
        if str(october(1)) in name
    }
    deliver(make_snapshot_df(6, kept="CLAIMED"), start_query)
    assert unaffected_files and unaffected_files < data_files(
        warehouse.recommendation_state
    )
    assert values(warehouse.recommendation_state.read(), "last_seen") == [
        october(1),
        october(5),
        october(6),
    ]


@pytest.mark.parametrize("stream", ["billing", "calls"])
def test_directory_listing_does_not_grow_across_batches(
    spark, warehouse, deliver, monkeypatch, stream
):
    original_glob, dir_counts = tables.glob, []

    def counting_glob(session, pattern):
        paths = original_glob(session, pattern)
        dir_counts[-1] += sum(
            len(list(Path(path.removeprefix("file:")).glob("**/"))) for path in paths
        )
        return paths

    monkeypatch.setattr(tables, "glob", counting_glob)
    monkeypatch.setattr(tables.Table, "exists", lambda table: Path(table.path).exists())
    handler = alerting.AlertHandler(
        warehouse, make_costs_df(spark, item(1), item(11), item(21))
    )
    for day in (1, 11, 21):
        dir_counts.append(0)
        if stream == "billing":
            deliver(
                make_export_df(spark, item(day)),
                partial(billing.stream_billing_export, warehouse, stages=SUMMARY_ONLY),
            )
        else:
            deliver(
                make_alert_calls_df(spark, request(day), first_id=day),
                partial(alerts.stream_alert_calls, handler),
            )
    assert 0 < dir_counts[2] <= dir_counts[1]

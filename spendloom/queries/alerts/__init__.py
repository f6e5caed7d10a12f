"""Queries for alert requests, root cause attribution, and alert delivery and suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.operators import (
    alert_calls,
    alert_log,
    attribution,
    forecasting,
    incidents,
    messages,
)
from spendloom.plans import alerting, training
from spendloom.plans.warehouse import IMPORTED_LOAD_ID, Warehouse
from spendloom.queries.anomalies import unalerted_anomalies
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot
from spendloom.session import materialize, new_scratch_path
from spendloom.sources.tables import LOAD_ID, Table


def _decode_calls(snapshot: Snapshot) -> DataFrame:
    return alert_calls.decode(snapshot.table("alert_calls"))


def _get_attribution_targets(snapshot: Snapshot) -> DataFrame:
    return attribution.get_targets(
        alert_calls.select_valid_calls(_decode_calls(snapshot))
    )


def _get_service_offsets(snapshot: Snapshot) -> DataFrame:
    return attribution.get_comparison_service_costs(
        snapshot.costs_on,
        attribution.materialize_targets(_get_attribution_targets(snapshot)),
    )


def _run_alerting(
    snapshot: Snapshot, warehouse: Warehouse, scores_df: DataFrame
) -> DataFrame:
    handler = alerting.AlertHandler(
        warehouse, snapshot.costs_on, earlier_log=snapshot.table("alert_log")
    )
    outcomes_df = handler.run_daily(
        scores_df,
        snapshot.table("threshold_settings"),
        snapshot.table("project_owners"),
    )
    return alerting.anomaly_outcomes(outcomes_df)


def latest_alert_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest status of each project-day in the append-only alert log."""
    return alert_log.get_latest_status(
        Snapshot(spark, folder, settings).table("alert_log")
    )


def alert_payloads(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a JSON request payload for each unalerted anomaly, and write the payloads as JSON Lines."""
    payloads_df = materialize(
        alert_calls.build_payloads(unalerted_anomalies(spark, folder, settings))
    )
    payloads_df.select("payload").write.text(new_scratch_path(spark, "alert-payloads"))
    return payloads_df


def parse_alert_calls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse valid alert requests into typed rows, and quarantine malformed ones with their payloads."""
    decoded_df = _decode_calls(Snapshot(spark, folder, settings))
    path = new_scratch_path(spark, "decoded-calls")
    table = Table(
        spark, path, decoded_df.schema.toDDL(), ("well_formed",), rebalance=False
    )
    table.overwrite(decoded_df)
    return alert_calls.select_valid_calls(table.read())


def service_cost_offsets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each reported anomaly, return cost per service on the anomaly date and eight earlier dates."""
    return _get_service_offsets(Snapshot(spark, folder, settings)).drop("history")


def most_likely_service(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each reported anomaly, return the service with the largest cost increase in dollars."""
    return attribution.most_likely_service(
        _get_service_offsets(Snapshot(spark, folder, settings))
    )


def top_growing_services(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each reported anomaly, return the top five services by cost growth versus the previous three days."""
    return attribution.top_growing_services(
        _get_service_offsets(Snapshot(spark, folder, settings))
    ).drop("history")


def top_skus(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each reported anomaly, return the most likely service's top five SKUs by cost, with four days of history."""
    snapshot = Snapshot(spark, folder, settings)
    targets = attribution.materialize_targets(_get_attribution_targets(snapshot))
    sku_costs_df = materialize(
        attribution.get_comparison_sku_costs(snapshot.costs_on, targets)
    )
    services_df = attribution.most_likely_service(
        attribution.pivot_service_costs(sku_costs_df, targets.rows)
    )
    return attribution.top_skus(sku_costs_df, services_df)


def handle_alert_calls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Process pending requests, write the outbox and alert log, and return each outcome (sent, suppressed or error)."""
    snapshot = Snapshot(spark, folder, settings)
    handler = alerting.AlertHandler(
        snapshot.new_warehouse(),
        snapshot.costs_on,
        earlier_log=snapshot.table("alert_log"),
    )
    return alerting.call_outcomes(handler.handle_calls(snapshot.table("alert_calls")))


def alert_log_append(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Process pending requests and return the rows appended to the alert log."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    alerting.import_alert_log(warehouse, snapshot.table("alert_log"))
    alerting.AlertHandler(warehouse, snapshot.costs_on).handle_calls(
        snapshot.table("alert_calls")
    )
    return (
        warehouse.alert_log.read()
        .where(F.col(LOAD_ID) != IMPORTED_LOAD_ID)
        .drop(LOAD_ID)
    )


def alert_messages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render each unsuppressed alert in the log as a chat message and write it to the outbox for redelivery."""
    snapshot = Snapshot(spark, folder, settings)
    outbox = snapshot.new_warehouse().alert_outbox
    enriched_log_df = messages.with_project_names(
        snapshot.table("alert_log"), snapshot.costs_on
    )
    outbox.put_load(messages.render_messages(enriched_log_df), "redelivery")
    return outbox.read().drop(LOAD_ID)


def daily_alert_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run daily alerting on baseline scores, from raw line items to the outbox and log, and return the outcomes."""
    snapshot = Snapshot(spark, folder, settings)
    return _run_alerting(snapshot, snapshot.new_warehouse(), snapshot.baseline_scores())


def model_alert_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and store models, then run the `daily_alert_run` pipeline on their scores."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    spend_df = materialize(snapshot.project_spend())
    models_df, _ = training.train_with_timing(warehouse, spend_df)
    return _run_alerting(
        snapshot,
        warehouse,
        forecasting.score_spend(models_df, spend_df, settings.model.anomaly_level),
    )


def retry_failed_deliveries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log failed deliveries, rerun alerting, and return each message's delivery and retry status."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    log_df = snapshot.table("alert_log")
    receipts_df = snapshot.table("delivery_receipts")
    alerting.import_alert_log(warehouse, log_df)
    alerting.record_failed_deliveries(warehouse, receipts_df)

    handler = alerting.AlertHandler(warehouse, snapshot.costs_on)
    join_keys = ["project_id", "usage_start_date"]
    outcomes_df = handler.run_daily(
        snapshot.baseline_scores(),
        snapshot.table("threshold_settings"),
        snapshot.table("project_owners"),
    )
    status = F.col("status")
    retries_df = (
        outcomes_df.where(status.isin(alert_log.SENT, alert_log.SUPPRESSED))
        .groupBy("project_id", F.col("anomaly_date").alias("usage_start_date"))
        .agg(
            F.max_by(status, status == alert_log.SENT).alias("retry_status"),
            F.max("anomaly_id").alias("retry_anomaly_id"),
        )
    )
    deliveries_df = alert_log.with_delivery_status(
        alert_log.get_latest_messages(log_df), receipts_df
    )
    return deliveries_df.select(*join_keys, "anomaly_id", "delivery").join(
        retries_df, join_keys, "left"
    )

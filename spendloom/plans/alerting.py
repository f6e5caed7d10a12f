"""Alerting jobs: triage anomalies, generate advice, and write the outbox and alert log.

Messages are not delivered from the cluster: a message in the outbox counts as sent, and a separate process
delivers it. Each run writes all its rows under one load id, which is then marked as committed. If a run is
interrupted before the commit, the next run reuses its id and ignores and overwrites the uncommitted rows. A
retry therefore neither sends an alert twice nor suppresses it as a duplicate of the failed attempt.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import days_between
from spendloom.functions.money import MONEY
from spendloom.operators import (
    advice,
    alert_calls,
    alert_log,
    anomalies,
    baseline,
    forecasting,
    incidents,
    messages,
    pruning,
)
from spendloom.operators.advice import TextGenerator
from spendloom.operators.triage import triage
from spendloom.plans.alert_progress import AlertProgress
from spendloom.plans.warehouse import (
    IMPORTED_LOAD_ID,
    USAGE_DATE_COLUMN,
    Warehouse,
    stored,
)
from spendloom.session import materialize, materialize_with_metrics, run_concurrently
from spendloom.sources import schemas
from spendloom.sources.tables import LOAD_ID

_UNDELIVERED = "undelivered"
_DECISION_COLUMNS = ("most_likely_service", "anomaly_id", "status")


class BandSource(StrEnum):
    """Source of expected spend bands: weekday means, stored models, or stored models adapted to post-training data."""

    BASELINE = auto()
    MODELS = auto()
    ADAPTIVE = auto()


def add_threshold_overrides(warehouse: Warehouse, overrides_df: DataFrame) -> None:
    """Append threshold overrides with the run timestamp. The table is append-only; the latest override applies."""
    schemas.validate_schema(
        overrides_df, schemas.THRESHOLD_OVERRIDES, "threshold overrides"
    )
    projected_df = overrides_df.select(
        schemas.column_names(schemas.THRESHOLD_OVERRIDES)
    )
    warehouse.threshold_settings.append(
        projected_df.withColumn(
            "setting_creation_timestamp", F.lit(warehouse.settings.as_of)
        )
    )


def import_alert_log(warehouse: Warehouse, log_df: DataFrame) -> None:
    """Import a previous deployment's alert log so that its incidents do not trigger duplicate alerts."""
    warehouse.alert_log.put_load(
        schemas.validate_schema(log_df, schemas.ALERT_LOG, "alert log"),
        IMPORTED_LOAD_ID,
    )


def read_committed_alerts(
    warehouse: Warehouse, **partition_filters: Collection
) -> DataFrame:
    """Read the alert log, excluding uncommitted runs, whose messages were never released for delivery."""
    is_committed = (
        F.col(LOAD_ID).isin(IMPORTED_LOAD_ID, _UNDELIVERED)
        | AlertProgress.of(warehouse).is_finished()
    )
    return warehouse.alert_log.read(**partition_filters).where(is_committed)


def score_stored_spend(
    warehouse: Warehouse, band_source: BandSource = BandSource.BASELINE
) -> DataFrame:
    """Score every stored project-day against the bands from ``band_source``."""
    settings = warehouse.settings
    spend_df = stored(warehouse.project_daily_spend, "refresh")
    if band_source == BandSource.BASELINE:
        return baseline.baseline_scores(spend_df, settings)
    models_df = stored(warehouse.spend_models, "train")
    return forecasting.score_spend(
        models_df,
        spend_df,
        settings.model.anomaly_level,
        adaptive=band_source == BandSource.ADAPTIVE,
    )


@dataclass(frozen=True)
class AlertHandler:
    """Handles anomalies or JSON requests for one warehouse. Its public methods return the persisted outcomes.

    Attributes:
        costs: Cost rows used for anomaly attribution. Defaults to the stored summary.
        generator: Generates the advice text. Defaults to the generator configured in the settings, if any.
        earlier_log: An external alert log used as read-only history.
    """

    warehouse: Warehouse
    costs: pruning.CostSource | None = None
    generator: TextGenerator | None = None
    earlier_log: DataFrame | None = None

    def run_daily(
        self, scores_df: DataFrame, overrides_df: DataFrame, owners_df: DataFrame
    ) -> DataFrame:
        """Alert on anomalies in baseline or model ``scores_df`` that pass their thresholds and are not yet logged."""
        settings = self.warehouse.settings
        progress = AlertProgress.of(self.warehouse)
        log_df = self._log_near(days_between(*settings.alert_days))
        eligible_df = anomalies.eligible_anomalies(
            anomalies.anomaly_metrics(scores_df),
            overrides_df,
            owners_df,
            log_df,
            settings,
        )
        pending = pruning.MaterializedRows.stored(
            anomalies.filter_unalerted(eligible_df), "anomaly_date"
        )
        if not pending.count:
            return self.warehouse.alert_outcomes.read(load_id=[])
        decisions_df = self._decide(
            pending.rows, "owner", incidents.history(log_df, settings.alerts)
        )
        return self._store(progress, progress.next_run_id, decisions_df)

    def handle_calls(self, calls_df: DataFrame) -> DataFrame:
        """Process the requests in ``calls_df`` that have no outcome yet."""
        progress = AlertProgress.of(self.warehouse)
        return self._answer(progress, progress.next_run_id, calls_df)

    def handle_stream_batch(
        self, calls_df: DataFrame, stream: str, load_id: str
    ) -> DataFrame:
        """Process a micro-batch like `handle_calls`, treating earlier loads of ``stream`` as part of the same run."""
        progress = AlertProgress.of(self.warehouse)
        if progress.has_finished(load_id):
            return self.warehouse.alert_outcomes.read(load_id=[load_id])
        return self._answer(progress, load_id, calls_df, stream)

    def _log_near(self, anomaly_dates: Iterable[date]) -> DataFrame:
        """Read the alert log for ``anomaly_dates`` plus the lookback window in which an incident can carry over."""
        gap_days = self.warehouse.settings.alerts.incident_gap_days
        days = {
            date.fromordinal(max(day.toordinal() - offset, 1))
            for day in anomaly_dates
            for offset in range(gap_days + 1)
        }
        log_df = read_committed_alerts(self.warehouse, usage_start_date=days)
        if self.earlier_log is None:
            return log_df
        return log_df.unionByName(
            pruning.filter_by_usage_days(self.earlier_log, days).withColumn(
                LOAD_ID, F.lit(IMPORTED_LOAD_ID)
            )
        )

    def _unanswered(self, calls_df: DataFrame, progress: AlertProgress) -> DataFrame:
        """Drop already processed calls. Skips reading past outcomes if all call ids are above the high-water mark."""
        min_call_id = (
            None
            if progress.highest_call_id is None
            else calls_df.agg(F.min("call_id")).first()[0]
        )
        if min_call_id is None or min_call_id > progress.highest_call_id:
            return calls_df
        processed_df = self.warehouse.alert_outcomes.read().where(
            progress.is_finished() & (F.col("call_id") >= min_call_id)
        )
        return calls_df.join(processed_df, "call_id", "left_anti")

    def _answer(
        self,
        progress: AlertProgress,
        load_id: str,
        calls_df: DataFrame,
        stream: str | None = None,
    ) -> DataFrame:
        decoded = pruning.MaterializedRows.stored(
            alert_calls.decode(self._unanswered(calls_df, progress)), "anomaly_date"
        )
        # Overwrite an interrupted attempt's rows even if this batch is empty, or a later commit would release them.
        early_write_tables = (self.warehouse.alert_outbox, self.warehouse.alert_log)
        if not decoded.count and not any(
            table.partitions(load_id=[load_id]) for table in early_write_tables
        ):
            return self.warehouse.alert_outcomes.read(load_id=[])
        valid_df = alert_calls.select_valid_calls(decoded.rows)
        rules = self.warehouse.settings.alerts
        log_df = self._log_near(decoded.days())
        if stream is None:
            history_df = incidents.history(log_df, rules)
        else:
            is_same_stream = F.col(LOAD_ID).startswith(f"{stream}-")
            history_df = incidents.history(
                log_df.where(~is_same_stream), rules, log_df.where(is_same_stream)
            )
        skipped_df = alert_calls.skipped(decoded.rows).withColumn(
            "status", F.lit(alert_log.SKIPPED)
        )
        decisions_df = self._decide(valid_df, "call_id", history_df)
        return self._store(
            progress,
            load_id,
            decisions_df.unionByName(skipped_df, allowMissingColumns=True),
        )

    def _stored_costs(self, days: list[date]) -> DataFrame:
        return self.warehouse.daily_summary.read(usage_start_date=days)

    def _decide(
        self, alerts_df: DataFrame, order_by: str, history_df: DataFrame
    ) -> DataFrame:
        rules = self.warehouse.settings.alerts
        decisions_df = triage(
            alerts_df,
            order_by,
            self._stored_costs if self.costs is None else self.costs,
            history_df,
            rules,
        )
        generator = self.generator or advice.named_generator(rules.generator)
        # Materialize to avoid recomputation: the generator may be slow and nondeterministic.
        with_advice_df = advice.with_advice(
            decisions_df, generator, rules.fallback_advice
        )
        return materialize(
            with_advice_df.select(
                *alerts_df.columns,
                *_DECISION_COLUMNS,
                "error",
                "advice",
                "advice_source",
            )
        )

    def _store(
        self, progress: AlertProgress, load_id: str, decisions_df: DataFrame
    ) -> DataFrame:
        warehouse = self.warehouse
        logged_at = progress.next_timestamp(warehouse.settings.as_of)
        table = warehouse.alert_outcomes
        outbox_df = messages.render_messages(
            alert_log.log_rows(decisions_df, logged_at, "project_name")
        )
        outcomes_df = decisions_df.withColumns(
            {
                "actual_cost": F.col("total_net_cost").try_cast(MONEY),
                "expected_spend": F.col("forecast_upper_bound"),
            }
        )
        # From here on, the commit markers alone determine which runs are complete.
        progress.store(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.alert_outbox.put_load(outbox_df, load_id),
            lambda: warehouse.alert_log.put_load(
                alert_log.log_rows(decisions_df, logged_at), load_id
            ),
        )
        write_result = table.put_load(
            schemas.align_to_schema(outcomes_df, table.schema),
            load_id,
            F.max("call_id").alias("highest"),
        )
        progress.after(load_id, logged_at, write_result.metrics["highest"]).store(
            warehouse
        )
        return table.read(load_id=[load_id])


def call_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcome of each valid call."""
    valid_df = outcomes_df.where(
        F.col("call_id").isNotNull() & (F.col("status") != alert_log.SKIPPED)
    )
    return valid_df.select("call_id", "project_id", "anomaly_date", *_DECISION_COLUMNS)


def anomaly_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcome of each anomaly, per owner."""
    return outcomes_df.select(
        "project_id",
        "anomaly_date",
        "owner",
        *_DECISION_COLUMNS,
        "actual_cost",
        "expected_spend",
    )


def advice_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the logged advice and its source for each sent or suppressed call."""
    logged_df = outcomes_df.where(
        F.col("status").isin(alert_log.SENT, alert_log.SUPPRESSED)
    )
    return logged_df.select(
        "call_id", "anomaly_id", "status", "advice_source", alert_log.logged_advice()
    )


def read_committed_messages(warehouse: Warehouse) -> DataFrame:
    """Read outbox messages from committed runs only. Delivery processes should read the outbox this way."""
    return warehouse.alert_outbox.read().where(
        AlertProgress.of(warehouse).is_finished()
    )


def record_failed_deliveries(warehouse: Warehouse, receipts_df: DataFrame) -> None:
    """Log the messages that ``receipts_df`` reports as undelivered, so that the next run resends them.

    Receipts match messages on ``anomaly_id`` and ``alert_log_timestamp``. Replaying a receipt is a no-op. The initial
    log lookup uses only these keys; full rows are read and shuffled only for the matching project-days.
    """
    schemas.validate_schema(receipts_df, schemas.DELIVERY_RECEIPTS, "delivery receipts")
    min_timestamp = F.min(F.unix_micros("alert_log_timestamp")).alias("oldest")
    undelivered_df, metrics = materialize_with_metrics(
        alert_log.get_undelivered_keys(receipts_df), min_timestamp
    )
    if metrics["oldest"] is None:
        return
    recent_df = read_committed_alerts(warehouse).where(
        F.col("alert_log_timestamp") >= F.timestamp_micros(F.lit(metrics["oldest"]))
    )
    project_days_df = (
        recent_df.join(undelivered_df, alert_log.MESSAGE_KEY, "left_semi")
        .select(alert_log.PROJECT_DAY)
        .distinct()
    )
    affected_keys = pruning.MaterializedRows.stored(project_days_df, USAGE_DATE_COLUMN)
    log_df = read_committed_alerts(
        warehouse, usage_start_date=affected_keys.days()
    ).drop(LOAD_ID)
    failures_df = alert_log.failure_rows(
        log_df.join(affected_keys.rows, alert_log.PROJECT_DAY, "left_semi"),
        undelivered_df,
    )
    warehouse.alert_log.append(
        failures_df.select(*log_df.columns, F.lit(_UNDELIVERED).alias(LOAD_ID))
    )

"""Streaming jobs that handle alert requests and build incidents from the alert log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import incidents
from spendloom.operators.pruning import collect_distinct_dates
from spendloom.plans.alerting import AlertHandler
from spendloom.plans.warehouse import Warehouse
from spendloom.streaming import runner

COMPACT_AFTER_BATCHES = 50

_CALL_STREAM = "calls"


def stream_alert_calls(
    handler: AlertHandler,
    calls: DataFrame,
    continuous: runner.ContinuousMode | None = None,
) -> StreamingQuery:
    """Process each micro-batch of calls like a batch run, writing its outbox messages and log rows.

    The alert log is the only state. A micro-batch sees the rows logged by earlier batches but never its own, so
    the result does not depend on batch boundaries, and a replayed call cannot suppress itself.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        replace(handler, warehouse=warehouse).handle_stream_batch(
            batch_df, _CALL_STREAM, load_id
        )

    return runner.start(
        calls, handler.warehouse, _CALL_STREAM, process_batch, continuous
    )


def _list_pending_batches(warehouse: Warehouse) -> list[str]:
    """Return the load IDs of the batches awaiting compaction, in slot order."""
    return warehouse.waiting_batches.get() or []


def _read_pending_days(warehouse: Warehouse) -> DataFrame:
    return warehouse.incident_arrivals.read(
        slot=range(len(_list_pending_batches(warehouse)))
    ).drop("slot")


def stream_incidents(
    warehouse: Warehouse,
    log: DataFrame,
    continuous: runner.ContinuousMode | None = None,
    fold_after: int = COMPACT_AFTER_BATCHES,
) -> StreamingQuery:
    """Sessionize the alert log incrementally, so that `read_incidents` reflects all rows processed so far.

    Late rows are never dropped, and may merge two incidents. Each micro-batch writes its days once, to the next free
    slot partition, and reads no table. Every ``fold_after`` batches, `compact_incidents` frees the slots.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        pending_load_ids = list(
            dict.fromkeys([*_list_pending_batches(warehouse), load_id])
        )
        slot = pending_load_ids.index(load_id)
        daily_incidents_df = incidents.log_to_daily_incidents(
            batch_df, load_id
        ).withColumn("slot", F.lit(slot))
        warehouse.incident_arrivals.replace(daily_incidents_df, slot=[slot])
        warehouse.waiting_batches.set(pending_load_ids)
        if len(pending_load_ids) >= fold_after:
            compact_incidents(warehouse)

    return runner.start(log, warehouse, "incidents", process_batch, continuous)


def compact_incidents(warehouse: Warehouse) -> None:
    """Merge the pending batches into ``alert_incidents``. Safe to retry after a failure.

    Rewrites only the month partitions in which a new or affected incident ends.
    """
    table = warehouse.alert_incidents
    table.finish_update()
    pending_df = _read_pending_days(warehouse)
    gap_days = warehouse.settings.alerts.incident_gap_days
    affected_df, _ = incidents.split_affected_incidents(
        table.read().drop("last_month"), pending_df, gap_days
    )
    last_month = F.trunc("last_day", "month")

    def merge_pending(existing_df: DataFrame) -> DataFrame:
        return incidents.merge_incidents(
            existing_df.drop("last_month"), pending_df, gap_days
        ).withColumn("last_month", last_month)

    if months := collect_distinct_dates(
        affected_df.unionByName(pending_df), last_month
    ):
        table.update(merge_pending, last_month=months)
    warehouse.waiting_batches.set([])


def read_incidents(warehouse: Warehouse) -> DataFrame:
    """Return the incidents found by `stream_incidents`. Only those affected by pending batches are merged on read."""
    existing_df = warehouse.alert_incidents.read().drop("last_month")
    gap_days = warehouse.settings.alerts.incident_gap_days
    pending_df = _read_pending_days(warehouse)
    affected_df, unaffected_df = incidents.split_affected_incidents(
        existing_df, pending_df, gap_days
    )
    return incidents.published(
        unaffected_df.unionByName(
            incidents.merge_incidents(affected_df, pending_df, gap_days)
        )
    )

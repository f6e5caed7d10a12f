"""Incremental ingestion of the billing export with Structured Streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.plans import detail, run_log
from spendloom.plans.rebuild import ALL_STAGES, Stage, run_stages
from spendloom.plans.warehouse import Warehouse
from spendloom.streaming import inbox, runner


def stream_billing_export(
    warehouse: Warehouse,
    export: inbox.StreamSource,
    stages: Sequence[Stage] = ALL_STAGES,
    through: date | None = None,
    continuous: runner.ContinuousMode | None = None,
) -> StreamingQuery:
    """Append each micro-batch to the detail table and run ``stages`` for the affected usage dates.

    The checkpoint tracks files rather than dates, so unlike the daily run, the stream does not wait for an
    ingest date to close. Rows ingested after ``through`` are permanently dropped. Load a warehouse with either
    this stream or the daily run, not both.

    Late-arriving charges mean that nearly every batch affects historical dates. An ``availableNow`` run that
    processes a `FileSource` in several batches therefore records their dates as pending and rebuilds them all
    in its final batch. Pending dates persist across restarts.
    """

    def load_batch(
        warehouse: Warehouse,
        batch_df: DataFrame,
        load_id: str,
        is_interim: bool = False,
    ) -> None:
        if run_log.get_load_state(warehouse).last_stream_batch == load_id:
            return
        with run_log.logged_run(warehouse, run_log.STREAM_BATCH, load_id) as run:
            run.note(detail.append(warehouse, batch_df, load_id))
            pending_dates = warehouse.waiting_days.get() or []
            rebuild_dates = sorted(
                {*run.usage_days, *map(date.fromisoformat, pending_dates)}
            )
            if is_interim:
                warehouse.waiting_days.set(rebuild_dates)
                return
            run.usage_days = rebuild_dates
            run_stages(warehouse, stages, rebuild_dates)
            if pending_dates:
                warehouse.waiting_days.set(None)

    return inbox.start(
        export,
        warehouse,
        "billing",
        load_batch,
        through,
        continuous,
        partial(load_batch, is_interim=True),
    )

"""Log load runs and track the resulting load state.

The state is stored separately, so a run never has to list or scan the log, however large it grows.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.errors import SpendloomError
from spendloom.operators.runs import FAILED, RUNNING, SUCCEEDED
from spendloom.plans.detail import Load
from spendloom.plans.load_index import MAIN_EXPORT, origin
from spendloom.plans.warehouse import Warehouse
from spendloom.sources import schemas

INCREMENT = "spendloom increment"
STREAM_BATCH = "spendloom stream batch"
FULL_REFRESH = "spendloom full refresh"
WITHDRAWAL = "spendloom withdrawal"

# Runs that modify previously loaded data, and so override earlier bookmarks.
_RESET_PROCESS_NAMES = (FULL_REFRESH, WITHDRAWAL)


@dataclass(frozen=True)
class LoadState:
    """The load state after the runs logged so far.

    Attributes:
        bookmark: The latest fully loaded ingest day of the main export.
        unfinished_reset: The process name of the most recent full refresh or withdrawal, if it did not succeed.
        last_stream_batch: The load id of the latest successful stream batch.
        further_bookmarks: The bookmark of each additional export, by name.
    """

    bookmark: date
    next_process_id: int
    unfinished_reset: str | None
    last_stream_batch: str | None
    further_bookmarks: dict[str, date] = field(default_factory=dict)

    @property
    def bookmarks(self) -> dict[str, date]:
        return {MAIN_EXPORT: self.bookmark, **self.further_bookmarks}

    def with_bookmarks(self, bookmarks: dict[str, date]) -> LoadState:
        other_bookmarks = dict(bookmarks)
        return replace(
            self,
            bookmark=other_bookmarks.pop(MAIN_EXPORT),
            further_bookmarks=other_bookmarks,
        )

    def first_new_day(self, export: str, start_date: date) -> date:
        """Return the next ingest day to load for ``export``."""
        return (
            self.bookmarks[export] + timedelta(days=1)
            if export in self.bookmarks
            else start_date
        )

    def has_finished(self, load_id: str) -> bool:
        """Return whether a detail table load is committed, so that no retry will overwrite it."""
        source, start = origin(load_id)
        high_water_marks = self.bookmarks | dict(
            [origin(self.last_stream_batch)] if self.last_stream_batch else []
        )
        return source in high_water_marks and start <= high_water_marks[source]

    def require_finished(self, *process_names: str) -> None:
        """Raise if a run of one of these processes is unfinished and may have left tables partially rewritten."""
        if self.unfinished_reset in process_names:
            raise SpendloomError(
                f"the last {self.unfinished_reset} did not finish; run it again first"
            )

    def beginning(self, run: RunProgress) -> LoadState:
        """Return the state that applies while ``run`` is in progress, and remains if it fails."""
        unfinished_reset = (
            run.name if run.name in _RESET_PROCESS_NAMES else self.unfinished_reset
        )
        return replace(
            self, next_process_id=run.process_id + 1, unfinished_reset=unfinished_reset
        )

    def after(self, run: RunProgress) -> LoadState:
        """Return the state after ``run`` has succeeded."""
        if run.name == FULL_REFRESH:
            return replace(self, unfinished_reset=None).with_bookmarks(
                {MAIN_EXPORT: run.bookmark}
            )
        if run.name == WITHDRAWAL:
            rewound_bookmarks = {
                export: min(bookmark, run.bookmark)
                for export, bookmark in self.bookmarks.items()
            }
            return replace(self, unfinished_reset=None).with_bookmarks(
                rewound_bookmarks
            )
        if run.name == STREAM_BATCH:
            return replace(
                self,
                bookmark=max(self.bookmark, run.bookmark),
                last_stream_batch=run.source,
            )
        return self.with_bookmarks(self.bookmarks | {run.source: run.bookmark})


@dataclass
class RunProgress:
    """The progress of a run. ``usage_days`` is None if the run rebuilds all days or has not loaded anything yet."""

    process_id: int
    name: str
    source: str
    bookmark: date
    records_added: int | None = None
    usage_days: list[date] | None = None
    newest_usage_day: date | None = None

    def note(self, load: Load) -> None:
        """Record the statistics of the run's detail table load. An empty load leaves the bookmark unchanged."""
        self.records_added = load.rows
        self.bookmark = load.newest_ingest_day or self.bookmark
        self.usage_days = load.usage_days
        self.newest_usage_day = load.newest_usage_day


def _get_logged_bookmarks(succeeded_df: DataFrame) -> dict[str, date]:
    """Derive each export's bookmark from the successful runs.

    A full refresh invalidates earlier loads, and a withdrawal caps their bookmarks at its own.
    """
    name = F.col("process_name")
    process_id = F.col("process_id")
    last_refresh_id = (
        succeeded_df.where(name == FULL_REFRESH).agg(F.max(process_id)).scalar()
    )
    withdrawals_df = succeeded_df.where(name == WITHDRAWAL).agg(
        F.collect_list(F.struct(process_id, "max_source_date"))
    )
    later_withdrawals = F.filter(
        "withdrawals", lambda withdrawal: withdrawal["process_id"] > process_id
    )
    loads_df = succeeded_df.where(
        ~name.eqNullSafe(WITHDRAWAL) & F.col("max_source_date").isNotNull()
    )
    return dict(
        loads_df.withColumns(
            {"refreshed_at": last_refresh_id, "withdrawals": withdrawals_df.scalar()}
        )
        .where(process_id >= F.coalesce("refreshed_at", process_id))
        .groupBy(
            F.when(name == INCREMENT, F.col("source_table")).otherwise(MAIN_EXPORT)
        )
        .agg(
            F.max(
                F.least(
                    "max_source_date", F.array_min(later_withdrawals["max_source_date"])
                )
            )
        )
        .collect()
    )


def _clamp_bookmarks(start_date: date, bookmarks: dict[str, date]) -> dict[str, date]:
    min_bookmark = start_date - timedelta(days=1)
    return {
        export: max(day, min_bookmark)
        for export, day in ({MAIN_EXPORT: min_bookmark} | bookmarks).items()
    }


def position(log_df: DataFrame, start_date: date) -> LoadState:
    """Derive the load state from a run log. Only successful runs count towards a bookmark."""
    is_successful = F.col("status").eqNullSafe(SUCCEEDED)
    is_reset = F.col("process_name").isin(*_RESET_PROCESS_NAMES)
    is_stream_batch = is_successful & (F.col("process_name") == STREAM_BATCH)
    last_id, *state_fields = log_df.agg(
        F.max("process_id"),
        F.max_by(
            F.when(~is_successful, F.col("process_name")),
            F.when(is_reset, F.col("process_id")),
        ),
        F.max_by("source_table", F.when(is_stream_batch, F.col("process_id"))),
    ).first()
    bookmarks = _clamp_bookmarks(
        start_date, _get_logged_bookmarks(log_df.where(is_successful))
    )
    return LoadState(
        bookmarks.pop(MAIN_EXPORT),
        (last_id or 0) + 1,
        *state_fields,
        further_bookmarks=bookmarks,
    )


def get_load_state(warehouse: Warehouse) -> LoadState:
    """Return the warehouse's load state. Before its first run, `position` derives it from any imported log."""
    start_date = warehouse.settings.start_date
    stored = warehouse.load_position.get()
    if stored:
        raw_state = LoadState(**stored)
        bookmarks = {
            export: date.fromisoformat(day)
            for export, day in raw_state.bookmarks.items()
        }
        return raw_state.with_bookmarks(_clamp_bookmarks(start_date, bookmarks))
    if warehouse.batch_log.partitions():
        return position(warehouse.batch_log.read(), start_date)
    return LoadState(start_date - timedelta(days=1), 1, None, None)


def _write_log_entry(
    warehouse: Warehouse,
    run: RunProgress,
    status: str,
    message: str,
    end_time: datetime | None = None,
) -> None:
    entry_df = schemas.create_single_row_df(
        warehouse.spark,
        schemas.BATCH_LOG,
        process_id=run.process_id,
        process_name=run.name,
        status=status,
        process_start_time=warehouse.settings.as_of,
        process_end_time=end_time,
        process_msg=message,
        source_table=run.source,
        dest_table="usage_detail",
        records_added=run.records_added,
        max_source_date=run.bookmark,
        usage_dates_processed=run.usage_days,
        max_dest_date=run.newest_usage_day,
    )
    warehouse.batch_log.put_load(entry_df, f"run-{run.process_id}")


@contextmanager
def logged_run(
    warehouse: Warehouse, name: str, source: str = MAIN_EXPORT
) -> Iterator[RunProgress]:
    """Log a run as running on entry, and as succeeded or failed on exit.

    The load state is committed last, so the bookmark moves only after all other writes have completed.
    """
    initial_state = get_load_state(warehouse)
    start_time = time.monotonic()
    first_day = initial_state.first_new_day(
        source if name == INCREMENT else MAIN_EXPORT, warehouse.settings.start_date
    )
    run = RunProgress(
        initial_state.next_process_id, name, source, first_day - timedelta(days=1)
    )

    def log_outcome(status: str, message: str) -> None:
        end_time = warehouse.settings.as_of + timedelta(
            seconds=time.monotonic() - start_time
        )
        _write_log_entry(warehouse, run, status, message, end_time)

    warehouse.load_position.set(asdict(initial_state.beginning(run)))
    _write_log_entry(warehouse, run, RUNNING, "Started.")
    try:
        yield run
    except Exception as error:
        log_outcome(FAILED, f"{type(error).__name__}: {error}")
        raise
    log_outcome(SUCCEEDED, "Finished.")
    warehouse.load_position.set(asdict(get_load_state(warehouse).after(run)))

"""Load the billing export and keep the reporting tables in sync with it.

Charges arrive by ingest day, sometimes a year late, but are reported by usage day. Each load is
therefore appended to a detail table partitioned by usage day, and only the affected days are recomputed
downstream. Every write is idempotent and the bookmark is committed last, so a run that fails at any
point can be recovered by rerunning it.

A warehouse may load several exports, each with its own name and bookmark, so an export that lags or is
added later neither blocks another nor causes data to be skipped.

``stages`` selects the tables that a warehouse maintains besides the detail table. Always load a warehouse
with the same stages: an omitted stage misses the days of that load.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.errors import SettingsError, SpendloomError
from spendloom.operators.line_items import filter_by_ingest_date
from spendloom.plans import detail, rebuild, run_log
from spendloom.plans.load_index import MAIN_EXPORT, make_load_id
from spendloom.plans.rebuild import ALL_STAGES, Days, Stage, run_stages
from spendloom.plans.run_log import RunProgress, get_load_state, logged_run
from spendloom.plans.warehouse import IMPORTED_LOAD_ID, USAGE_DATE_COLUMN, Warehouse
from spendloom.session import run_concurrently
from spendloom.sources import schemas
from spendloom.sources.exports import Export, read_items_since

_ONE_DAY = timedelta(days=1)


def _get_pending_items(
    warehouse: Warehouse, exports: Mapping[str, Export]
) -> dict[str, DataFrame]:
    """Return each export's line items ingested after its bookmark."""
    if not all(re.fullmatch(r"[A-Za-z0-9_]+", name) for name in exports):
        raise SettingsError(
            "the name of an export may have only letters, digits and underscores"
        )
    state = get_load_state(warehouse)
    state.require_finished(run_log.FULL_REFRESH, run_log.WITHDRAWAL)
    get_first_day = partial(
        state.first_new_day, start_date=warehouse.settings.start_date
    )
    return {
        name: read_items_since(warehouse.spark, export, get_first_day(name))
        for name, export in exports.items()
    }


def load_exports(
    warehouse: Warehouse,
    exports: Mapping[str, Export],
    stages: Sequence[Stage] = ALL_STAGES,
    through: date = date.max,
) -> list[RunProgress]:
    """Load each export's closed ingest days after its bookmark, up to and including ``through``.

    A new export is loaded from the start date. Each load is logged as a separate run. ``stages`` run once,
    on all affected days, before any bookmark advances.
    """
    last_day = min(through, warehouse.settings.last_closed_day)
    runs = []
    with ExitStack() as stack:
        for name, items_df in _get_pending_items(warehouse, exports).items():
            run = stack.enter_context(logged_run(warehouse, run_log.INCREMENT, name))
            first_day = run.bookmark + _ONE_DAY
            run.note(
                detail.append(
                    warehouse,
                    filter_by_ingest_date(items_df, first_day, last_day),
                    make_load_id(first_day, name),
                )
            )
            runs.append(run)
        run_stages(
            warehouse, stages, sorted({day for run in runs for day in run.usage_days})
        )
    return runs


def load_increment(
    warehouse: Warehouse,
    export: Export,
    stages: Sequence[Stage] = ALL_STAGES,
    through: date = date.max,
) -> RunProgress:
    """Run `load_exports` for the main export only."""
    return load_exports(warehouse, {MAIN_EXPORT: export}, stages, through)[0]


def refresh_exports(
    warehouse: Warehouse,
    exports: Mapping[str, Export],
    snapshots: DataFrame | None = None,
) -> list[RunProgress]:
    """Run the daily incremental load, updating every cost table and, given ``snapshots``, the recommendations."""
    warehouse.batch_log.create()
    warehouse.threshold_settings.create()
    pending_items = _get_pending_items(warehouse, exports)
    needs_taxonomy_backfill = (
        warehouse.usage_detail.exists() and not warehouse.product_taxonomy.exists()
    )

    def refresh_dimensions() -> None:
        backfill_dfs = (
            [warehouse.usage_detail.read()] if needs_taxonomy_backfill else []
        )
        rebuild.extend_taxonomy(warehouse, *backfill_dfs, *pending_items.values())
        if snapshots is not None:
            rebuild.rebuild_recommendations(warehouse, snapshots)

    def refresh_tables(warehouse: Warehouse, days: Days) -> None:
        run_concurrently(
            warehouse.spark,
            partial(run_stages, warehouse, ALL_STAGES, days),
            refresh_dimensions,
        )

    runs = load_exports(warehouse, pending_items, [refresh_tables])
    warehouse.publish_reporting_view()
    return runs


def daily_refresh(
    warehouse: Warehouse, export: Export, snapshots: DataFrame | None = None
) -> RunProgress:
    """Run `refresh_exports` for the main export only."""
    return refresh_exports(warehouse, {MAIN_EXPORT: export}, snapshots)[0]


def full_refresh(
    warehouse: Warehouse, export: Export, snapshots: DataFrame | None = None
) -> RunProgress:
    """Rebuild every reporting table from the main export, ignoring existing bookmarks and table contents.

    Additional exports are reloaded from the start date by the next run that includes them.
    """
    settings = warehouse.settings
    export = read_items_since(warehouse.spark, export, settings.start_date)
    dimension_jobs = [partial(rebuild.rebuild_taxonomy, warehouse, export)]
    if snapshots is not None:
        schemas.validate_schema(
            snapshots, schemas.RECOMMENDATIONS_EXPORT, "recommendations export"
        )
        dimension_jobs.append(
            partial(rebuild.rebuild_recommendations, warehouse, snapshots)
        )

    def rebuild_costs(run: RunProgress) -> None:
        run.bookmark = settings.start_date - _ONE_DAY
        run.note(detail.reload(warehouse, export, settings.last_closed_day))
        run_stages(warehouse, ALL_STAGES, None)

    with logged_run(warehouse, run_log.FULL_REFRESH) as run:
        run_concurrently(warehouse.spark, partial(rebuild_costs, run), *dimension_jobs)
    warehouse.publish_reporting_view()
    return run


def backfill(
    warehouse: Warehouse,
    export: Export,
    stages: Sequence[Stage] = ALL_STAGES,
    name: str = MAIN_EXPORT,
) -> Iterator[RunProgress]:
    """Load all closed days after the bookmark as one logged run per ingest month, yielding each as it completes."""
    pending_items = _get_pending_items(warehouse, {name: export})
    closed_days_df = filter_by_ingest_date(
        pending_items[name],
        warehouse.settings.start_date,
        warehouse.settings.last_closed_day,
    )
    for month_end in closed_days_df.agg(
        F.sort_array(F.collect_set(F.last_day("ingest_date")))
    ).first()[0]:
        yield from load_exports(warehouse, pending_items, stages, through=month_end)


def withdraw(
    warehouse: Warehouse, since: date, stages: Sequence[Stage] = ALL_STAGES
) -> DataFrame:
    """Roll back all line items ingested on or after ``since``, and rewind the bookmarks so they can be reloaded.

    Only the loads and days that contain such items are read. Products with no remaining line items are removed
    from the taxonomy. Returns ``rows_withdrawn`` for each affected summary day.
    """
    initial_state = get_load_state(warehouse)
    initial_state.require_finished(run_log.FULL_REFRESH)
    with logged_run(warehouse, run_log.WITHDRAWAL) as run:
        withdrawn_counts_df = detail.remove(warehouse, since).where(
            F.col(USAGE_DATE_COLUMN) >= warehouse.settings.start_date
        )
        run.records_added, run.bookmark = 0, min(
            max(initial_state.bookmarks.values()), since - _ONE_DAY
        )
        # After an interrupted attempt, the detail table no longer shows which days changed, so all are rebuilt.
        if not initial_state.unfinished_reset:
            run.usage_days = withdrawn_counts_df.agg(
                F.sort_array(F.collect_set(USAGE_DATE_COLUMN))
            ).first()[0]
        run_stages(warehouse, stages, run.usage_days)
        rebuild.remove_products_since(warehouse, since)
    return withdrawn_counts_df


def migrate_deployment(
    warehouse: Warehouse,
    export: DataFrame,
    log_df: DataFrame,
    stages: Sequence[Stage] = ALL_STAGES,
) -> None:
    """Migrate an earlier deployment: build the tables up to the bookmark in ``log_df``, and import that run log."""
    settings = warehouse.settings
    if warehouse.batch_log.partitions():
        raise SpendloomError(f"{warehouse.root} already has runs of its own")
    bookmark = run_log.position(log_df, settings.start_date).bookmark
    detail.reload(warehouse, export, min(bookmark, settings.last_closed_day))
    run_stages(warehouse, stages, None)
    warehouse.batch_log.put_load(log_df, IMPORTED_LOAD_ID)

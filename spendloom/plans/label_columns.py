"""Add columns for new label and tag keys and backfill them across the stored history.

The summary keeps each row's label lists, so the new columns are a projection of it. The job does not read the
export or the detail table, and does not modify the summary or any bookmark.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from spendloom.config import ColumnKeys, validate_column_keys
from spendloom.errors import SettingsError
from spendloom.plans import rebuild, run_log
from spendloom.plans.warehouse import Warehouse, stored
from spendloom.session import run_concurrently


def _find_new_columns(
    warehouse: Warehouse, requested_columns: Mapping[str, ColumnKeys]
) -> dict[str, ColumnKeys]:
    """Return the requested columns missing from the warehouse, rejecting names already used by a different column."""
    pivots = warehouse.pivots
    reserved_names = [
        *stored(warehouse.daily_summary, "refresh").columns,
        "total_net_cost",
    ]
    used_names = {
        name.lower()
        for name in (
            *reserved_names,
            *(name for pivot in pivots.values() for name in pivot.keys),
        )
    }
    new_columns = {table: {} for table in requested_columns}
    for table, columns in requested_columns.items():
        if table not in pivots:
            raise SettingsError(
                f"{table} is not a label table; these are: {', '.join(pivots)}"
            )
        validate_column_keys(columns)
        for name, keys in columns.items():
            if list(pivots[table].keys.get(name, ())) == list(keys):
                continue
            if name.lower() in used_names:
                raise SettingsError(
                    f"the column {name} is already in use for something else"
                )
            used_names.add(name.lower())
            new_columns[table][name] = list(keys)
    return new_columns


def add_label_columns(
    warehouse: Warehouse, requested_columns: Mapping[str, ColumnKeys]
) -> list[str]:
    """Add columns, specified per label table with their source keys, to those tables and to the wide table.

    The definitions are persisted, so later runs populate the columns regardless of their settings. Only tables missing
    a column are rewritten, so the job is safe to rerun after an interruption. Returns the names of the rewritten tables.
    """
    run_log.get_load_state(warehouse).require_finished(
        run_log.FULL_REFRESH, run_log.WITHDRAWAL
    )
    added_columns = warehouse.added_label_columns.get() or {}
    for table, columns in _find_new_columns(warehouse, requested_columns).items():
        added_columns[table] = added_columns.get(table, {}) | columns
    warehouse.added_label_columns.set(added_columns)

    summary_df = warehouse.daily_summary.read()
    outputs = {
        name: (table, build(summary_df))
        for name, (table, build) in rebuild.get_label_builders(warehouse).items()
    }
    pending_writes = {
        name: partial(table.overwrite, df)
        for name, (table, df) in outputs.items()
        if not table.is_like(df)
    }
    run_concurrently(warehouse.spark, *pending_writes.values())
    return list(pending_writes)

"""Small-file compaction, which keeps jobs and readers from slowing down as loads accumulate.

Each load adds a partition to every usage day it touches, and one to the run log. Compaction rewrites a fragmented day
as one partition, with a file count based on its size. Row data and bookmarks are unchanged. An interrupted compaction
is completed by the next compaction, load or withdrawal.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import functions as F

from spendloom.errors import SettingsError
from spendloom.plans import run_log
from spendloom.plans.load_index import LoadIndex
from spendloom.plans.warehouse import Warehouse
from spendloom.sources.tables import LOAD_ID, COMPACTED_LOAD_ID

# Line items take about 100 bytes each in Parquet.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CompactionResult:
    """Counts of usage days rewritten and of partitions merged in the detail table and run log."""

    days: int
    detail_folders: int
    log_folders: int


def _find_fragmented_days(
    warehouse: Warehouse, load_state: run_log.LoadState, min_loads: int
) -> dict[str | None, list[str]]:
    """Return load ids per day with at least ``min_loads`` loads, skipping days where a retry may still replace one."""
    loads_by_day = defaultdict(list)
    for day, load_id in warehouse.usage_detail.partitions():
        loads_by_day[day].append(load_id)
    return {
        day: load_ids
        for day, load_ids in loads_by_day.items()
        if len(load_ids) >= min_loads
        and all(
            load_id == COMPACTED_LOAD_ID or load_state.has_finished(load_id)
            for load_id in load_ids
        )
    }


def compact(
    warehouse: Warehouse, min_loads: int = 2, rows_per_file: int = ROWS_PER_FILE
) -> CompactionResult:
    """Compact each usage day with at least ``min_loads`` load partitions, and the run log by the same threshold.

    A higher ``min_loads`` avoids rewriting a large day for every late-arriving correction.
    """
    if min_loads < 2 or rows_per_file < 1:
        raise SettingsError(
            "compaction merges at least two loads, into files of at least one row"
        )
    detail_table = warehouse.usage_detail
    log_table = warehouse.batch_log
    detail_table.finish_update()
    log_table.finish_update()
    load_state = run_log.get_load_state(warehouse)
    load_state.require_finished(run_log.FULL_REFRESH, run_log.WITHDRAWAL)

    fragmented_days = _find_fragmented_days(warehouse, load_state, min_loads)
    partitions = [
        (day, load_id)
        for day, load_ids in fragmented_days.items()
        for load_id in load_ids
    ]
    if fragmented_days:
        index = LoadIndex.of(warehouse).absorbing(partitions)
        index.store(warehouse)
        detail_table.merge_loads(fragmented_days.keys(), rows_per_file)
        index.with_days_merged(fragmented_days.keys()).store(warehouse)

    num_log_partitions = len(log_table.partitions())
    if num_log_partitions >= min_loads:
        log_table.update(
            lambda df: df.withColumn(LOAD_ID, F.lit(COMPACTED_LOAD_ID)).repartition(1)
        )
    return CompactionResult(
        len(fragmented_days),
        len(partitions),
        num_log_partitions if num_log_partitions >= min_loads else 0,
    )

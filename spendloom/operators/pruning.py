"""Reading only the costs of the project-days that a job is about."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.session import materialize_with_metrics

DAY = "usage_start_date"

# Cost rows, or a function that reads those of some usage days and can therefore skip the files of all others.
CostSource = DataFrame | Callable[[list[date]], DataFrame]

# Project-days are broadcast as 8-byte hashes, up to this many.
MAX_BROADCAST_KEYS = 2_000_000

_EPOCH = date(1970, 1, 1).toordinal()


def _collect_epoch_days(day: Column | str) -> Column:
    # As numbers, because a caller may send a date too far off for PySpark to convert.
    return F.collect_set(F.unix_date(day)).alias("days")


def _epoch_days_to_dates(numbers: Iterable[int]) -> list[date]:
    ordinals = sorted({_EPOCH + number for number in numbers})
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]


@dataclass(frozen=True)
class MaterializedRows:
    """Rows on shared storage, whose number and days were noted as they were written. The calendar bounds the days."""

    rows: DataFrame
    day: str
    count: int
    day_numbers: list[int]

    @classmethod
    def stored(cls, rows: DataFrame, day: str) -> MaterializedRows:
        written, seen = materialize_with_metrics(
            rows, F.count("*").alias("rows"), _collect_epoch_days(day)
        )
        return cls(written, day, seen["rows"], seen["days"])

    def days(self, days_ago: Collection[int] = (0,)) -> list[date]:
        """In order, the dates that lie any of ``days_ago`` before a row's."""
        return _epoch_days_to_dates(
            number - back for number in self.day_numbers for back in days_ago
        )


def collect_distinct_dates(rows: DataFrame, day: Column | str) -> list[date]:
    """The different dates in a column, in order. The calendar bounds the list."""
    return _epoch_days_to_dates(rows.agg(_collect_epoch_days(day)).first()[0])


def filter_by_usage_days(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """The rows of some usage days."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return rows.where(f"{DAY} IN ({literals})" if days else "false")


def prune_to_project_days(
    costs: CostSource,
    wanted: MaterializedRows,
    project: Column,
    days_ago: Collection[int] = (0,),
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Cost rows that include the ``wanted`` projects on ``days_ago``; ``project`` names a cost row's project.

    Only those days are read, and no job is needed to find them. If the project-days are few enough to broadcast,
    other projects are dropped in the scan as well. More are left to the caller's join above its aggregation, so raw
    rows are never shuffled.
    """
    days = wanted.days(days_ago)
    rows = costs(days) if callable(costs) else filter_by_usage_days(costs, days)
    if wanted.count * len(days_ago) > max_broadcast_keys:
        return rows
    hashes = ", ".join(
        f"xxhash64(project_id, date_sub({wanted.day}, {back}))" for back in days_ago
    )
    keys = F.broadcast(
        wanted.rows.selectExpr(f"explode(array({hashes})) AS wanted_key")
    )
    return rows.join(keys, F.xxhash64(project, DAY) == F.col("wanted_key"), "left_semi")

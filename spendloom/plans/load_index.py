"""Index of what each load wrote to the detail table, available without listing or scanning that table."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from spendloom.plans.warehouse import Warehouse
from spendloom.sources.tables import COMPACTED_LOAD_ID

MAIN_EXPORT = "billing_export"

# Index key for rows with a null usage day.
_UNDATED = ""
_LOAD_ID_PREFIX = "from-"


def make_load_id(first_ingest_day: date, export: str = MAIN_EXPORT) -> str:
    """Build a deterministic load id, so a retry from the same bookmark overwrites the failed attempt."""
    return f"{'' if export == MAIN_EXPORT else f'{export}-'}{_LOAD_ID_PREFIX}{first_ingest_day}"


def origin(load_id: str) -> tuple[str, date | int]:
    """Parse a load id into (export, first ingest day), or (stream id prefix, batch number) for a stream batch."""
    prefix, is_dated, day = load_id.rpartition(_LOAD_ID_PREFIX)
    if is_dated:
        return prefix.removesuffix("-") or MAIN_EXPORT, date.fromisoformat(day)
    stream, _, batch_number = load_id.rpartition("-")
    return f"{stream}-", int(batch_number)


def _latest_ingest_days(day_pairs: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Return the latest ingest day for each usage day."""
    return dict(sorted(day_pairs))


@dataclass(frozen=True)
class LoadIndex:
    """Index with one entry per detail table partition, so compaction keeps it to about one entry per day.

    Attributes:
        newest: An upper bound on the ingest day, for each load and each usage day that it wrote to.
            None for a load that has started but not finished, and may therefore have rows in any usage day.
        absorbed: The latest compacted load of each export or stream.
    """

    newest: dict[str, dict[str, str] | None]
    absorbed: dict[str, str]

    @classmethod
    def of(cls, warehouse: Warehouse) -> LoadIndex:
        """Read the stored index. If there is none, mark the contents of every existing load as unknown."""
        if stored := warehouse.load_index.get():
            return cls(**stored)
        return cls(
            {load_id: None for _, load_id in warehouse.usage_detail.partitions()}, {}
        )

    def store(self, warehouse: Warehouse) -> None:
        warehouse.load_index.set(asdict(self))

    def beginning(self, load_id: str) -> LoadIndex:
        return replace(self, newest=self.newest | {load_id: None})

    def with_load(
        self, load_id: str, day_pairs: Iterable[tuple[date | None, date]]
    ) -> LoadIndex:
        """Return the index with the entry for ``load_id`` rebuilt from these (usage day, ingest day) pairs."""
        latest_by_day = _latest_ingest_days(
            (str(day or _UNDATED), str(ingest_day)) for day, ingest_day in day_pairs
        )
        loads = self.newest | {load_id: latest_by_day}
        return replace(
            self, newest={name: days for name, days in loads.items() if days != {}}
        )

    def ingested_since(self, since: date) -> dict[str, set[str | None] | None]:
        """Return, by load, the usage days that may have rows ingested on or after ``since``. None means all days."""
        candidates = {
            load_id: days
            and {
                day or None
                for day, max_ingest_day in days.items()
                if max_ingest_day >= str(since)
            }
            for load_id, days in self.newest.items()
        }
        return {
            load_id: days
            for load_id, days in candidates.items()
            if days is None or days
        }

    def without(self, since: date) -> LoadIndex:
        """Return the index after rolling back rows ingested on or after ``since``. Their load ids become reusable."""
        last_day = since - timedelta(days=1)

        def rewind_load_id(load_id: str) -> str:
            export, start = origin(load_id)
            return (
                make_load_id(min(start, last_day), export)
                if isinstance(start, date)
                else load_id
            )

        clamped_loads = {
            load_id: days
            and {
                day: min(max_ingest_day, str(last_day))
                for day, max_ingest_day in days.items()
            }
            for load_id, days in self.newest.items()
        }
        return LoadIndex(
            clamped_loads,
            {
                source: rewind_load_id(load_id)
                for source, load_id in self.absorbed.items()
            },
        )

    def has_absorbed(self, load_id: str) -> bool:
        """Return whether the load finished before a compaction, so that rewriting it would duplicate its rows."""
        source, start = origin(load_id)
        return source in self.absorbed and start <= origin(self.absorbed[source])[1]

    def absorbing(self, partitions: Collection[tuple[str | None, str]]) -> LoadIndex:
        """Return the index to use while these (usage day, load id) partitions are being compacted.

        Their rows may be in either the original or the compacted partition.
        """
        load_ids = {load_id for _, load_id in partitions} - {COMPACTED_LOAD_ID}
        sorted_ids = sorted({*self.absorbed.values(), *load_ids}, key=origin)
        last_compacted = {origin(load_id)[0]: load_id for load_id in sorted_ids}
        entries = {
            load_id: self.newest.get(load_id, {})
            for load_id in (*load_ids, COMPACTED_LOAD_ID)
        }
        if None in entries.values():
            return LoadIndex(self.newest | {COMPACTED_LOAD_ID: None}, last_compacted)
        day_pairs = [
            (day or _UNDATED, entries[load_id].get(day or _UNDATED, ""))
            for day, load_id in partitions
        ]
        return LoadIndex(
            self.newest
            | {
                COMPACTED_LOAD_ID: _latest_ingest_days(
                    [*entries[COMPACTED_LOAD_ID].items(), *day_pairs]
                )
            },
            last_compacted,
        )

    def with_days_merged(self, compacted_days: Collection[str | None]) -> LoadIndex:
        """Return the index after compaction has removed the per-load partitions of these days."""
        compacted_keys = {day or _UNDATED for day in compacted_days}
        remaining_loads = {}
        for load_id, days in self.newest.items():
            if days and load_id != COMPACTED_LOAD_ID:
                days = {
                    day: max_ingest_day
                    for day, max_ingest_day in days.items()
                    if day not in compacted_keys
                }
            if days != {}:
                remaining_loads[load_id] = days
        return replace(self, newest=remaining_loads)

"""Writes to the detail table, which stores the export's line items partitioned by usage day and load id."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendloom.operators import line_items
from spendloom.plans.load_index import LoadIndex, make_load_id
from spendloom.plans.warehouse import USAGE_DATE_COLUMN, Warehouse
from spendloom.session import materialize_with_metrics
from spendloom.sources import exports, schemas
from spendloom.sources.tables import LOAD_ID, Table, WriteResult


@dataclass(frozen=True)
class Load:
    """Metrics collected while writing a load. ``usage_days`` lists the days to rebuild, or is None for all days."""

    rows: int
    newest_ingest_day: date | None
    newest_usage_day: date | None
    usage_days: list[date] | None = None

    @classmethod
    def of(
        cls, write_result: WriteResult, usage_days: list[date] | None = None
    ) -> Load:
        date_pairs = write_result.metrics["arrivals"]
        newest_ingest_day = max(
            (ingest_day for _, ingest_day in date_pairs), default=None
        )
        newest_usage_day = max((day for day, _ in date_pairs if day), default=None)
        return cls(
            write_result.metrics["rows"],
            newest_ingest_day,
            newest_usage_day,
            usage_days,
        )


def _statistics() -> list[Column]:
    """Return the write metrics. The (usage day, ingest day) set is bounded by the date range, not the row count."""
    return [
        F.count("*").alias("rows"),
        F.collect_set(F.struct(USAGE_DATE_COLUMN, "ingest_date")).alias("arrivals"),
    ]


def _find_double_columns(*dfs: DataFrame) -> set[str]:
    return {
        name
        for df in dfs
        for name, data_type in exports.get_amount_types(df).items()
        if data_type == DoubleType()
    }


def _align_amount_types(table: Table, items: DataFrame) -> DataFrame:
    """Widen stored and incoming amount columns to a common decimal type when neither type can represent the other.

    This would round doubles, so an incoming double in a column that has always been exact is left for the table to reject.
    """
    if not (schema_history := table.recorded_schemas()):
        return items
    current_df, *previous_dfs = (
        schemas.create_empty_df(table.spark, schema) for schema in schema_history
    )
    resolved_types = exports.resolve_amount_type_conflicts(current_df, items)
    if not resolved_types or _find_double_columns(items) - _find_double_columns(
        current_df, *previous_dfs
    ):
        return items
    # Keep the stored type if it is wide enough, or exports with different types would flip it back and forth.
    stored_types = exports.get_amount_types(current_df)
    target_types = {
        name: (
            stored_types[name]
            if schemas.holds(stored_types[name], data_type)
            else data_type
        )
        for name, data_type in resolved_types.items()
    }
    table.retype(
        exports.cast_amounts(current_df, target_types).schema.toNullable().toDDL()
    )
    return exports.cast_amounts(items, target_types)


def append(warehouse: Warehouse, items: DataFrame, load_id: str) -> Load:
    """Write ``items`` under ``load_id``, replacing any previous attempt. No-op if the load is already compacted."""
    settings = warehouse.settings
    index = LoadIndex.of(warehouse)
    if index.has_absorbed(load_id):
        return Load(0, None, None, [])
    index.beginning(load_id).store(warehouse)
    detail_df = line_items.with_usage_day(
        _align_amount_types(warehouse.usage_detail, items), settings.time_zone
    )
    write_result = warehouse.usage_detail.put_load(detail_df, load_id, *_statistics())
    index.with_load(load_id, write_result.metrics["arrivals"]).store(warehouse)
    # Includes days written only by the previous attempt, which also need rebuilding.
    affected_days = {
        date.fromisoformat(day) for day, _ in write_result.partitions if day
    }
    return Load.of(
        write_result, sorted(day for day in affected_days if day >= settings.start_date)
    )


def reload(warehouse: Warehouse, export: DataFrame, through: date) -> Load:
    """Overwrite the table with all line items ingested between the start date and ``through``, inclusive."""
    settings = warehouse.settings
    items = line_items.filter_by_ingest_date(
        exports.billing_export(export), settings.start_date, through
    )
    load_id = make_load_id(settings.start_date)
    detail_df = line_items.with_usage_day(items, settings.time_zone).withColumn(
        LOAD_ID, F.lit(load_id)
    )
    write_result = warehouse.usage_detail.overwrite(detail_df, *_statistics())
    LoadIndex({}, {}).with_load(load_id, write_result.metrics["arrivals"]).store(
        warehouse
    )
    return Load.of(write_result)


def ingested_since(warehouse: Warehouse, since: date) -> DataFrame:
    """Read line items ingested on or after ``since``, listing only the partitions that may contain them."""
    table, days = warehouse.usage_detail, set()
    days_by_load = LoadIndex.of(warehouse).ingested_since(since)
    for load_id, indexed_days in days_by_load.items():
        days |= indexed_days or {day for day, _ in table.partitions(load_id=[load_id])}
    return line_items.filter_by_ingest_date(
        table.read(usage_start_date=days, load_id=days_by_load), since
    )


def remove(warehouse: Warehouse, since: date) -> DataFrame:
    """Delete line items ingested on or after ``since`` and return the ``rows_withdrawn`` count per usage day."""
    table = warehouse.usage_detail
    table.finish_update()
    # Wrap the date in a struct so that collect_set keeps the null partition, which holds undated rows.
    partition_metrics = F.collect_set(F.struct(USAGE_DATE_COLUMN))[
        USAGE_DATE_COLUMN
    ].alias(USAGE_DATE_COLUMN), F.collect_set(LOAD_ID).alias(LOAD_ID)
    counts_df, partition_filters = materialize_with_metrics(
        ingested_since(warehouse, since).groupBy(USAGE_DATE_COLUMN, LOAD_ID).count(),
        *partition_metrics,
    )
    if partition_filters[USAGE_DATE_COLUMN]:
        table.update(
            lambda df: df.where(F.col("ingest_date") < since), **partition_filters
        )
    LoadIndex.of(warehouse).without(since).store(warehouse)
    return counts_df.groupBy(USAGE_DATE_COLUMN).agg(
        F.sum("count").alias("rows_withdrawn")
    )

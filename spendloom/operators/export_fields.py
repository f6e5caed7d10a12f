"""Track schema drift: when an export started and stopped populating each field.

A field reads as null both when it is missing from a file and when the provider stops populating it. Neither case
fails a load, but both affect every report that uses the field, so it is useful to know the date of the change.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Path to a nested field: a sequence of field names, with None marking the elements of an array.
Path = tuple[str | None, ...]


def _iter_leaf_paths(data_type: DataType, path: Path = ()) -> Iterator[Path]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(data_type.elementType, (*path, None))
    else:
        yield path


def _is_populated(value: Column, path: Path) -> Column:
    if not path:
        return value.isNotNull()
    if path[0] is None:
        return F.exists(value, lambda element: _is_populated(element, path[1:]))
    return _is_populated(value[path[0]], path[1:])


def field_history(export: DataFrame) -> DataFrame:
    """Return one row per leaf ``field`` and run of consecutive ingest dates on which any line item populates it.

    Dates without line items do not end a run, and fields that are always null are omitted. ``appeared`` is true if
    there are ingest dates before the run, and ``vanished`` if there are any after it. The export is scanned once,
    and the shuffled data has one row per ingest date and field.
    """
    paths = [
        path for path in _iter_leaf_paths(export.schema) if path != ("ingest_date",)
    ]
    populated_counts = F.array(
        *[F.count_if(_is_populated(F.col(f"`{path[0]}`"), path[1:])) for path in paths]
    )
    counts_by_field = F.map_from_arrays(
        F.lit([".".join(filter(None, path)) for path in paths]), populated_counts
    )
    daily_counts = export.groupBy("ingest_date").agg(
        F.count("*").alias("line_items"), counts_by_field.alias("by_field")
    )

    ingest_date = F.col("ingest_date")
    field_window = Window.partitionBy("field").orderBy("ingest_date")
    boundary_flags = {
        "is_first": F.lag(ingest_date).over(field_window).isNull(),
        "is_last": F.lead(ingest_date).over(field_window).isNull(),
    }
    return (
        daily_counts.select(
            ingest_date, "line_items", F.explode("by_field").alias("field", "filled")
        )
        .withColumns(
            {
                "gaps_before": F.count_if(F.col("filled") == 0).over(field_window),
                **boundary_flags,
            }
        )
        .where(F.col("filled") > 0)
        .groupBy("field", "gaps_before")
        .agg(
            F.min(ingest_date).alias("first_ingest_date"),
            F.max(ingest_date).alias("last_ingest_date"),
            F.sum("line_items").alias("line_items"),
            F.sum("filled").alias("filled_items"),
            (~F.bool_or("is_first")).alias("appeared"),
            (~F.bool_or("is_last")).alias("vanished"),
        )
        .drop("gaps_before")
    )

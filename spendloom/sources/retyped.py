"""Read a table whose older files have types that Parquet cannot widen, without rewriting those files.

The table keeps a history of its previous schemas and the writes that used each one. Spark includes the write ID in
every file name, and prunes files by name before opening them. Each schema therefore gets a scan of only its own
files, and a rewritten partition moves to the current schema without any metadata update.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from spendloom.functions import money
from spendloom.sources import schemas

# Maps each previous schema to the IDs of the writes that used it.
SchemaHistory = Mapping[str, Sequence[str]]

# The parts of a file name that vary within one write: the task number and the task's file counter.
_PART_FILE_AFFIX_PATTERN = r"^part-\d+-|[.-]c\d+(\.\w+)*\.parquet$"


def _extract_write_id(scan_df: DataFrame) -> Column:
    return F.regexp_replace(
        scan_df.metadataColumn("_metadata")["file_name"], _PART_FILE_AFFIX_PATTERN, ""
    )


def _get_write_ids(history: SchemaHistory) -> set[str]:
    return {write_id for write_ids in history.values() for write_id in write_ids}


def update_schema_history(
    spark: SparkSession, path: str, schema: str, history: SchemaHistory
) -> SchemaHistory:
    """Return ``history`` with all untracked writes under ``path`` assigned to ``schema``. No files are opened."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    new_write_ids = set(
        files_df.agg(F.collect_set(_extract_write_id(files_df))).first()[0]
    ) - _get_write_ids(history)
    return (
        {**history, schema: sorted({*history.get(schema, ()), *new_write_ids})}
        if new_write_ids
        else history
    )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_cast_fields(value.getField, source_type, target_type)),
        )
    if isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_value(
                element, source_type.elementType, target_type.elementType
            ),
        )
    return (
        money.cast_or_fail(value, target_type)
        if isinstance(target_type, DecimalType)
        else value.cast(target_type)
    )


def _cast_fields(
    get_field: Callable[[str], Column], source_type: StructType, target_type: StructType
) -> Iterator[Column]:
    for field in target_type:
        if field.name in source_type.names:
            yield _cast_value(
                get_field(field.name), source_type[field.name].dataType, field.dataType
            ).alias(field.name)
        else:
            yield F.lit(None).cast(field.dataType).alias(field.name)


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast ``df`` to ``schema``, matching fields by name at any depth. Decimal overflow fails the job."""
    return df.select(
        *_cast_fields(lambda name: F.col(f"`{name}`"), df.schema, schemas.parse(schema))
    )


def read(
    scan_with_schema: Callable[[str], DataFrame], schema: str, history: SchemaHistory
) -> DataFrame:
    """Read all rows as the current ``schema``. ``scan_with_schema`` scans the requested paths with a given schema."""
    scan_df = scan_with_schema(schema)
    result_df = cast_to_schema(
        scan_df.where(~_extract_write_id(scan_df).isin(*_get_write_ids(history))),
        schema,
    )
    for previous_schema, write_ids in history.items():
        scan_df = scan_with_schema(previous_schema)
        result_df = result_df.unionByName(
            cast_to_schema(
                scan_df.where(_extract_write_id(scan_df).isin(*write_ids)), schema
            )
        )
    return result_df

"""Billing exports delivered as JSON lines, one ``ingest_date=YYYY-MM-DD`` folder per day.

Declared fields are always read under their declared types. Fields that the provider has added since are found in
the lines themselves, and get one of three types that do not depend on the day's values: text, boolean or amount.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from spendloom.errors import SchemaError
from spendloom.functions.json_values import STRICT_JSON, is_json_object
from spendloom.functions.money import WIDE_AMOUNT
from spendloom.session import materialize_with_metrics
from spendloom.sources import files, schemas
from spendloom.sources.tables import Table

CORRUPT_RECORD_COLUMN = "broken_line"

_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|\bOBJECT(?=<)")


@dataclass(frozen=True)
class JsonDelivery:
    """A parsed delivery: its valid line items, and the ingest date and raw text of each corrupt record."""

    items: DataFrame
    broken_lines: DataFrame


@dataclass(frozen=True)
class JsonExport:
    """A JSON export source for the load jobs. Keeps undeclared fields and writes corrupt records to ``quarantine``."""

    source: str
    quarantine: str
    amount_type: str = WIDE_AMOUNT

    def delivered_since(self, spark: SparkSession, since: date | None) -> JsonDelivery:
        return load_json_export(
            spark,
            self.source,
            self.quarantine,
            since,
            self.amount_type,
            further_fields=True,
        )

    def delivered_in(self, spark: SparkSession, paths: Sequence[str]) -> JsonDelivery:
        """Load only the given files. Corrupt records already quarantined for the same day are not added again."""
        lines_df = _read_lines(
            spark, self.source, [files.escape_glob(path) for path in paths]
        )
        return _parse_delivery(
            lines_df, self.quarantine, self.amount_type, further_fields=True
        )


def _read_lines(spark: SparkSession, source: str, paths: list[str]) -> DataFrame:
    """Read the non-blank lines from the given files or directories under ``source``."""
    lines_df = (
        spark.read.schema("value string, ingest_date date")
        .option("basePath", source)
        .text(paths)
    )
    return lines_df.where(F.col("value").rlike(r"\S"))


def _read_lines_since(
    spark: SparkSession, source: str, since: date | None
) -> DataFrame:
    """Read the lines ingested on or after ``since``, without listing the files of earlier partitions."""
    paths = files.list_top_level_partitions(
        spark, source, ingest_date=lambda day: since is None or day >= since.isoformat()
    )
    lines_df = _read_lines(spark, source, paths)
    return lines_df if since is None else lines_df.where(F.col("ingest_date") >= since)


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into ``item``, storing the raw text of corrupt records in `CORRUPT_RECORD_COLUMN`."""
    line = F.col("value")
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "timeZone": "UTC",
        **STRICT_JSON,
    }
    parsed_df = lines_df.withColumn(
        "item",
        F.from_json(
            line, StructType([*schema]).add(CORRUPT_RECORD_COLUMN, "string"), options
        ),
    )
    return parsed_df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.when(is_json_object(line), F.col("item")[CORRUPT_RECORD_COLUMN]).otherwise(
            line
        ),
    )


def _infer_schema(lines_df: DataFrame, declared: StructType) -> DataType:
    """Infer the merged schema of all valid lines. Each task merges its own first, so only schemas are shuffled."""
    valid_df = _parse_lines(lines_df, declared).where(
        F.col(CORRUPT_RECORD_COLUMN).isNull()
    )
    variant_ddl = valid_df.agg(
        F.schema_of_variant_agg(F.try_parse_json("value"))
    ).first()[0]
    return DataType.fromDDL(
        _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT", variant_ddl)
    )


def _extend_schema(
    declared: DataType | None, inferred: DataType | None, numeric_type: DataType
) -> DataType | None:
    """Add the extra fields of ``inferred`` to ``declared``. Return None for an undeclared field that is always null."""
    if isinstance(inferred, StructType) and isinstance(declared, StructType | None):
        declared_types, inferred_types = (
            {field.name: field.dataType for field in struct or ()}
            for struct in (declared, inferred)
        )
        merged_types = {
            name: _extend_schema(
                declared_types.get(name), inferred_types.get(name), numeric_type
            )
            for name in declared_types | inferred_types
        }
        names = [
            name for name, data_type in merged_types.items() if data_type is not None
        ]
        canonical_names = {name.lower(): name for name in reversed(names)}
        if conflicts := [
            name
            for name in names
            if name != canonical_names[name.lower()]
            or name.lower() == CORRUPT_RECORD_COLUMN
        ]:
            raise SchemaError(
                f"the export has fields whose names are taken, ignoring case: {', '.join(conflicts)}"
            )
        return (
            StructType([StructField(name, merged_types[name]) for name in names])
            if names
            else None
        )
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType | None):
        element_type = _extend_schema(
            declared and declared.elementType, inferred.elementType, numeric_type
        )
        return element_type and ArrayType(element_type)
    if declared is not None or isinstance(inferred, NullType):
        return declared
    return (
        numeric_type
        if isinstance(inferred, NumericType)
        else inferred if isinstance(inferred, BooleanType) else StringType()
    )


def _drop_ingest_date(schema: StructType) -> StructType:
    """Drop ``ingest_date`` from the schema, because the partition value overrides any value in the record."""
    return StructType(
        [field for field in schema if field.name.lower() != "ingest_date"]
    )


def load_json_export(
    spark: SparkSession,
    source: str,
    quarantine: str,
    since: date | None,
    amount_type: str = WIDE_AMOUNT,
    further_fields: bool = False,
) -> JsonDelivery:
    """Parse the partitions from ``since`` on (all if None) using the declared schema, with amounts as ``amount_type``.

    A line is corrupt unless it is exactly one JSON object whose fields match their types. Blank lines are ignored.
    The parsed rows are materialized as Parquet in the shared scratch directory, so whether a record is corrupt
    does not depend on which columns a later query reads. Corrupt records are appended to
    ``quarantine`` as JSON Lines, unless an earlier load has already written them.

    With ``further_fields``, an initial pass over all lines infers undeclared fields at any depth, and they are kept.
    Numeric fields are read as ``amount_type``, and mixed-type fields as JSON strings.
    """
    return _parse_delivery(
        _read_lines_since(spark, source, since), quarantine, amount_type, further_fields
    )


def _parse_delivery(
    lines_df: DataFrame, quarantine: str, amount_type: str, further_fields: bool
) -> JsonDelivery:
    spark = lines_df.sparkSession
    schema = _drop_ingest_date(
        schemas.parse(
            schemas.BILLING_EXPORT.replace(schemas.EXPORT_AMOUNT_TYPE, amount_type)
        )
    )
    if further_fields:
        schema = _drop_ingest_date(
            _extend_schema(
                schema, _infer_schema(lines_df, schema), DataType.fromDDL(amount_type)
            )
        )
    columns = [F.col("item")[name].alias(name) for name in schema.names]
    records_df = _parse_lines(lines_df, schema).select(
        *columns, "ingest_date", CORRUPT_RECORD_COLUMN
    )
    parsed_df, metrics = materialize_with_metrics(
        records_df, F.count(CORRUPT_RECORD_COLUMN).alias("broken"), compression="zstd"
    )
    corrupt_df = parsed_df.where(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        "ingest_date", CORRUPT_RECORD_COLUMN
    )
    if not Table(spark, quarantine).exists():
        corrupt_df.write.mode("append").json(quarantine)
    elif metrics["broken"]:
        corrupt_df.exceptAll(
            spark.read.schema(corrupt_df.schema).json(quarantine)
        ).write.mode("append").json(quarantine)
    return JsonDelivery(
        items=parsed_df.where(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
            CORRUPT_RECORD_COLUMN
        ),
        broken_lines=corrupt_df,
    )

"""Readers for the provider's billing and recommendation exports."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, StructType

from spendloom.functions import money
from spendloom.sources import files, schemas
from spendloom.sources.json_lines import JsonExport

# A Parquet path, a catalog table or a directory of JSON Lines files.
Source = str | JsonExport
# A DataFrame of line items, or the sources from which a job reads only the days it needs.
Export = DataFrame | Source | Sequence[Source]


def _read_source_parts(
    spark: SparkSession, source: str, partition_filters: files.PartitionFilters
) -> list[DataFrame]:
    return (
        files.read_by_schema(spark, source, **partition_filters)
        if "/" in source
        else [spark.table(source)]
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, rejecting types that would require a lossy cast."""
    if len(dfs) > 1:
        schemas.merge_schemas(dfs[0].sparkSession, *[df.schema.toDDL() for df in dfs])
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_source(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet path, or a catalog table if ``source`` contains no slash. Fields missing from a file are null.

    If ``schema`` is given, the source must contain its fields, and only those are returned.
    """
    df = _union_by_name(_read_source_parts(spark, source, {}))
    if schema is None:
        return df
    schemas.validate_schema(df, schema, source)
    return (
        spark.read.schema(schema).parquet(source)
        if "/" in source
        else df.select(schemas.column_names(schema))
    )


def _iter_amount_fields(
    actual: DataType, declared: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    if isinstance(declared, StructType) and isinstance(actual, StructType):
        for name in sorted(set(declared.names) & set(actual.names)):
            yield from _iter_amount_fields(
                actual[name].dataType,
                declared[name].dataType,
                f"{path}.{name}".lstrip("."),
            )
    elif isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        yield from _iter_amount_fields(actual.elementType, declared.elementType, path)
    elif isinstance(declared, DecimalType) and isinstance(
        actual, DecimalType | DoubleType
    ):
        yield path, actual


def get_amount_types(export: DataFrame) -> dict[str, DataType]:
    """Return the data type of each amount field in a billing export, keyed by dotted field name."""
    return dict(
        _iter_amount_fields(export.schema, schemas.parse(schemas.BILLING_EXPORT))
    )


def _get_exact_decimal_type(name: str, *source_types: DataType) -> DecimalType:
    return money.exact_decimal_type(
        *source_types, is_quantity=name.startswith("usage.")
    )


def _cast_amount(name: str, target_type: DecimalType) -> Column:
    column, _, field = name.partition(".")
    if column == "credits":
        return F.transform(
            column,
            lambda credit: credit.withField(
                field, money.cast_or_fail(credit[field], target_type)
            ),
        )
    amount = money.cast_or_fail(F.col(name), target_type)
    return F.col(column).withField(field, amount) if field else amount


def cast_amounts(
    export: DataFrame, target_types: Mapping[str, DecimalType]
) -> DataFrame:
    """Cast amounts to ``target_types``, keyed by dotted field name. A value that does not fit fails the job."""
    for name in sorted(target_types.keys() & get_amount_types(export).keys()):
        export = export.withColumn(
            name.partition(".")[0], _cast_amount(name, target_types[name])
        )
    return export


def with_decimal_amounts(export: DataFrame) -> DataFrame:
    """Cast double and very wide decimal amounts to decimals whose sums are exact and order-independent."""
    target_types = {}
    for name, source_type in get_amount_types(export).items():
        target_type = _get_exact_decimal_type(name, source_type)
        if (
            isinstance(source_type, DoubleType)
            or source_type.precision > target_type.precision
        ):
            target_types[name] = target_type
    return cast_amounts(export, target_types)


def resolve_amount_type_conflicts(*exports: DataFrame) -> dict[str, DecimalType]:
    """Return an exact decimal type for each amount field where no type in ``exports`` can hold all the others."""
    types_by_field = defaultdict(set)
    for export in exports:
        for name, dtype in get_amount_types(export).items():
            types_by_field[name].add(dtype)
    return {
        name: _get_exact_decimal_type(name, *dtypes)
        for name, dtypes in types_by_field.items()
        if not any(
            all(schemas.holds(candidate, dtype) for dtype in dtypes)
            for candidate in dtypes
        )
    }


def _align_and_union(exports: Sequence[DataFrame]) -> DataFrame:
    target_types = resolve_amount_type_conflicts(*exports)
    return _union_by_name([cast_amounts(export, target_types) for export in exports])


def billing_export(df: DataFrame) -> DataFrame:
    """Validate a billing export, adding as nulls the optional columns that standard or older exports lack.

    Everything else passes through unchanged, including unknown fields and amounts of any decimal or double type.
    """
    amount_type = dict(df.dtypes).get("cost", schemas.EXPORT_AMOUNT_TYPE)
    optional_columns = {
        "resource": schemas.RESOURCE_TYPE,
        "consumption_model": schemas.ID_DESCRIPTION_TYPE,
        "cost_at_effective_price_default": amount_type,
        "cost_at_list_consumption_model": amount_type,
    }
    if missing := {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in df.columns
    }:
        df = df.withColumns(missing)
    return schemas.validate_schema(
        df, schemas.BILLING_EXPORT, "billing export", any_amounts=True
    )


def union_billing_exports(*exports: DataFrame) -> DataFrame:
    """Union the exports of one or more accounts by column name, filling missing columns with nulls."""
    if not exports:
        raise ValueError("at least one billing export is needed")
    return _align_and_union([billing_export(export) for export in exports])


def _read_billing_source(
    spark: SparkSession, source: Source, since: date | None
) -> DataFrame:
    if isinstance(source, JsonExport):
        return source.delivered_since(spark, since).items
    partition_filters = (
        {} if since is None else {"ingest_date": lambda day: day >= since.isoformat()}
    )
    return _align_and_union(_read_source_parts(spark, source, partition_filters))


def read_billing_export(
    spark: SparkSession, *sources: Source, since: date | None = None
) -> DataFrame:
    """Read the line items of one or more billing exports, each a Parquet path, a catalog table or a `JsonExport`.

    Schema evolution (new fields, wider decimals) is handled without data loss. If ``since`` is given, only rows
    ingested on or after it are returned, and earlier ``ingest_date=`` partitions are neither listed nor read.
    """
    items = union_billing_exports(
        *[_read_billing_source(spark, source, since) for source in sources]
    )
    return items if since is None else items.where(F.col("ingest_date") >= since)


def read_export_files(
    spark: SparkSession, source: Source, paths: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read the line items in the given files of a Parquet directory or a `JsonExport`, preserving all values.

    If ``schema`` is given, it overrides the Parquet files' own schemas.
    """
    if isinstance(source, JsonExport):
        return billing_export(source.delivered_in(spark, paths).items)
    return billing_export(
        _align_and_union(files.read_files_by_schema(spark, source, paths, schema))
    )


def read_items_since(spark: SparkSession, export: Export, since: date) -> DataFrame:
    """Return the validated line items in ``export`` that were ingested on or after ``since``."""
    if isinstance(export, DataFrame):
        return billing_export(export).where(F.col("ingest_date") >= since)
    return read_billing_export(
        spark, *([export] if isinstance(export, Source) else export), since=since
    )


def read_recommendations(spark: SparkSession, *sources: str) -> DataFrame:
    """Read the snapshots of one or more recommendation exports with the declared schema."""
    exports = [
        read_source(spark, source, schemas.RECOMMENDATIONS_EXPORT) for source in sources
    ]
    return reduce(lambda acc, df: acc.unionByName(df), exports)

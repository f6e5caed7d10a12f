"""Schemas of the input and control tables, and schema validation helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, StructType

from spendloom.errors import SchemaError

# Returns whether the first type is acceptable where the second is required.
TypePredicate = Callable[[DataType, DataType], bool]

# The default amount type. An export may use any other decimal type or double, and is stored with its source types.
EXPORT_AMOUNT_TYPE = "decimal(18,6)"
LOGGED_AMOUNT_TYPE = "decimal(38,9)"
RESOURCE_TYPE = "struct<name: string, global_name: string>"
_KEY_VALUE_ARRAY_TYPE = "array<struct<key: string, value: string>>"
ID_DESCRIPTION_TYPE = "struct<id: string, description: string>"

_WIDER_TYPES = {"smallint": ("int", "bigint"), "int": ("bigint",), "float": ("double",)}

# The resource-level export. The standard export is the same without `resource`.
BILLING_EXPORT = f"""
    billing_account_id string,
    usage_start_time timestamp,
    service {ID_DESCRIPTION_TYPE},
    sku {ID_DESCRIPTION_TYPE},
    project struct<
        id: string, number: string, name: string, ancestry_numbers: string, labels: {_KEY_VALUE_ARRAY_TYPE},
        ancestors: array<struct<resource_name: string, display_name: string>>>,
    labels {_KEY_VALUE_ARRAY_TYPE},
    system_labels {_KEY_VALUE_ARRAY_TYPE},
    tags {_KEY_VALUE_ARRAY_TYPE},
    location struct<region: string>,
    resource {RESOURCE_TYPE},
    invoice struct<month: string>,
    transaction_type string,
    consumption_model {ID_DESCRIPTION_TYPE},
    usage struct<
        amount: {EXPORT_AMOUNT_TYPE}, unit: string,
        amount_in_pricing_units: {EXPORT_AMOUNT_TYPE}, pricing_unit: string>,
    cost {EXPORT_AMOUNT_TYPE},
    cost_at_list {EXPORT_AMOUNT_TYPE},
    cost_at_effective_price_default {EXPORT_AMOUNT_TYPE},
    cost_at_list_consumption_model {EXPORT_AMOUNT_TYPE},
    credits array<struct<type: string, amount: {EXPORT_AMOUNT_TYPE}>>,
    ingest_date date
"""

RECOMMENDATIONS_EXPORT = """
    cloud_entity_type string, cloud_entity_id string, name string, location string,
    recommender string, recommender_subtype string, description string,
    last_refresh_time timestamp, priority string, state string, recommendation_details string,
    target_resources array<string>,
    ancestors struct<organization_id: string>,
    primary_impact struct<
        category: string,
        cost_projection: struct<
            cost: struct<currency_code: string, units: bigint, nanos: bigint>,
            cost_in_local_currency: struct<units: bigint, nanos: bigint>,
            duration: struct<seconds: bigint, nanos: bigint>,
            pricing_type_name: string>,
        reliability_projection: struct<risk_types: array<string>, details_json: string>>,
    ingest_date date
"""

QUERY_JOBS = "project_id string, job_id string, query string, user_email string, creation_time timestamp"

PROJECT_OWNERS = "project_id string, owner string"

GEO_REGIONS = "region_code string, geo_name string, geo_type string"

THRESHOLD_OVERRIDES = """
    project_id string, setting_start_date date, setting_end_date date,
    absolute_percent_threshold double, absolute_delta_threshold double, max_cost_threshold double
"""

THRESHOLD_SETTINGS = f"{THRESHOLD_OVERRIDES}, setting_creation_timestamp timestamp"

ALERT_CALLS = "call_id bigint, received_at timestamp, payload string"

DELIVERY_RECEIPTS = (
    "anomaly_id string, alert_log_timestamp timestamp, delivered boolean"
)

ALERT_LOG = f"""
    alert_log_timestamp timestamp, project_id string, usage_start_date date,
    owner string, slack_recipient_list string,
    email_alert_success boolean, slack_alert_success boolean, alert_suppressed boolean,
    expected_spend {LOGGED_AMOUNT_TYPE}, actual_cost {LOGGED_AMOUNT_TYPE},
    absolute_distance_from_threshold {LOGGED_AMOUNT_TYPE}, absolute_percent_from_threshold {LOGGED_AMOUNT_TYPE},
    anomaly_id string, most_likely_service string, ai_recommendation string
"""

BATCH_LOG = """
    process_id bigint, process_name string, status string,
    process_start_time timestamp, process_end_time timestamp, process_msg string,
    source_table string, dest_table string, records_added bigint,
    max_source_date date, usage_dates_processed array<date>, max_dest_date date
"""

MODEL_INFO = """
    model_name string, model_type string, date_created timestamp, horizon bigint,
    holiday_region string, dataset string,
    min_usage_start_date date, max_usage_start_date date, duration_ms bigint,
    feature_info array<struct<
        input: string, min: double, max: double, median: double, stddev: double,
        category_count: bigint, null_count: bigint>>,
    is_latest_model_version boolean
"""

FIT_STATISTICS = """
    ar_coefficients array<double>, ma_coefficients array<double>, intercept_or_drift double,
    non_seasonal_p bigint, non_seasonal_d bigint, non_seasonal_q bigint, has_drift boolean,
    log_likelihood double, aic double, variance double, seasonal_periods array<string>,
    has_holiday_effect boolean, has_spikes_and_dips boolean, has_step_changes boolean,
    error_message string
"""

MODEL_EVALUATION = f"""
    model_name string, date_created timestamp, project_id string, {FIT_STATISTICS},
    is_latest_model_version boolean
"""


@cache
def parse(schema: str) -> StructType:
    """Parse a DDL string into a StructType."""
    return StructType.fromDDL(schema)


def column_names(schema: str) -> list[str]:
    return parse(schema).fieldNames()


def _is_amount_type(actual: DataType, required: DataType) -> bool:
    return isinstance(required, DecimalType) and isinstance(
        actual, DecimalType | DoubleType
    )


def holds(wide: DataType, narrow: DataType) -> bool:
    """Return whether the primitive type ``narrow`` can be widened to ``wide`` without loss."""
    if isinstance(wide, DecimalType) and isinstance(narrow, DecimalType):
        return 0 <= wide.scale - narrow.scale <= wide.precision - narrow.precision
    return wide == narrow or wide.simpleString() in _WIDER_TYPES.get(
        narrow.simpleString(), ()
    )


def _find_schema_mismatches(
    actual: DataType, required: DataType, path: str, is_compatible: TypePredicate
) -> Iterator[str]:
    if isinstance(required, StructType) and isinstance(actual, StructType):
        for field in required:
            field_path = f"{path}.{field.name}".lstrip(".")
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType,
                    field.dataType,
                    field_path,
                    is_compatible,
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(required, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, required.elementType, path, is_compatible
        )
    elif actual != required and not is_compatible(actual, required):
        yield f"{path} is {actual.simpleString()}, not {required.simpleString()}"


def validate_schema(
    df: DataFrame, schema: str, source: str, any_amounts: bool = False
) -> DataFrame:
    """Check that ``df`` has every field of ``schema``, including nested ones, and return it. Extra fields are allowed.

    With ``any_amounts``, a field declared as decimal may be any decimal type or double.
    """
    mismatches = list(
        _find_schema_mismatches(
            df.schema,
            parse(schema),
            "",
            _is_amount_type if any_amounts else operator.eq,
        )
    )
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
    return df


def is_read_compatible(wide: str, narrow: str) -> bool:
    """Return whether Parquet files written with schema ``narrow`` can be read losslessly with schema ``wide``."""
    return not any(_find_schema_mismatches(parse(wide), parse(narrow), "", holds))


def merge_schemas(spark: SparkSession, *schemas: str) -> str:
    """Return a schema that losslessly reads Parquet files of all ``schemas``: every field, with its widest type."""
    empty_dfs = [
        create_empty_df(spark, parse(schema).toNullable().toDDL()) for schema in schemas
    ]
    merged_schema = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), empty_dfs
    ).schema
    if mismatches := [
        mismatch
        for df in empty_dfs
        for mismatch in _find_schema_mismatches(merged_schema, df.schema, "", holds)
    ]:
        raise SchemaError(
            f"old and new rows have no common type: {'; '.join(mismatches)}"
        )
    return merged_schema.toDDL()


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns of ``schema``, filling those missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in parse(schema)
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).select(column_names(schema))


def create_local_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow, so no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(parse(schema))), parse(schema)
    )


def create_single_row_df(
    spark: SparkSession, schema: str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame with ``schema``. Unspecified columns are null."""
    return create_local_df(spark, schema, [values])


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with ``schema``."""
    return create_local_df(spark, schema, [])

"""Transform the provider's daily recommendation snapshots into one reporting row per recommendation."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.config import Provider
from spendloom.functions.money import zero_if_null, total
from spendloom.functions.text import extract_or_null, case_when, strip
from spendloom.operators.recommender_catalogue import (
    RECOMMENDER_SERVICES,
    RECOMMENDER_TYPES,
)
from spendloom.session import materialize

UNKNOWN = "Other"
SAVINGS_PERIOD = timedelta(days=30)

# Delimiter and patterns for parsing recommendation text and resource URIs.
ACTION_END = "[Learn more]"
LINK_PATTERN = '"link": "([^"]*)"'
RESOURCE_TYPE_PATTERN = r"/([^/]+)/[^/]+\z"
RESOURCE_NAME_PATTERN = r"/([^/]+)\z"

# Flattened impact columns, mapped to SQL expressions over the export's nested fields.
IMPACT_COLUMNS = {
    "impact_category": "primary_impact.category",
    "impact_currency_code": "primary_impact.cost_projection.cost.currency_code",
    "impact_cost_unit": "abs(primary_impact.cost_projection.cost.units)",
    "impact_cost_nanos": "primary_impact.cost_projection.cost.nanos",
    "impact_cost_local_currency_units": "primary_impact.cost_projection.cost_in_local_currency.units",
    "impact_cost_local_currency_nanos": "primary_impact.cost_projection.cost_in_local_currency.nanos",
    "impact_duration_seconds": "primary_impact.cost_projection.duration.seconds",
    "impact_duration_nanos": "primary_impact.cost_projection.duration.nanos",
    "pricing_type_name": "primary_impact.cost_projection.pricing_type_name",
    "risk_types": "primary_impact.reliability_projection.risk_types",
    "reliability_details_json": "primary_impact.reliability_projection.details_json",
}

STATE_SCHEMA = "name string, first_seen date, last_seen date, state string, priority string, last_refresh_time timestamp"

# Deduplicate on targets and subtype, because the provider reissues the same recommendation under new names.
_DEDUP_KEY = ("target_resources", "recommender_subtype")


def _project_pattern(provider: Provider) -> str:
    return rf"(?s)\A.*{re.escape(provider.api_domain)}/projects/([^/]+)/"


def _extract_from_targets(pattern: str) -> Column:
    """Extract ``pattern`` from each target URI, preserving order and dropping non-matches."""
    return F.array_compact(
        F.transform("target_resources", lambda uri: extract_or_null(uri, pattern))
    )


def recommender_service(
    provider: Provider, services: Mapping[str, str] = RECOMMENDER_SERVICES
) -> Column:
    """Map the recommender ID to its service name."""
    recommender = F.col("recommender")
    return case_when(
        (
            (recommender.contains(f"{provider.recommender_prefix}.{key}."), name)
            for key, name in services.items()
        ),
        UNKNOWN,
    )


def recommender_type(
    provider: Provider, types: Mapping[str, str] = RECOMMENDER_TYPES
) -> Column:
    """Map the recommender ID to a human-readable type."""
    recommender_ids = [f"{provider.recommender_prefix}.{suffix}" for suffix in types]
    type_by_id = F.map_from_arrays(F.lit(recommender_ids), F.lit(list(types.values())))
    return F.coalesce(
        F.try_element_at(type_by_id, F.col("recommender")), F.lit(UNKNOWN)
    )


def get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return rows for the latest ingest date. For a date-partitioned export, only that partition's columns are read."""
    return snapshots_df.where(
        F.col("ingest_date") == snapshots_df.agg(F.max("ingest_date")).scalar()
    )


def _deduplicate_recommendations(snapshot_df: DataFrame, *keys: Column) -> DataFrame:
    """Keep the latest row per key, breaking ties on the remaining columns so that the result is deterministic."""
    order_cols = ("last_refresh_time", "name")
    tiebreak_cols = [
        name for name in snapshot_df.columns if name not in (*_DEDUP_KEY, *order_cols)
    ]
    return (
        snapshot_df.where(F.array_size("target_resources") > 0)
        .groupBy(*keys, *_DEDUP_KEY)
        .agg(F.max(F.struct(*order_cols, *tiebreak_cols)).alias("latest"))
        .select(*_DEDUP_KEY, "latest.*")
    )


def get_current_recommendations(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot's most recently refreshed row for each target resource list and subtype."""
    return _deduplicate_recommendations(get_latest_snapshot(snapshots_df))


def get_current_per_organization(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate each organization's own latest snapshot.

    Unlike `get_current_recommendations`, this retains organizations whose exports are lagging.
    """
    org_id = F.col("ancestors.organization_id")
    grouped_by_org = snapshots_df.groupBy(org_id.alias("organization"))
    latest_dates_df = materialize(
        grouped_by_org.agg(F.max("ingest_date").alias("newest_day"))
    )
    is_latest = org_id.eqNullSafe(F.col("organization")) & (
        F.col("ingest_date") == F.col("newest_day")
    )
    # Prune snapshots older than every organization's latest to avoid scanning and joining them.
    candidates_df = snapshots_df.where(
        F.col("ingest_date") >= latest_dates_df.agg(F.min("newest_day")).scalar()
    )
    return _deduplicate_recommendations(
        candidates_df.join(latest_dates_df, is_latest, "left_semi"), org_id
    )


def flatten(
    recommendations_df: DataFrame,
    provider: Provider,
    services: Mapping[str, str] = RECOMMENDER_SERVICES,
    types: Mapping[str, str] = RECOMMENDER_TYPES,
) -> DataFrame:
    """Classify recommendations and flatten their text, targets and impact into reporting columns."""
    return recommendations_df.select(
        "cloud_entity_type",
        "cloud_entity_id",
        F.col("name").alias("recommender_name"),
        "location",
        "recommender",
        F.translate("recommender_subtype", "_", " ").alias("recommender_subtype"),
        "description",
        "last_refresh_time",
        strip(F.substring_index("description", ACTION_END, 1)).alias("action"),
        extract_or_null(F.col("recommendation_details"), LINK_PATTERN).alias("link"),
        F.concat_ws(", ", _extract_from_targets(_project_pattern(provider))).alias(
            "project"
        ),
        "ancestors.organization_id",
        "priority",
        "state",
        F.concat_ws(", ", _extract_from_targets(RESOURCE_TYPE_PATTERN)).alias(
            "resource_type"
        ),
        F.concat_ws(", ", _extract_from_targets(RESOURCE_NAME_PATTERN)).alias(
            "resource_name"
        ),
        recommender_service(provider, services).alias("service"),
        recommender_type(provider, types).alias("recommendation_type"),
        *[F.expr(sql_expr).alias(name) for name, sql_expr in IMPACT_COLUMNS.items()],
    )


def parse_target_resources(snapshot_df: DataFrame, provider: Provider) -> DataFrame:
    """Parse each distinct target resource URI and count the recommendations that reference it."""
    uri = F.col("target_resource")
    return (
        snapshot_df.select(
            "name", F.explode("target_resources").alias("target_resource")
        )
        .where(uri.isNotNull())
        .groupBy(uri)
        .agg(
            extract_or_null(uri, _project_pattern(provider)).alias("project"),
            extract_or_null(uri, RESOURCE_TYPE_PATTERN).alias("resource_type"),
            extract_or_null(uri, RESOURCE_NAME_PATTERN).alias("resource_name"),
            F.count_distinct("name").alias("recommendations"),
        )
    )


def type_counts(
    snapshots_df: DataFrame,
    provider: Provider,
    types: Mapping[str, str] = RECOMMENDER_TYPES,
) -> DataFrame:
    """Count rows per recommender and add its type. Frequent IDs of type ``Other`` are worth adding to ``types``."""
    return snapshots_df.groupBy("recommender").agg(
        recommender_type(provider, types).alias("recommendation_type"),
        F.count("*").alias("row_count"),
    )


def savings_by_service(flattened_df: DataFrame) -> DataFrame:
    """Count flattened recommendations and sum their whole-unit impact by service, state, category and currency."""
    return flattened_df.groupBy(
        "service", "state", "impact_category", "impact_currency_code"
    ).agg(
        F.count("*").alias("recommendations"),
        zero_if_null(F.sum("impact_cost_unit")).alias("impact_units"),
    )


def open_monthly_savings(
    recommendations_df: DataFrame, provider: Provider, currency: str = "USD"
) -> DataFrame:
    """Sum monthly savings per project, attributing each active recommendation to its first target project."""
    projection = F.col("primary_impact.cost_projection")
    units = projection["cost"]["units"]
    return (
        recommendations_df.where(
            (F.col("state") == "ACTIVE")
            & (F.col("primary_impact.category") == "COST")
            & (projection["cost"]["currency_code"] == currency)
            & (projection["duration"]["seconds"] == int(SAVINGS_PERIOD.total_seconds()))
            & (units < 0)
        )
        .withColumn(
            "project_id", F.get(_extract_from_targets(_project_pattern(provider)), 0)
        )
        .where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            F.count("*").alias("recommendations"),
            F.sum(-units).alias("monthly_savings"),
        )
    )


def savings_against_spend(
    savings_df: DataFrame, spend_df: DataFrame, end_date: date
) -> DataFrame:
    """Compare `open_monthly_savings` with each project's net cost in the 30 days ending on ``end_date``."""
    usage_date = F.col("usage_start_date")
    cost = F.col("net_cost_30_days")
    recent_spend_df = (
        spend_df.where(
            (usage_date > end_date - SAVINGS_PERIOD) & (usage_date <= end_date)
        )
        .groupBy("project_id")
        .agg(total("total_net_cost").alias("net_cost_30_days"))
    )
    return (
        savings_df.join(recent_spend_df, "project_id", "left")
        .withColumn("net_cost_30_days", zero_if_null(cost))
        .withColumn(
            "savings_share",
            F.when(cost > 0, F.col("monthly_savings") / cost.cast("double")),
        )
    )


def snapshots_to_states(snapshots_df: DataFrame) -> DataFrame:
    """Convert each snapshot row to a state record with ``first_seen`` and ``last_seen`` set to its ingest date."""
    return snapshots_df.select(
        "name",
        F.col("ingest_date").alias("first_seen"),
        F.col("ingest_date").alias("last_seen"),
        "state",
        "priority",
        "last_refresh_time",
    )


def merge_states(states_df: DataFrame) -> DataFrame:
    """Merge state records into one per name, with its full date range and latest values.

    The result is unaffected by input order or duplicates.
    """
    latest_state = F.max(
        F.struct("last_seen", "last_refresh_time", "state", "priority")
    )
    return (
        states_df.groupBy("name")
        .agg(F.min("first_seen").alias("first_seen"), latest_state.alias("newest"))
        .select(
            "name",
            "first_seen",
            "newest.last_seen",
            "newest.state",
            "newest.priority",
            "newest.last_refresh_time",
        )
    )


def with_current_flag(states_df: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true if the recommendation appears in the latest snapshot."""
    return states_df.withColumn(
        "is_current", F.col("last_seen") == states_df.agg(F.max("last_seen")).scalar()
    )

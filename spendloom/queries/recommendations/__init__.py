"""Reporting queries over the provider's cost recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.operators import recommendations
from spendloom.plans import rebuild
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot


def _read_recommendation_snapshots(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    return Snapshot(spark, folder, settings).table("recommendations_export")


def latest_recommendations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the latest snapshot as one flattened, classified row per resource list and subtype."""
    warehouse = Snapshot(spark, folder, settings).new_warehouse()
    rebuild.rebuild_recommendations(
        warehouse, _read_recommendation_snapshots(spark, folder, settings)
    )
    return warehouse.latest_recommendations.read()


def multi_org_recommendations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current recommendations from each organization's latest snapshot."""
    return recommendations.get_current_per_organization(
        _read_recommendation_snapshots(spark, folder, settings)
    ).select(
        "ancestors.organization_id",
        F.col("ingest_date").alias("snapshot_date"),
        F.col("name").alias("recommender_name"),
        "recommender_subtype",
        "last_refresh_time",
        "priority",
        "state",
        F.array_size("target_resources").cast("long").alias("target_count"),
    )


def recommendation_targets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every target resource in the latest snapshot, with its project, type and name."""
    latest_df = recommendations.get_latest_snapshot(
        _read_recommendation_snapshots(spark, folder, settings)
    )
    return recommendations.parse_target_resources(latest_df, settings.provider)


def recommendation_types(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the human-readable type and row count for each recommender ID."""
    return recommendations.type_counts(
        _read_recommendation_snapshots(spark, folder, settings), settings.provider
    )


def recommendation_savings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate current recommendations and their cost impact by service, state, category and currency."""
    current_df = recommendations.get_current_recommendations(
        _read_recommendation_snapshots(spark, folder, settings)
    )
    return recommendations.savings_by_service(
        recommendations.flatten(current_df, settings.provider)
    )


def savings_against_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each project's open monthly savings with its net cost over the last 30 closed days."""
    current_df = recommendations.get_current_recommendations(
        _read_recommendation_snapshots(spark, folder, settings)
    )
    savings = recommendations.open_monthly_savings(current_df, settings.provider)
    costs = Snapshot(spark, folder, settings).costs(
        settings.open_ingest_day - recommendations.SAVINGS_PERIOD
    )
    return recommendations.savings_against_spend(
        savings, costs, settings.last_closed_day
    )

"""Queries for baseline scores, alert thresholds and the anomalies that exceed them."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.operators import anomalies, baseline
from spendloom.operators.series import PROJECT, PROJECT_DAY
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot

UNALERTED_VIEW = "unalerted_anomalies"


def baseline_anomaly_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each project-day against bounds around the project's mean spend for that weekday."""
    return Snapshot(spark, folder, settings).baseline_scores()


def robust_spend_baseline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each project's baseline spend and variability, excluding historical outliers."""
    return baseline.robust_baseline(Snapshot(spark, folder, settings).training_series())


def anomaly_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the size and direction of each project-day's deviation from its baseline bounds."""
    return Snapshot(spark, folder, settings).anomaly_metrics()


def effective_thresholds(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the alert thresholds in effect for each project-day."""
    snapshot = Snapshot(spark, folder, settings)
    project_days_df = (
        snapshot.project_spend().select(PROJECT_DAY).dropna(subset=PROJECT).distinct()
    )
    return anomalies.with_thresholds(
        project_days_df, snapshot.table("threshold_settings"), settings.alerts
    )


def threshold_tuning(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the recent alerts that each candidate dollar threshold would trigger."""
    recent_increases_df = anomalies.filter_increases(
        anomaly_metrics(spark, folder, settings), settings.alert_days
    )
    return anomalies.threshold_tuning(anomalies.distance_histogram(recent_increases_df))


def eligible_anomalies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run alerting and return recent increases that exceed their thresholds, with their alert log status."""
    snapshot = Snapshot(spark, folder, settings)
    overrides_df, owners_df, log_df = map(
        snapshot.table, ("threshold_settings", "project_owners", "alert_log")
    )
    return anomalies.eligible_anomalies(
        snapshot.anomaly_metrics(), overrides_df, owners_df, log_df, settings
    )


def unalerted_anomalies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `eligible_anomalies` that still need an alert, and register them as a temporary view."""
    anomalies.filter_unalerted(
        eligible_anomalies(spark, folder, settings)
    ).createOrReplaceTempView(UNALERTED_VIEW)
    return spark.table(UNALERTED_VIEW)

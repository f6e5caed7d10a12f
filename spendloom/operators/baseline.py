"""Explainable spend baselines: a confidence band around each project's mean cost per weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.functions.normal import confidence_band
from spendloom.operators.anomalies import distance_from, is_outside_band
from spendloom.operators.per_series import apply_per_series
from spendloom.operators.series import (
    COST,
    DAY,
    PROJECT,
    project_days,
    with_training_flag,
)
from spendloom.timeseries.trimming import TRIMMED_SCHEMA, trim_outliers

WEEKDAY_BAND_SCHEMA = (
    "project_id string, weekday int, lower_bound double, upper_bound double"
)


def baseline_scores(spend: DataFrame, settings: Settings) -> DataFrame:
    """Score every project-day against its project's training mean for that weekday.

    The band width is based on the standard deviation of the training residuals from the weekday means.
    Days without a band are kept with null scores. All windows share one shuffle by project.
    """
    project_window = Window.partitionBy(PROJECT)
    weekday_window = Window.partitionBy(PROJECT, F.weekday(DAY))
    training_cost = F.when(F.col("is_training"), F.col(COST))
    # Sum exactly before casting to double, so the mean of a constant series equals that constant.
    mean = F.try_divide(
        F.sum(training_cost).over(weekday_window).cast("double"),
        F.count(training_cost).over(weekday_window),
    )
    return (
        with_training_flag(project_days(spend), settings)
        .withColumn("weekday_mean", mean)
        .withColumn(
            "spread",
            F.stddev_samp(training_cost.cast("double") - F.col("weekday_mean")).over(
                project_window
            ),
        )
        .withColumn(
            "expected_cost", F.when(F.col("spread").isNotNull(), F.col("weekday_mean"))
        )
        .withColumns(
            confidence_band(
                F.col("expected_cost"), F.col("spread"), settings.model.anomaly_level
            )
        )
        .withColumn("is_anomaly", is_outside_band())
        .drop("is_training", "weekday_mean", "spread")
    )


def weekday_bands(scores: DataFrame) -> DataFrame:
    """Return the distinct bands used by `baseline_scores`, at most seven rows per project."""
    scored = scores.where(F.col("upper_bound").isNotNull())
    return scored.select(
        PROJECT, F.weekday(DAY).alias("weekday"), "lower_bound", "upper_bound"
    ).distinct()


def find_overspent_days(daily_costs: DataFrame, bands: DataFrame) -> DataFrame:
    """Return project-days above their stored `weekday_bands`, with ``upper_bound`` and ``overspend`` added."""
    upper_bound = F.col("upper_bound")
    return (
        daily_costs.withColumn("weekday", F.weekday(DAY))
        .join(bands, [PROJECT, "weekday"])
        .where(F.col(COST).cast("double") > upper_bound)
        .select(
            *daily_costs.columns,
            upper_bound,
            distance_from(upper_bound).alias("overspend"),
        )
    )


def robust_baseline(series: DataFrame) -> DataFrame:
    """Compute each project's mean cost and residual standard deviation after trimming outliers.

    Projects need different numbers of iterations. Iterating inside the task lets each converge
    independently, with a single shuffle instead of one per iteration.
    """
    return apply_per_series(series, trim_outliers, TRIMMED_SCHEMA).select(
        PROJECT,
        "training_days",
        "kept_days",
        "rounds",
        "mean_cost",
        F.round("residual_stddev", 6).alias("residual_stddev"),
    )

"""Fit spend models and derive forecasts, decompositions and anomaly scores from them.

Each project's model is one row that stores its parameters and its components for both the training period
and the forecast horizon, so nothing downstream of `fit_models` needs to refit.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import MONEY
from spendloom.functions.normal import (
    BOUND_DECIMALS,
    confidence_band,
    critical_value,
    probability_within,
)
from spendloom.operators.anomalies import is_outside_band
from spendloom.operators.per_series import PACKED_SERIES_SCHEMA, apply_per_series
from spendloom.operators.series import COST, DAY, PROJECT, PROJECT_DAY, project_days
from spendloom.session import disable_broadcast
from spendloom.sources import schemas
from spendloom.timeseries.conformal import compute_band_adjustments
from spendloom.timeseries.spend_model import COMPONENT_SCHEMA, fit_spend_model

HISTORY = "history"
FORECAST = "forecast"

_FIT_SCHEMA = f"{schemas.FIT_STATISTICS}, {COMPONENT_SCHEMA}"
MODEL_SCHEMA = f"{PACKED_SERIES_SCHEMA}, {_FIT_SCHEMA}"
CHART_SCHEMA = f"""
    actuals_or_forecast string, {DAY} date, {PROJECT} string, net_cost {MONEY}, forecasted_net_cost double,
    prediction_interval_lower_bound double, prediction_interval_upper_bound double
"""
EXPLANATION_SCHEMA = f"""
    {PROJECT} string, {DAY} date, row_type string, actual_cost {MONEY}, series_value double, trend double,
    weekly_season double, spikes_and_dips double, step_changes double, residual double,
    lower_bound double, upper_bound double
"""


def fit_models(series: DataFrame, horizon: int) -> DataFrame:
    """Fit one model per project. A series that cannot be fitted gets an ``error_message`` instead."""
    return apply_per_series(
        series, partial(fit_spend_model, horizon=horizon), _FIT_SCHEMA
    )


def _is_fitted() -> Column:
    return F.col("error_message").isNull()


def _last_training_day() -> Column:
    return F.element_at("days", -1)


def fit_report(models: DataFrame) -> DataFrame:
    """Return each model's training range, orders, coefficients and fit statistics."""
    return models.select(
        PROJECT,
        "training_days",
        F.element_at("days", 1).alias("first_day"),
        _last_training_day().alias("last_day"),
        _is_fitted().alias("fitted"),
        *schemas.column_names(schemas.FIT_STATISTICS),
    )


def get_training_series(models: DataFrame) -> DataFrame:
    """Return the training series stored in ``models``, including those of failed fits."""
    return models.select(
        PROJECT, F.inline(F.arrays_zip("days", "costs")).alias(DAY, COST)
    )


def _with_expected_cost(components: DataFrame, level: float) -> DataFrame:
    expected_cost = F.round(
        F.col("trend") + F.col("weekly_season") + F.col("step_changes"), BOUND_DECIMALS
    )
    bounds = confidence_band(F.col("expected_cost"), F.col("standard_error"), level)
    return components.withColumn("expected_cost", expected_cost).withColumns(bounds)


def fitted_history(models: DataFrame, level: float) -> DataFrame:
    """Return each training day's components and one-step-ahead prediction interval."""
    components = ("trend", "weekly_season", "spikes_and_dips", "step_changes")
    daily_structs = F.arrays_zip(
        "days", "costs", *[f"history.{name}" for name in components]
    )
    daily_components = models.where(_is_fitted()).select(
        PROJECT,
        F.lit(HISTORY).alias("row_type"),
        "history.standard_error",
        F.inline(daily_structs).alias(DAY, "actual_cost", *components),
    )
    return _with_expected_cost(daily_components, level)


def forecast(models: DataFrame, level: float, horizon: int | None = None) -> DataFrame:
    """Forecast up to ``horizon`` days past each project's last training day; defaults to the fitted horizon."""
    components = ("trend", "weekly_season", "standard_error")
    dates = F.sequence(
        F.date_add(_last_training_day(), 1),
        F.date_add(_last_training_day(), F.size("forecast.trend")),
    )
    daily_structs = F.arrays_zip(dates, *[f"forecast.{name}" for name in components])
    daily_components = models.where(_is_fitted()).select(
        PROJECT,
        F.lit(FORECAST).alias("row_type"),
        "forecast.step_changes",
        "forecast.stretch",
        F.inline(
            daily_structs if horizon is None else F.slice(daily_structs, 1, horizon)
        ).alias(DAY, *components),
    )
    return _with_expected_cost(daily_components, level)


def _history_and_forecast(models: DataFrame, level: float) -> DataFrame:
    return fitted_history(models, level).unionByName(
        forecast(models, level), allowMissingColumns=True
    )


def explain(models: DataFrame, level: float) -> DataFrame:
    """Decompose history and forecast into trend, weekly seasonality, spikes, step changes and residual."""
    series_value = F.coalesce(F.col("actual_cost").cast("double"), "expected_cost")
    spikes = F.coalesce("spikes_and_dips", F.lit(0.0))
    return _history_and_forecast(models, level).select(
        *PROJECT_DAY,
        "row_type",
        "actual_cost",
        series_value.alias("series_value"),
        "trend",
        "weekly_season",
        spikes.alias("spikes_and_dips"),
        "step_changes",
        (series_value - F.col("expected_cost") - spikes).alias("residual"),
        "lower_bound",
        "upper_bound",
    )


def _adapt_bands(spend_with_bands: DataFrame, level: float) -> DataFrame:
    """Shift and rescale each forecast day's band based on the project's earlier residuals."""

    def add_adjustments(table: pa.Table) -> pa.Table:
        table = table.sort_by(DAY)
        source = table["score_source"].to_numpy()
        residuals = table["miss"].to_numpy()
        adjustments = np.zeros((2, len(table)))
        adjustments[:, source == FORECAST] = compute_band_adjustments(
            residuals[source == HISTORY], residuals[source == FORECAST], level
        )
        return table.append_column("shift", [adjustments[0]]).append_column(
            "new_stretch", [adjustments[1]]
        )

    # Keep the scale above zero so that a previously constant series can also adapt to a level shift.
    scale = F.greatest(
        F.col("standard_error") / F.coalesce("stretch", F.lit(1.0)),
        F.lit(10.0**-BOUND_DECIMALS),
    )
    with_residuals = spend_with_bands.withColumn(
        "miss", (F.col(COST).cast("double") - F.col("expected_cost")) / scale
    )
    output_schema = f"{with_residuals.schema.toNullable().toDDL()}, shift double, new_stretch double"
    adjusted_columns = {
        "expected_cost": F.col("expected_cost") + F.col("shift") * scale,
        "standard_error": F.col("new_stretch") * scale,
    }
    is_forecast = F.col("score_source") == FORECAST
    return (
        with_residuals.groupBy(PROJECT)
        .applyInArrow(add_adjustments, output_schema)
        .withColumns(
            {
                name: F.when(is_forecast, adjusted).otherwise(F.col(name))
                for name, adjusted in adjusted_columns.items()
            }
        )
        .withColumns(
            confidence_band(F.col("expected_cost"), F.col("standard_error"), level)
        )
    )


def score_spend(
    models: DataFrame, spend: DataFrame, level: float, adaptive: bool = False
) -> DataFrame:
    """Score training days in-sample and later days against the forecast. Other project-days get null scores.

    With ``adaptive``, forecast bands adjust to the preceding days without a refit. A persistent level shift is then
    flagged only on its first days, instead of every day until the model is retrained.
    """
    bands = _history_and_forecast(models, level).withColumnRenamed(
        "row_type", "score_source"
    )
    spend_with_bands = project_days(spend).join(
        disable_broadcast(bands), PROJECT_DAY, "left"
    )
    is_anomaly = F.col("is_anomaly")
    z_score = F.try_divide(
        F.col(COST).cast("double") - F.col("expected_cost"), F.col("standard_error")
    )
    # A zero-width band gives probability 0 or 1. Bounds are rounded, so clamp at `level` to agree with the flag.
    raw_probability = F.coalesce(
        probability_within(F.col("z")), is_anomaly.cast("double")
    )
    probability = F.when(is_anomaly, F.greatest(raw_probability, F.lit(level))).when(
        ~is_anomaly, F.least(raw_probability, F.lit(level))
    )
    return (
        (_adapt_bands(spend_with_bands, level) if adaptive else spend_with_bands)
        .withColumns({"is_anomaly": is_outside_band(), "z": z_score})
        .select(
            *PROJECT_DAY,
            "project_name",
            COST,
            "score_source",
            is_anomaly,
            "lower_bound",
            "upper_bound",
            probability.alias("anomaly_probability"),
        )
    )


def upcoming_forecast(models: DataFrame, level: float, horizon: int) -> DataFrame:
    """Return the `forecast` after the latest training day of any project, which excludes long-inactive projects."""
    return forecast(models, level, horizon).where(
        F.col(DAY) > models.agg(F.max(_last_training_day())).scalar()
    )


def actuals_and_forecast(models: DataFrame, level: float, horizon: int) -> DataFrame:
    """Union each project's training actuals with its `upcoming_forecast` for charting."""
    actuals = get_training_series(models).select(
        F.lit("Actual").alias("actuals_or_forecast"),
        DAY,
        PROJECT,
        F.col(COST).alias("net_cost"),
    )
    forecasts = upcoming_forecast(models, level, horizon).select(
        F.lit("Forecast").alias("actuals_or_forecast"),
        *PROJECT_DAY,
        F.col("expected_cost").alias("forecasted_net_cost"),
        F.col("lower_bound").alias("prediction_interval_lower_bound"),
        F.col("upper_bound").alias("prediction_interval_upper_bound"),
    )
    return actuals.unionByName(forecasts, allowMissingColumns=True)


def total_forecast(models: DataFrame, level: float, horizon: int) -> DataFrame:
    """Sum the daily forecasts across all projects, assuming their errors are independent."""
    # Derive standard errors from the published bounds, using the conventionally rounded critical value (1.96 for 95%).
    z_critical = round(critical_value(level), 2)
    standard_error = (F.col("upper_bound") - F.col("lower_bound")) / (2 * z_critical)
    total_cost = F.col("total_forecasted_cost")
    margin_of_error = F.col("total_standard_error") * z_critical
    return (
        upcoming_forecast(models, level, horizon)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("projects"),
            F.sum("expected_cost").alias("total_forecasted_cost"),
            F.sqrt(F.sum(standard_error**2)).alias("total_standard_error"),
        )
        .withColumns(
            {
                "lower_bound": total_cost - margin_of_error,
                "upper_bound": total_cost + margin_of_error,
            }
        )
    )


def backtest(
    models: DataFrame,
    series: DataFrame,
    cutoff: date,
    level: float,
    naive_days: int = 28,
) -> DataFrame:
    """Join the actuals in ``series`` after ``cutoff`` to the forecasts of models trained through that date.

    The benchmark is a naive forecast, the mean of the last ``naive_days`` training days. Projects with
    fewer training days are excluded.
    """
    eligible_models = models.where(F.col("training_days") >= naive_days)
    recent_costs = F.slice("costs", -naive_days, naive_days)
    recent_total = F.aggregate(
        recent_costs, F.lit(0).cast(MONEY), lambda acc, cost: acc + cost
    ).cast("double")
    return (
        series.where(F.col(DAY) > cutoff)
        .join(disable_broadcast(forecast(eligible_models, level)), PROJECT_DAY)
        .join(
            eligible_models.select(
                PROJECT, (recent_total / naive_days).alias("naive_forecast")
            ),
            PROJECT,
        )
        .select(
            *PROJECT_DAY,
            F.col(COST).alias("actual_cost"),
            "naive_forecast",
            F.col("expected_cost").alias("forecast"),
            "lower_bound",
            "upper_bound",
        )
    )

"""Per-project spend model: time series decomposition followed by ARIMA on the remainder."""

import numpy as np

from spendloom.timeseries.arima import fit_arima, forecast_arima, rolling_variance
from spendloom.timeseries.conformal import AdaptiveBand
from spendloom.timeseries.decomposition import LEVEL_WINDOW, DAYS_PER_WEEK, decompose

MIN_TRAINING_DAYS = 3

# Number of recent forecast origins used for rolling-origin backtesting.
ROLLING_ORIGINS = 4 * DAYS_PER_WEEK

# Spend has heavier tails than ARIMA assumes, so spikes also widen the prediction intervals. Each is capped at this
# many standard deviations, so that extreme days are still flagged no matter how often they occur.
SPIKE_WEIGHT_LIMIT = 8.0

# Forecast intervals are scaled by the factor needed to reach this coverage on the most recent training days.
CALIBRATION_LEVEL = 0.95

COMPONENT_SCHEMA = """
    history struct<
        trend: array<double>, weekly_season: array<double>, spikes_and_dips: array<double>,
        step_changes: array<double>, standard_error: double>,
    forecast struct<
        trend: array<double>, weekly_season: array<double>, step_changes: double,
        standard_error: array<double>, stretch: double>
"""


def _level_variance(
    values: np.ndarray, steps: np.ndarray, drift: float, horizon: int
) -> np.ndarray:
    """Return the forecast variance from future level shifts and trend uncertainty, which ARIMA does not capture."""
    lead_times = np.arange(1, horizon + 1)
    recent_days = np.flatnonzero(~np.isnan(values))[-LEVEL_WINDOW:]
    slope = np.polyfit(recent_days - recent_days[0], values[recent_days], 1)[0]
    return (
        lead_times * np.sum(np.diff(steps) ** 2) / len(values)
        + (lead_times * (slope - drift)) ** 2
    )


def _fit_series(days: np.ndarray, costs: np.ndarray, horizon: int) -> dict[str, object]:
    components = decompose(days, costs)
    cleaned = costs - components.season - components.spikes - components.steps

    # Missing days are skipped, not treated as zero spend. Spikes are replaced by the local level and not scored.
    day_offsets = days - days[0]
    values = np.full(day_offsets[-1] + 1, np.nan)
    values[day_offsets] = cleaned
    observed = np.zeros(len(values), dtype=bool)
    observed[day_offsets] = components.spikes == 0

    model = fit_arima(values, observed)
    forecast, forecast_variance = forecast_arima(model, values, horizon)
    forecast_variance = np.maximum(
        forecast_variance, rolling_variance(model, observed, horizon, ROLLING_ORIGINS)
    )
    forecast_variance += _level_variance(
        values, components.steps, model.mean * model.differences, horizon
    )
    error_variance = np.mean(model.misses[observed][model.differences :] ** 2)
    tail_variance = np.mean(
        np.minimum(components.spikes**2, SPIKE_WEIGHT_LIMIT**2 * error_variance)
    )
    standard_error = np.sqrt(error_variance + tail_variance)
    errors = (
        model.misses[day_offsets]
        + components.spikes
        + np.diff(components.steps, prepend=0)
    )
    scale_factor = AdaptiveBand(
        CALIBRATION_LEVEL, (errors / standard_error).tolist() if standard_error else ()
    ).stretch
    return {
        "ar_coefficients": model.ar,
        "ma_coefficients": model.ma,
        "intercept_or_drift": model.mean,
        "non_seasonal_p": len(model.ar),
        "non_seasonal_d": model.differences,
        "non_seasonal_q": len(model.ma),
        "has_drift": bool(model.differences and model.mean),
        "log_likelihood": model.log_likelihood,
        "aic": model.aic,
        "variance": model.variance,
        "seasonal_periods": ["WEEKLY" if components.season.any() else "NO_SEASONALITY"],
        "has_holiday_effect": False,
        "has_spikes_and_dips": bool(components.spikes.any()),
        "has_step_changes": bool(components.steps.any()),
        "history": {
            "trend": cleaned - model.misses[day_offsets],
            "weekly_season": components.season,
            "spikes_and_dips": components.spikes,
            "step_changes": components.steps,
            "standard_error": standard_error,
        },
        "forecast": {
            "trend": forecast,
            "weekly_season": components.next_season[
                (days[-1] + np.arange(1, horizon + 1)) % DAYS_PER_WEEK
            ],
            "step_changes": components.steps[-1],
            "standard_error": scale_factor * np.sqrt(forecast_variance + tail_variance),
            "stretch": scale_factor,
        },
    }


def fit_spend_model(
    days: np.ndarray, costs: np.ndarray, horizon: int
) -> dict[str, object]:
    """Return the fitted model's statistics and components, or only an ``error_message`` if it cannot be fitted."""
    if len(days) < MIN_TRAINING_DAYS:
        return {
            "error_message": f"A model needs at least {MIN_TRAINING_DAYS} days; this series has {len(days)}."
        }
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            return _fit_series(days, costs, horizon)
    except (ArithmeticError, ValueError) as error:
        return {"error_message": f"The fit failed: {error}"}

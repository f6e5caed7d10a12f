"""Decompose a daily series into weekly seasonality, spikes and level shifts.

All estimates use running medians, which track sustained changes immediately and are robust to transient ones.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

DAYS_PER_WEEK = 7
LEVEL_WINDOW = 15
SEASON_WINDOW_WEEKS = 13
MIN_SEASONAL_DAYS = 3 * DAYS_PER_WEEK
SPIKE_DEVIATIONS = 4.0
STEP_DEVIATIONS = 4.0
# Approximate 99.9th percentile of the F distribution with six between-weekday degrees of freedom.
SEASON_F_STATISTIC = 4.5
_MAD_TO_STDDEV = 1.4826


class Components(NamedTuple):
    """Series components with one value per observed day, except ``next_season``, which has one per weekday."""

    season: np.ndarray
    spikes: np.ndarray
    steps: np.ndarray
    next_season: np.ndarray


def running_median(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the centred running median, reusing the nearest full window at each end of the series."""
    window_size = min(window_size, len(values))
    medians = np.median(sliding_window_view(values, window_size), axis=1)
    return medians[
        np.clip(np.arange(len(values)) - window_size // 2, 0, len(medians) - 1)
    ]


def _estimate_noise(values: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the residuals from the local level and a robust estimate of their standard deviation."""
    residuals = values - running_median(values, LEVEL_WINDOW)
    # A smooth series coincides with its running median, so also consider first differences.
    mad = max(
        np.median(np.abs(residuals)), np.median(np.abs(np.diff(values))) / np.sqrt(2)
    )
    return residuals, _MAD_TO_STDDEV * mad + 1e-9 * np.abs(values).max()


def _has_weekly_seasonality(weekdays: np.ndarray, residuals: np.ndarray) -> bool:
    """Test for a weekday effect with a one-way ANOVA on winsorized residuals."""
    clipped = np.clip(residuals, *np.quantile(residuals, [0.1, 0.9]))
    means = np.bincount(weekdays, clipped, DAYS_PER_WEEK) / np.maximum(
        np.bincount(weekdays, minlength=DAYS_PER_WEEK), 1
    )
    between_variance = np.sum((means[weekdays] - clipped.mean()) ** 2) / (
        DAYS_PER_WEEK - 1
    )
    within_variance = np.sum((clipped - means[weekdays]) ** 2) / (
        len(clipped) - DAYS_PER_WEEK
    )
    return (
        np.ptp(clipped) > 0 and between_variance > SEASON_F_STATISTIC * within_variance
    )


def _estimate_weekly_seasonality(
    weekdays: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return slowly varying weekday effects and their latest values, estimated by backfitting with the level."""
    season = np.zeros(len(costs))
    latest_effects = np.zeros(DAYS_PER_WEEK)
    if len(costs) < MIN_SEASONAL_DAYS or not _has_weekly_seasonality(
        weekdays, _estimate_noise(costs)[0]
    ):
        return season, latest_effects
    for _ in range(2):
        detrended = costs - running_median(costs - season, LEVEL_WINDOW)
        for weekday in np.unique(weekdays):
            effect = running_median(detrended[weekdays == weekday], SEASON_WINDOW_WEEKS)
            season[weekdays == weekday], latest_effects[weekday] = effect, effect[-1]
    return season, latest_effects


def _detect_level_shifts(values: np.ndarray, stddev: float) -> np.ndarray:
    """Return the cumulative sum of the day-over-day level shifts that persist for a week."""
    jumps = np.zeros(len(values))
    if len(values) < 2 * DAYS_PER_WEEK:
        return jumps
    weekly_medians = np.median(sliding_window_view(values, DAYS_PER_WEEK), axis=1)
    shifts = weekly_medians[DAYS_PER_WEEK:] - weekly_medians[:-DAYS_PER_WEEK]
    daily_changes = np.diff(values)[DAYS_PER_WEEK - 1 : DAYS_PER_WEEK - 1 + len(shifts)]
    scores = np.where(
        shifts * daily_changes > 0, np.minimum(np.abs(shifts), np.abs(daily_changes)), 0
    )
    while scores.max() > STEP_DEVIATIONS * stddev:
        index = scores.argmax()
        jumps[index + DAYS_PER_WEEK] = shifts[index]
        scores[max(index - DAYS_PER_WEEK + 1, 0) : index + DAYS_PER_WEEK] = 0
    return np.cumsum(jumps)


def _detect_spikes(values: np.ndarray) -> tuple[np.ndarray, float]:
    residuals, stddev = _estimate_noise(values)
    return np.where(np.abs(residuals) > SPIKE_DEVIATIONS * stddev, residuals, 0), stddev


def decompose(days: np.ndarray, costs: np.ndarray) -> Components:
    """Return the components to subtract from ``costs`` before fitting an ARIMA model."""
    season, next_season = _estimate_weekly_seasonality(days % DAYS_PER_WEEK, costs)
    adjusted = costs - season
    spikes, stddev = _detect_spikes(adjusted)
    steps = _detect_level_shifts(adjusted - spikes, stddev)
    spikes, _ = _detect_spikes(adjusted - steps)
    return Components(
        season,
        spikes if len(costs) >= DAYS_PER_WEEK else np.zeros(len(costs)),
        steps,
        next_season,
    )

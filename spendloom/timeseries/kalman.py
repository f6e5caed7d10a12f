"""Kalman filter for the likelihood of ARIMA models on a series with missing days (Jones, 1980).

Missing days skip the update step, so the next observation is compared with a forecast across the whole gap and weighted
by its uncertainty. No values are imputed. Filtering is sequential in time, so it is vectorized across models.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The autoregressive and the moving-average coefficients of a model.
Coefficients = tuple[np.ndarray, np.ndarray]


class Innovations(NamedTuple):
    """Prediction errors for the series and for a unit mean or drift, with relative variances, by model and day."""

    errors: np.ndarray
    unit_errors: np.ndarray
    variances: np.ndarray


def _build_state_space(
    models: Sequence[Coefficients], differences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition matrices and process noise covariances. The first state element is the series itself."""
    n_states = max(max(len(ar) + differences, len(ma) + 1) for ar, ma in models)
    transitions = np.tile(np.eye(n_states, k=1), (len(models), 1, 1))
    loadings = np.zeros((len(models), n_states, 1))
    for transition, loading, (ar, ma) in zip(transitions, loadings, models):
        integrated_ar = -np.convolve(np.append(1, -ar), [1, -1][: differences + 1])[1:]
        transition[: len(integrated_ar), 0], loading[: len(ma) + 1, 0] = (
            integrated_ar,
            np.append(1, ma),
        )
    return transitions, loadings * loadings.mT


def compute_innovations(
    values: np.ndarray,
    observed: np.ndarray,
    models: Sequence[Coefficients],
    differences: int,
) -> Innovations:
    """Filter from a zero initial state, updating only on ``observed`` days. Differencing skips the first day."""
    transitions, process_noise = _build_state_space(models, differences)
    transitions_t = np.ascontiguousarray(transitions.mT)
    measurements = np.column_stack(
        [values - differences * values[0], np.arange(len(values)) ** differences]
    )[differences:]
    state = np.zeros((*process_noise.shape[:2], 2))
    covariance = process_noise
    errors = np.empty((len(measurements), len(models), 1, 2))
    variances = np.empty((len(measurements), len(models), 1, 1))
    for day, is_observed in enumerate(observed[differences:]):
        errors[day], variances[day] = (
            measurements[day] - state[:, :1],
            covariance[:, :1, :1],
        )
        if is_observed:
            gain = covariance[:, :, :1] / variances[day]
            state = state + gain * errors[day]
            covariance = covariance - gain * covariance[:, :1]
        state = transitions @ state
        covariance = transitions @ covariance @ transitions_t + process_noise
    return Innovations(*errors[:, :, 0].T, variances[:, :, 0, 0].T)

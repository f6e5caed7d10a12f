"""ARIMA with automatic order selection.

Differencing is determined by the KPSS test (Kwiatkowski et al., 1992), coefficients are estimated by
regression (Hannan and Rissanen, 1982), and orders are selected by a stepwise search that moves to neighbouring
orders while the corrected AIC decreases (Hyndman and Khandakar, 2008).

Regression requires every lag, so a series with missing days is fitted by maximum likelihood instead, using
`spendloom.timeseries.kalman`. On a complete series, the Kalman filter and this module's lag filter agree.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from spendloom.timeseries.kalman import Coefficients, compute_innovations

MAX_ORDER = 5
STARTING_ORDERS = ((0, 0), (1, 0), (0, 1), (2, 2))
KPSS_CRITICAL_VALUE = 0.463
MAX_ROOT = 0.98

# Optimization stops when a step changes the log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 0.25
_MAX_ITERATIONS = 12
_FINITE_DIFFERENCE_STEP = 1e-5
_DAMPING = 1e-3

Order = tuple[int, int]


class Arima(NamedTuple):
    """A fitted model. ``mean`` is the level of an undifferenced series, or the daily drift of a differenced one.

    ``residuals`` holds the daily shocks, which are smoothed estimates if the series has missing days. ``misses`` holds
    the errors of predicting each day from earlier observations. For a complete series, the two are identical.
    """

    ar: np.ndarray
    ma: np.ndarray
    differences: int
    mean: float
    residuals: np.ndarray
    misses: np.ndarray
    variance: float
    log_likelihood: float | None = None
    aic: float | None = None
    corrected_aic: float | None = None


def _invert_polynomial(polynomial: np.ndarray, length: int) -> np.ndarray:
    """Return the first terms of the power series ``1 / polynomial``. Each Newton step doubles the term count."""
    terms = np.ones(1)
    while len(terms) < length and len(polynomial) > 1:
        n_terms = len(terms)
        remainder = np.convolve(polynomial, terms)[n_terms:]
        terms = np.concatenate([terms, -np.convolve(remainder, terms)[:n_terms]])
    return terms[:length]


def _apply_lag_filter(
    values: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Apply the lag filter ``(1 + numerator) / (1 + denominator)`` to ``values`` with zero initial conditions."""
    weights = np.convolve(
        np.r_[1, numerator], _invert_polynomial(np.r_[1, denominator], len(values))
    )
    return np.convolve(values, weights)[: len(values)]


def _build_lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    padded = np.concatenate([np.zeros(n_lags), values])
    return padded[np.arange(len(values))[:, None] + np.arange(n_lags)[::-1]]


def _stabilize_polynomial(coefficients: np.ndarray) -> np.ndarray:
    """Damp a lag polynomial so that its inverse roots lie within ``MAX_ROOT``, keeping its filter stable."""
    max_modulus = np.abs(np.roots(np.r_[1, coefficients])).max(initial=MAX_ROOT)
    return coefficients * (MAX_ROOT / max_modulus) ** np.arange(
        1, len(coefficients) + 1
    )


def _is_stationary(values: np.ndarray) -> bool:
    centred = values - values.mean()
    n_obs = len(values)
    n_lags = int(3 * np.sqrt(n_obs) / 13)
    scaled_long_run_variance = centred @ centred + 2 * sum(
        (1 - lag / (n_lags + 1)) * (centred[lag:] @ centred[:-lag])
        for lag in range(1, n_lags + 1)
    )
    return (
        np.sum(np.cumsum(centred) ** 2)
        <= KPSS_CRITICAL_VALUE * n_obs * scaled_long_run_variance
    )


def _evaluate_candidate(
    coefficients: Coefficients,
    differences: int,
    score_mask: np.ndarray,
    mean: float,
    *innovations: np.ndarray
) -> Arima:
    """Build and score a model from its filter output. Drift is included only if it lowers the corrected AIC."""
    (ar, ma), (errors, unit_errors, variances), n_obs = (
        coefficients,
        innovations,
        int(score_mask.sum()),
    )

    def build_model(mean: float) -> Arima:
        residuals = errors - mean * unit_errors
        variance = max(
            float(np.mean(residuals[score_mask] ** 2 / variances[score_mask])),
            np.finfo(float).tiny,
        )
        n_params = len(ar) + len(ma) + bool(mean) + 1
        log_likelihood = (
            -n_obs / 2 * (np.log(2 * np.pi * variance) + 1)
            - np.log(variances[score_mask]).sum() / 2
        )
        aic = 2 * n_params - 2 * log_likelihood
        penalty = 2 * n_params * (n_params + 1) / max(n_obs - n_params - 1, 1)
        aligned = np.concatenate([np.zeros(differences), residuals])
        return Arima(
            ar,
            ma,
            differences,
            mean,
            aligned,
            aligned,
            variance,
            log_likelihood,
            aic,
            aic + penalty,
        )

    return min(
        map(build_model, (0.0, mean) if differences else (mean,)),
        key=lambda model: model.corrected_aic,
    )


def _unpack_coefficients(params: np.ndarray, p: int) -> Coefficients:
    return -_stabilize_polynomial(-params[:p]), _stabilize_polynomial(params[p:])


def _make_regression_fitter(
    values: np.ndarray, observed: np.ndarray, differences: int, max_order: int
) -> Callable[[Sequence[Order]], list[Arima]]:
    """Return a Hannan-Rissanen fitter. A long autoregression estimates the shocks, making each fit linear."""
    series = np.diff(values, differences)
    centred = series - series.mean()
    ones = np.ones(len(series))
    lagged_values = _build_lag_matrix(
        centred, np.clip(len(series) // 3, max_order, 4 * max_order)
    )
    lagged_shocks = _build_lag_matrix(
        centred - lagged_values @ np.linalg.lstsq(lagged_values, centred)[0], max_order
    )

    def fit(p: int, q: int) -> Arima:
        ar, ma = _unpack_coefficients(
            np.linalg.lstsq(
                np.hstack([lagged_values[:, :p], lagged_shocks[:, :q]]), centred
            )[0],
            p,
        )
        errors = _apply_lag_filter(series, -ar, ma)
        unit_errors = _apply_lag_filter(ones, -ar, ma)
        mean = float(errors @ unit_errors / (unit_errors @ unit_errors))
        return _evaluate_candidate(
            (ar, ma),
            differences,
            observed[differences:],
            mean,
            errors,
            unit_errors,
            ones,
        )

    return lambda orders: [fit(*order) for order in orders]


def _fit_max_likelihood(
    values: np.ndarray, observed: np.ndarray, differences: int, orders: Sequence[Order]
) -> list[Arima]:
    """Fit all ``orders`` together by Gauss-Newton iteration, halving any step that lowers the likelihood."""
    score_mask, best_fits = observed[differences:], {}
    trials = {order: np.zeros(sum(order)) for order in orders}
    for _ in range(_MAX_ITERATIONS):
        perturbed = {
            order: trial
            + _FINITE_DIFFERENCE_STEP * np.eye(len(trial) + 1, len(trial), -1)
            for order, trial in trials.items()
        }
        models = [
            (point[:p], point[p:])
            for (p, _), points in perturbed.items()
            for point in points
        ]
        innovations = compute_innovations(values, observed, models, differences)
        # Weight the errors so that maximizing the likelihood reduces to least squares.
        variances = innovations.variances[:, score_mask]
        weights = np.sqrt(
            np.exp(np.log(variances).mean(axis=1, keepdims=True)) / variances
        )
        errors = innovations.errors[:, score_mask] * weights
        unit_errors = innovations.unit_errors[:, score_mask] * weights
        means = (errors * unit_errors).sum(axis=1) / (unit_errors * unit_errors).sum(
            axis=1
        )
        residuals, trials = errors - means[:, None] * unit_errors, {}

        for (order, points), offset in zip(
            perturbed.items(), np.cumsum([0, *map(len, perturbed.values())])
        ):
            fit = _evaluate_candidate(
                models[offset],
                differences,
                score_mask,
                float(means[offset]),
                *(field[offset] for field in innovations)
            )
            if (
                order in best_fits
                and fit.log_likelihood < best_fits[order].log_likelihood
            ):
                step = (
                    np.append(best_fits[order].ar, best_fits[order].ma) - points[0]
                ) / 2
                loglik_change = best_fits[order].log_likelihood - fit.log_likelihood
            else:
                loglik_change = (
                    fit.log_likelihood - best_fits[order].log_likelihood
                    if order in best_fits
                    else np.inf
                )
                best_fits[order], jacobian = (
                    fit,
                    (residuals[offset + 1 : offset + len(points)] - residuals[offset])
                    / _FINITE_DIFFERENCE_STEP,
                )
                hessian = jacobian @ jacobian.T * (1 + _DAMPING * np.eye(len(jacobian)))
                step = -np.linalg.lstsq(hessian, jacobian @ residuals[offset])[0]
            if loglik_change > _CONVERGENCE_TOLERANCE and step.any():
                trials[order] = np.concatenate(
                    _unpack_coefficients(points[0] + step, order[0])
                )
        if not trials:
            break
    return [best_fits[order] for order in orders]


def _with_smoothed_residuals(
    model: Arima, values: np.ndarray, observed: np.ndarray
) -> Arima:
    """Set residuals to the minimum-norm shocks that reproduce the observations, so forecasts match the Kalman filter."""
    differences = model.differences
    days = np.flatnonzero(observed[differences:]) + differences
    lags = days[:, None] - np.arange(differences, len(values))
    responses = np.where(lags >= 0, _impulse_response(model, len(values))[lags], 0)
    detrended = values[days] - differences * values[0] - model.mean * days**differences
    shocks = responses.T @ np.linalg.solve(responses @ responses.T, detrended)
    return model._replace(residuals=np.append(np.zeros(differences), shocks))


def fit_arima(values: np.ndarray, observed: np.ndarray) -> Arima:
    """Fit a daily series with NaN for missing days. Only ``observed`` days contribute to the likelihood."""
    non_missing = values[~np.isnan(values)]
    if np.ptp(non_missing) <= 1e-9 * max(np.abs(non_missing).max(), 1):
        return Arima(
            np.zeros(0),
            np.zeros(0),
            0,
            float(np.median(non_missing)),
            *np.zeros((2, len(values))),
            0.0
        )
    differences = int(not _is_stationary(non_missing))
    is_complete = len(non_missing) == len(values)
    # The corrected AIC needs two more observations than parameters (the coefficients, mean and variance).
    max_order = np.clip(observed[differences:].sum() - 4, 0, MAX_ORDER)
    fit_args = values, observed, differences
    fit = (
        _make_regression_fitter(*fit_args, max_order)
        if is_complete
        else partial(_fit_max_likelihood, *fit_args)
    )

    allowed = [(p, q) for p in range(max_order + 1) for q in range(max_order + 1 - p)]
    models, pending = {}, [order for order in STARTING_ORDERS if order in allowed]
    while pending:
        models |= dict(zip(pending, fit(pending)))
        p, q = min(models, key=lambda order: models[order].corrected_aic)
        pending = [
            (i, j)
            for i, j in allowed
            if abs(i - p) <= 1 and abs(j - q) <= 1 and (i, j) not in models
        ]
    return (
        models[p, q]
        if is_complete
        else _with_smoothed_residuals(models[p, q], values, observed)
    )


def forecast_arima(
    model: Arima, values: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point forecast and its error variance for each of the next ``horizon`` days."""
    shocks = np.concatenate([model.residuals, np.zeros(horizon)])
    forecast = model.mean + _apply_lag_filter(shocks, model.ma, -model.ar)[-horizon:]
    if model.differences:
        forecast = values[-1] + np.cumsum(forecast)
    return forecast, model.variance * np.cumsum(_impulse_response(model, horizon) ** 2)


def _impulse_response(model: Arima, horizon: int) -> np.ndarray:
    """Return the response of the series to a unit shock over ``horizon`` days."""
    response = _apply_lag_filter(np.eye(1, horizon)[0], model.ma, -model.ar)
    return np.cumsum(response) if model.differences else response


def rolling_variance(
    model: Arima, observed: np.ndarray, horizon: int, n_origins: int
) -> np.ndarray:
    """Return the rolling-origin mean squared error per lead time over the last ``n_origins`` observed days."""
    targets = np.flatnonzero(observed)[-n_origins:]
    # A forecast error is the sum of the shocks since the forecast origin, weighted by the impulse response.
    shocks = np.concatenate([np.zeros(horizon), model.residuals])[
        horizon + targets[:, None] - np.arange(horizon)
    ]
    errors = np.cumsum(shocks * _impulse_response(model, horizon), axis=1)
    return np.maximum.accumulate(np.mean(errors**2, axis=0))

"""Tests for the time series models, using seeded synthetic series with known parameters."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.timeseries import conformal, kalman
from spendloom.timeseries.arima import fit_arima, forecast_arima, rolling_variance
from spendloom.timeseries.decomposition import decompose
from spendloom.timeseries.spend_model import fit_spend_model

DAYS = np.arange(20_000, 20_364)
WEEKEND_DIP = np.where(DAYS % 7 < 2, -30.0, 0.0)


def generate_noise(seed, length=len(DAYS)):
    return np.random.default_rng(seed).normal(size=length)


def simulate_arma(shocks, ar=0.0, ma=0.0):
    series = np.zeros(len(shocks))
    for day in range(1, len(shocks)):
        series[day] = ar * series[day - 1] + shocks[day] + ma * shocks[day - 1]
    return series


def expected_costs(components):
    return (
        components["trend"] + components["weekly_season"] + components["step_changes"]
    )


def test_ar_process_is_recovered_and_forecast_reverts_to_mean():
    series = 50 + simulate_arma(generate_noise(1, 2000), ar=-0.6)
    model = fit_arima(series, np.ones(2000, dtype=bool))
    forecast, variance = forecast_arima(model, series, 60)
    assert model.differences == 0 and model.variance == pytest.approx(1, abs=0.1)
    assert forecast[0] == pytest.approx(50 - 0.6 * (series[-1] - 50), abs=0.2)
    assert forecast[-1] == pytest.approx(50, abs=0.1)
    assert variance[-1] == pytest.approx(1 / (1 - 0.6**2), rel=0.1)


def test_random_walk_with_drift_is_differenced():
    series = np.cumsum(0.5 + simulate_arma(generate_noise(2, 2000), ma=-0.5))
    model = fit_arima(series, np.ones(2000, dtype=bool))
    forecast, variance = forecast_arima(model, series, 41)
    assert model.differences == 1 and model.mean == pytest.approx(0.5, abs=0.05)
    assert forecast[-1] - forecast[0] == pytest.approx(20, abs=2)
    assert variance[-1] == pytest.approx(1 + 40 * 0.25, rel=0.2)


def test_residuals_follow_the_model_equation():
    series = simulate_arma(generate_noise(3), ar=-0.5, ma=-0.4)
    model = fit_arima(series, np.ones(len(series), dtype=bool))
    centred = np.diff(series, model.differences) - model.mean
    residuals = []
    for day, value in enumerate(centred):
        ar_term = sum(c * x for c, x in zip(model.ar, centred[:day][::-1]))
        residuals.append(
            value - ar_term - sum(c * x for c, x in zip(model.ma, reversed(residuals)))
        )
    assert model.residuals[model.differences :] == pytest.approx(residuals)


def test_decomposition_separates_seasonality_spikes_and_step_changes():
    costs = 200 + WEEKEND_DIP + generate_noise(4) + np.where(DAYS >= DAYS[200], 80, 0)
    costs[[50, 51, 52, 363]] += 300
    components = decompose(DAYS, costs)
    assert set(np.flatnonzero(components.spikes > 100)) == {50, 51, 52, 363}
    assert list(np.flatnonzero(np.diff(components.steps))) == [
        199
    ] and components.steps[-1] == pytest.approx(80, abs=3)
    assert components.next_season[0] - components.next_season[3] == pytest.approx(
        -30, abs=2
    )


def test_white_noise_has_no_seasonality():
    fits = [fit_spend_model(DAYS, 100 + generate_noise(seed), 7) for seed in range(20)]
    assert all(
        fit["seasonal_periods"] == ["NO_SEASONALITY"] and not fit["has_step_changes"]
        for fit in fits
    )


def test_intervals_cover_held_out_days():
    covered = []
    for seed in range(30):
        costs = (
            300
            + WEEKEND_DIP
            + 0.1 * np.arange(len(DAYS))
            + 5 * simulate_arma(generate_noise(seed), ar=0.4)
        )
        forecast = fit_spend_model(DAYS[:-30], costs[:-30], 30)["forecast"]
        covered.append(
            np.abs(costs[-30:] - expected_costs(forecast))
            <= 1.96 * forecast["standard_error"]
        )
    assert 0.92 <= np.mean(covered) < 1


@pytest.mark.parametrize("constant", [0.0, 205.123456, -7.0])
def test_constant_series_with_gaps_has_constant_forecast(constant):
    days = DAYS[generate_noise(5) > 0]
    fit = fit_spend_model(days, np.full(len(days), constant), 30)
    assert (fit["variance"], fit["aic"]) == (0, None)
    assert expected_costs(fit["forecast"]) == pytest.approx(constant)


def test_fit_returns_error_for_only_two_observations():
    assert list(fit_spend_model(DAYS[:2], np.array([1.0, 2.0]), 30)) == [
        "error_message"
    ]


AMOUNTS = st.one_of(
    st.sampled_from([0, 1, 5_000_000]), st.integers(-(10**17), 10**17)
).map(lambda micros: micros / 1e6)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 7, 30]), AMOUNTS),
        min_size=3,
        max_size=70,
    )
)
def test_fit_returns_finite_values_for_three_or_more_observations(points):
    gaps, costs = map(np.array, zip(*points))
    fit = fit_spend_model(20_000 + np.cumsum(gaps), costs, 90)
    assert "error_message" not in fit
    assert all(
        np.isfinite(component).all()
        for name in ("history", "forecast")
        for component in fit[name].values()
    )
    assert fit["variance"] == 0 or fit["aic"] > -2 * fit["log_likelihood"]


@pytest.mark.parametrize("spikes", [9, 18, 27, 60])
@pytest.mark.parametrize("deviation", [2, 15])
def test_fivefold_spikes_are_flagged_regardless_of_frequency(spikes, deviation):
    costs = 100 + deviation * generate_noise(6, 300)
    spike_indices = np.random.default_rng(spikes).choice(
        np.arange(2, 300, 3), spikes, replace=False
    )
    costs[spike_indices] = 500
    history = fit_spend_model(DAYS[:300], costs, 7)["history"]
    flagged = (
        np.abs(costs - expected_costs(history)) > 2.576 * history["standard_error"]
    )
    assert flagged[spike_indices].all() and flagged.sum() <= spikes + 3


def test_rolling_variance_matches_rolling_origin_forecast_errors():
    series = np.cumsum(simulate_arma(generate_noise(7, 200), ar=0.5))
    model = fit_arima(series, np.ones(200, dtype=bool))

    def compute_forecast_error(target, horizon):
        cutoff = target - horizon + 1
        truncated_model = model._replace(residuals=model.residuals[:cutoff])
        return (
            series[target]
            - forecast_arima(truncated_model, series[:cutoff], horizon)[0][-1]
        )

    expected = [
        np.mean(
            [compute_forecast_error(target, horizon) ** 2 for target in range(190, 200)]
        )
        for horizon in range(1, 6)
    ]
    assert rolling_variance(model, np.ones(200, dtype=bool), 5, 10) == pytest.approx(
        np.maximum.accumulate(expected)
    )


def test_intervals_adapt_to_increased_variance():
    covered = []
    noise_std = np.where(DAYS < DAYS[-70], 2, 5)
    for seed in range(30):
        costs = 300 + noise_std * generate_noise(seed)
        forecast = fit_spend_model(DAYS[:-7], costs[:-7], 7)["forecast"]
        covered.append(
            np.abs(costs[-7:] - expected_costs(forecast))
            <= 1.96 * forecast["standard_error"]
        )
    assert np.mean(covered) >= 0.88


def with_missing_days(series, missing_fraction, seed=0):
    observed = np.random.default_rng(seed).random(len(series)) >= missing_fraction
    observed[[0, -1]] = True
    return np.where(observed, series, np.nan), observed


@pytest.mark.parametrize("differences", [0, 1])
def test_kalman_likelihood_equals_joint_density_of_observations(differences):
    values, observed = with_missing_days(generate_noise(8, 60), 0.4)
    innovations = kalman.compute_innovations(
        values, observed, [(np.array([0.6]), np.array([-0.3]))], differences
    )
    mask = observed[differences:]
    errors = innovations.errors[0, mask]
    variances = innovations.variances[0, mask]

    impulse_responses = np.array(
        [simulate_arma(impulse, 0.6, -0.3)[1:] for impulse in np.eye(len(mask) + 1)[1:]]
    ).T
    impulse_responses = (
        impulse_responses.cumsum(axis=0) if differences else impulse_responses
    )[mask]
    covariance = impulse_responses @ impulse_responses.T
    deviations = (values - differences * values[0])[differences:][mask]
    assert np.log(variances).sum() == pytest.approx(np.linalg.slogdet(covariance)[1])
    assert np.sum(errors**2 / variances) == pytest.approx(
        deviations @ np.linalg.solve(covariance, deviations)
    )


def test_kalman_innovations_match_arima_residuals_without_missing_days():
    series = np.cumsum(0.5 + simulate_arma(generate_noise(9), ar=0.5, ma=0.3))
    all_observed = np.ones(len(DAYS), dtype=bool)
    model = fit_arima(series, all_observed)
    errors, unit_mean_errors, _ = kalman.compute_innovations(
        series, all_observed, [(model.ar, model.ma)], model.differences
    )
    assert (errors - model.mean * unit_mean_errors)[0] == pytest.approx(
        model.residuals[1:]
    )


@pytest.mark.parametrize(
    ("ar", "ma", "differences"),
    [(-0.6, 0, 0), (0, 0.5, 0), (0.6, 0.4, 0), (0, -0.5, 1)],
)
def test_coefficients_are_recovered_with_30_percent_of_days_missing(
    ar, ma, differences
):
    arma_series = 0.5 + simulate_arma(generate_noise(1, 3000), ar, ma)
    model = fit_arima(
        *with_missing_days(np.cumsum(arma_series) if differences else arma_series, 0.3)
    )
    assert (model.differences, model.mean, model.variance) == pytest.approx(
        (differences, 0.5, 1), abs=0.08
    )
    for estimated, expected in ((model.ar, ar), (model.ma, ma)):
        assert np.pad(estimated, (0, 5 - len(estimated))) == pytest.approx(
            [expected, 0, 0, 0, 0], abs=0.08
        )


def test_forecast_with_missing_days_matches_kalman_filter():
    values, observed = with_missing_days(
        np.cumsum(0.5 + simulate_arma(generate_noise(10), ar=0.6, ma=0.3)), 0.5
    )
    model = fit_arima(values, observed)
    errors, unit_mean_errors, _ = kalman.compute_innovations(
        np.pad(values, (0, 9)), np.pad(observed, (0, 9)), [(model.ar, model.ma)], 1
    )
    assert forecast_arima(model, values, 9)[0] == pytest.approx(
        (model.mean * unit_mean_errors - errors)[0, -9:]
    )


def test_conformal_bands_recover_coverage_when_errors_double():
    errors = 2 * generate_noise(11, 2000)
    shifts, scale_factors = conformal.compute_band_adjustments(
        generate_noise(12), errors, 0.95
    )
    assert np.mean(np.abs(errors) <= 1.96) < 0.7
    assert np.mean(np.abs(errors - shifts) <= 1.96 * scale_factors) == pytest.approx(
        0.95, abs=0.015
    )


def test_flags_first_four_days_of_level_shift_and_every_spike():
    errors = np.where(np.arange(60) >= 5, 40.0, 0.0)
    errors[20::4] += 30
    shifts, scale_factors = conformal.compute_band_adjustments(
        generate_noise(13), errors, 0.99
    )
    assert np.flatnonzero(np.abs(errors - shifts) > 2.576 * scale_factors).tolist() == [
        5,
        6,
        7,
        8,
        *range(20, 60, 4),
    ]
    assert np.array_equal(
        conformal.compute_band_adjustments(
            generate_noise(13), np.append(errors[:29], 999), 0.99
        ),
        [shifts[:30], scale_factors[:30]],
    )


def test_calibrated_forecast_bands_account_for_frequent_spikes():
    covered = []
    for seed in range(20):
        costs = 300 + generate_noise(seed) + 12 * (generate_noise(seed + 50) > 1.2)
        forecast = fit_spend_model(DAYS[:-30], costs[:-30], 30)["forecast"]
        half_widths = (
            1.96 * forecast["standard_error"] / np.array([[1], [forecast["stretch"]]])
        )
        covered.append(np.abs(costs[-30:] - expected_costs(forecast)) <= half_widths)
    calibrated_coverage, uncalibrated_coverage = np.mean(covered, axis=(0, 2))
    assert calibrated_coverage >= 0.95 > 0.92 > uncalibrated_coverage

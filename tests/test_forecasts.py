"""Tests for the training, scoring and forecasting Spark jobs, covering invariants and holdout accuracy."""

from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.functions.normal import probability_within
from spendloom.operators import forecasting, series
from spendloom.plans import training
from spendloom.queries import catalogue, forecasts
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from tests.builders import noon_utc, october, make_spend_df, values
from tests.comparison import assert_same_rows, run_sql

KEY = ["project_id", "usage_start_date"]


@pytest.fixture(scope="module")
def chart(spark, tables):
    return forecasts.actuals_and_forecast(spark, tables).toPandas()


def test_eligibility_requires_past_year_spend_strictly_above_threshold(spark):
    costs = {
        "at": {1: 1000},
        "over": {1: 1, 22: 999.01},
        "long ago": {-343: 5000, 1: 1},
        None: {1: 5000},
    }
    spend_df = make_spend_df(spark, costs)
    assert values(series.training_input(spend_df, DEFAULT_SETTINGS), *KEY) == [
        ("over", october(1))
    ]
    assert values(
        series.eligible_projects(spend_df, DEFAULT_SETTINGS), "project_id"
    ) == ["over"]


@pytest.mark.parametrize(
    ("costs", "median"), [([], None), ([5], 5), ([1, 2, 2, 2, 7, 8, 9, 9], 4.5)]
)
def test_feature_profile_computes_exact_median(spark, costs, median):
    profile_df = series.feature_profile(
        make_spend_df(spark, {"p": dict(enumerate(costs))})
    )
    assert values(profile_df, "input", "median", "category_count") == [
        ("project_id", None, min(len(costs), 1)),
        ("total_net_cost", median, None),
        ("usage_start_date", None, len(costs)),
    ]


def test_probability_within_matches_normal_distribution(spark):
    z = F.col("id") / 4 - 5
    for z_score, probability in (
        spark.range(41).select(z, probability_within(z)).collect()
    ):
        assert probability == pytest.approx(
            2 * NormalDist().cdf(abs(z_score)) - 1, abs=2e-7
        )


def test_training_reports_every_series_with_consistent_arima_orders(spark, tables):
    report = forecasts.train_spend_models(spark, tables).toArrow()
    expected_sql = """SELECT project_id, count(*) AS training_days, min(usage_start_date) AS first_day,
                       max(usage_start_date) AS last_day, count(*) >= 3 AS fitted FROM {{training_series}} GROUP BY 1"""
    assert_same_rows(
        report.select(range(5)),
        run_sql(catalogue.resolve_includes(expected_sql), tables),
    )
    for fit in report.filter(report["fitted"]).to_pylist():
        assert len(fit["ar_coefficients"]) == fit["non_seasonal_p"]
        assert len(fit["ma_coefficients"]) == fit["non_seasonal_q"]
        assert (
            fit["error_message"] is None
            and fit["variance"] >= 0
            and not fit["has_holiday_effect"]
        )


def test_scoring_flags_spikes_with_low_overall_anomaly_rate(spark, tables):
    scores = (
        forecasts.detect_anomalies(spark, tables)
        .toPandas()
        .dropna(subset="score_source")
    )
    cost = scores.total_net_cost.astype(float)
    is_anomaly = scores.is_anomaly.astype(bool)
    assert (is_anomaly == ~cost.between(scores.lower_bound, scores.upper_bound)).all()
    assert scores.anomaly_probability[is_anomaly].between(0.99, 1).all()
    assert scores.anomaly_probability[~is_anomaly].between(0, 0.99).all()
    assert (
        (scores.score_source == "history")
        == (scores.usage_start_date <= date(2025, 9, 30))
    ).all()

    is_history = scores.score_source == "history"
    p90_cost = cost[is_history].groupby(scores.project_id).transform("quantile", 0.9)
    assert is_anomaly[is_history].mean() <= 0.1
    assert is_anomaly[is_history][cost[is_history] > 2 * p90_cost].mean() >= 0.8


def test_adaptive_bands_improve_forecast_coverage_and_still_flag_spikes(spark, tables):
    fixed, adaptive = (
        query(spark, tables)
        .toPandas()
        .dropna(subset="score_source")
        .set_index(KEY)
        .sort_index()
        for query in (forecasts.detect_anomalies, forecasts.adaptive_anomaly_scores)
    )
    cost = adaptive.total_net_cost.astype(float)
    is_anomaly = adaptive.is_anomaly.astype(bool)
    is_forecast = adaptive.score_source == "forecast"
    assert adaptive[~is_forecast].equals(fixed[~is_forecast])
    assert (
        is_anomaly == ~cost.between(adaptive.lower_bound, adaptive.upper_bound)
    ).all()
    assert is_anomaly[is_forecast].mean() < 0.85 * fixed.is_anomaly[is_forecast].mean()
    p90_cost = cost.where(~is_forecast).groupby("project_id").transform("quantile", 0.9)
    assert is_anomaly[is_forecast & (cost > 2 * p90_cost)].mean() >= 0.8


def test_adaptive_bands_adjust_to_level_shift_in_constant_series(spark, warehouse):
    models_df = training.train_and_store_models(
        warehouse, make_spend_df(spark, {"flat": dict.fromkeys(range(10), 5)})
    )
    new_spend_df = make_spend_df(
        spark, {"flat": dict.fromkeys(range(10, 20), 7.5), "unmodelled": {1: 1}}
    )
    scores_df = forecasting.score_spend(
        models_df, new_spend_df, 0.99, adaptive=True
    ).orderBy(KEY)
    assert [row.is_anomaly for row in scores_df.collect()] == [
        *[True] * 4,
        *[False] * 6,
        None,
    ]


def test_anomaly_metrics_measure_distance_from_crossed_bound(spark, tables):
    metrics = (
        forecasts.model_anomaly_metrics(spark, tables).where("is_anomaly").toPandas()
    )
    crossed_bound = metrics.upper_bound.where(
        metrics.anomaly_direction == "Above", metrics.lower_bound
    )
    assert set(metrics.anomaly_direction) == {"Above", "Below"}
    assert np.allclose(
        metrics.total_net_cost.astype(float) - crossed_bound,
        metrics.absolute_distance_from_threshold,
    )


def test_forecast_beats_naive_baseline_on_holdout_month(spark, tables):
    backtest = forecasts.forecast_backtest(spark, tables).toPandas()
    actual = backtest.actual_cost.astype(float)
    assert backtest.usage_start_date.min() == date(2025, 9, 22)
    assert (actual - backtest.forecast).abs().sum() < (
        actual - backtest.naive_forecast
    ).abs().sum()
    assert actual.between(backtest.lower_bound, backtest.upper_bound).mean() > 0.78


def test_most_forecasts_stay_near_recent_median(chart):
    actuals = chart[chart.actuals_or_forecast == "Actual"].sort_values(
        "usage_start_date"
    )
    costs_by_project = actuals.net_cost.astype(float).groupby(actuals.project_id)
    recent_median = costs_by_project.apply(lambda costs: costs.tail(28).median())[
        costs_by_project.size() >= 60
    ]
    ratios = (
        chart.groupby("project_id").forecasted_net_cost.mean() / recent_median
    ).dropna()
    assert ratios.between(0.65, 1.35).mean() >= 0.5


def test_decomposition_sums_to_series_value_and_matches_chart(spark, tables, chart):
    decomposition = forecasts.explain_forecast(spark, tables).toPandas()
    components = decomposition[
        ["trend", "weekly_season", "spikes_and_dips", "step_changes", "residual"]
    ]
    assert np.allclose(
        components.sum(axis=1, skipna=False),
        decomposition.series_value,
        rtol=0,
        atol=1e-5,
    )

    forecast = decomposition[decomposition.row_type == "forecast"]
    assert (
        forecast.groupby("project_id").size() == 90
    ).all() and not forecast.residual.any()
    joined = forecast.merge(
        chart[chart.actuals_or_forecast == "Forecast"], on=KEY, how="right"
    )
    assert (joined.series_value == joined.forecasted_net_cost).all()
    assert (joined.lower_bound <= joined.prediction_interval_lower_bound).all()
    assert (joined.prediction_interval_upper_bound <= joined.upper_bound).all()


def test_total_forecast_sums_project_forecasts_and_variances(spark, tables, chart):
    total = (
        forecasts.total_forecast(spark, tables).orderBy("usage_start_date").toPandas()
    )
    forecast = chart[chart.actuals_or_forecast == "Forecast"]
    variance = (
        (
            forecast.prediction_interval_upper_bound
            - forecast.prediction_interval_lower_bound
        )
        / 3.92
    ) ** 2
    assert np.allclose(
        total.total_forecasted_cost,
        forecast.groupby("usage_start_date").forecasted_net_cost.sum(),
    )
    assert np.allclose(
        total.total_standard_error**2,
        variance.groupby(forecast.usage_start_date).sum(),
        rtol=1e-4,
    )


def test_handles_inactive_short_and_constant_series(spark, warehouse):
    inactive_costs = dict.fromkeys(range(-70, -60), 500)
    constant_costs = dict.fromkeys(range(22), 0.1)
    costs = {"dead": inactive_costs, "short": {20: 9, 21: 9}, "flat": constant_costs}
    models_df = training.train_and_store_models(warehouse, make_spend_df(spark, costs))

    forecast_df = forecasting.upcoming_forecast(models_df, 0.95, 30)
    assert (
        values(forecast_df, "project_id", "expected_cost", "upper_bound")
        == [("flat", 0.1, 0.1)] * 30
    )

    new_spend_df = make_spend_df(
        spark, {"flat": {21: 0.1, 22: 0.2, 112: 0.2}, "short": {21: 9}}
    )
    scores_df = forecasting.score_spend(models_df, new_spend_df, 0.99).orderBy(KEY)
    assert [
        (row.score_source, row.is_anomaly, row.anomaly_probability)
        for row in scores_df.collect()
    ] == [
        ("history", False, 0),
        ("forecast", True, 1),
        (None, None, None),
        (None, None, None),
    ]


def test_retraining_supersedes_previous_version_and_is_idempotent(spark, warehouse):
    constant_costs = dict.fromkeys(range(-30, -20), 500)
    training.train(
        warehouse.at(noon_utc(october(1))),
        make_spend_df(spark, {"kept": constant_costs, "retired": constant_costs}),
    )
    for _ in range(2):
        training.train(warehouse, make_spend_df(spark, {"kept": constant_costs}))

    is_latest_col = "is_latest_model_version"
    assert values(warehouse.spend_models.read(), "project_id") == ["kept"]
    assert values(warehouse.model_evaluation.read(), "project_id", is_latest_col) == [
        ("kept", False),
        ("kept", True),
        ("retired", False),
    ]
    versions = values(
        warehouse.model_info.read(),
        "created_on",
        is_latest_col,
        F.size("feature_info"),
        "holiday_region",
    )
    assert versions == [(october(1), False, 3, None), (october(23), True, 3, None)]


def test_register_model_version_preserves_history_and_other_models_flags(spark, tables):
    expected_sql = """
        SELECT model_name, date_created, horizon, holiday_region, min_usage_start_date, max_usage_start_date,
               is_latest_model_version AND model_name <> 'project_net_cost_forecast' AS is_latest_model_version
        FROM model_info
        UNION ALL
        SELECT 'project_net_cost_forecast', TIMESTAMPTZ '2025-10-23 12:00:00+00', 90, NULL,
               min(usage_start_date), max(usage_start_date), true
        FROM {{training_input}}
    """
    history = forecasts.register_model_version(spark, tables).toArrow()
    assert_same_rows(history, run_sql(catalogue.resolve_includes(expected_sql), tables))


def test_previous_evaluations_are_unchanged_except_for_latest_flag(spark, tables):
    history_df = forecasts.model_evaluation_history(spark, tables)
    previous_df = history_df.where(~F.col("is_latest_model_version")).drop(
        "is_latest_model_version"
    )
    assert_same_rows(
        previous_df.toArrow(),
        run_sql(
            f"SELECT {', '.join(previous_df.columns)} FROM model_evaluation", tables
        ),
    )

    columns = ("project_id", "aic", "variance", "error_message")
    latest_df = history_df.where(
        F.col("date_created") > DEFAULT_SETTINGS.as_of - timedelta(seconds=1)
    )
    assert values(latest_df, *columns) == values(
        forecasts.train_spend_models(spark, tables), *columns
    )

"""Queries for spend model training, evaluation, forecasting and anomaly scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.operators import anomalies, forecasting, series
from spendloom.operators.model_history import IS_LATEST
from spendloom.plans import alerting, training, views
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot
from spendloom.session import materialize, run_concurrently


def _train_and_store_models(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    snapshot = Snapshot(spark, folder, settings)
    return training.train_and_store_models(
        snapshot.new_warehouse(), snapshot.training_series()
    )


def _compute_model_scores(
    snapshot: Snapshot, trained_through: date | None, adaptive: bool = False
) -> DataFrame:
    settings = snapshot.settings
    cutoff = trained_through or settings.local_today.replace(day=1) - timedelta(days=1)
    spend_df = materialize(snapshot.project_spend())
    training_df = series.training_series(spend_df, settings).where(
        F.col(series.DAY) <= cutoff
    )
    models_df = training.train_and_store_models(snapshot.new_warehouse(), training_df)
    return forecasting.score_spend(
        models_df, spend_df, settings.model.anomaly_level, adaptive
    )


def eligible_projects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the projects with enough spend in the past year to be modelled, and their net cost for that period."""
    return series.eligible_projects(
        Snapshot(spark, folder, settings).costs(settings.first_spend_day), settings
    )


def training_input(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return finalized daily spend for the projects eligible for modelling."""
    return series.training_input(
        Snapshot(spark, folder, settings).project_spend(), settings
    )


def feature_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return summary statistics for the model's three input columns."""
    return series.feature_profile(Snapshot(spark, folder, settings).training_series())


def train_spend_models(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and store one ARIMA model per project, and return a summary of each fit."""
    return forecasting.fit_report(_train_and_store_models(spark, folder, settings))


def register_model_version(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train models and return the input version history with this run added as the latest for its model name."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    training.import_history(warehouse.model_info, snapshot.table("model_info"))
    training.register_version(
        warehouse, *training.train_with_timing(warehouse, snapshot.project_spend())
    )
    training_range_columns = ("min_usage_start_date", "max_usage_start_date")
    history_df = warehouse.model_info.read()
    return history_df.select(
        "model_name",
        "date_created",
        "horizon",
        "holiday_region",
        *training_range_columns,
        IS_LATEST,
    )


def model_evaluation_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train models and return the input evaluation history with each project's new fit statistics appended."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    training.import_history(
        warehouse.model_evaluation, snapshot.table("model_evaluation")
    )
    training.record_evaluation(
        warehouse,
        training.train_and_store_models(warehouse, snapshot.training_series()),
    )
    history_df = warehouse.model_evaluation.read()
    return history_df.select(
        "model_name",
        "date_created",
        "project_id",
        "aic",
        "variance",
        "error_message",
        IS_LATEST,
    )


def detect_anomalies(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    trained_through: date | None = None,
) -> DataFrame:
    """Score each project-day with models trained through ``trained_through`` (default: end of the previous month)."""
    return _compute_model_scores(
        Snapshot(spark, folder, settings), trained_through
    ).drop("project_name")


def adaptive_anomaly_scores(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    trained_through: date | None = None,
) -> DataFrame:
    """Score like `detect_anomalies`, but update the bounds daily so that a level shift is not flagged for weeks."""
    return _compute_model_scores(
        Snapshot(spark, folder, settings), trained_through, adaptive=True
    ).drop("project_name")


def model_anomaly_metrics(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    trained_through: date | None = None,
) -> DataFrame:
    """Return the size and direction of the deviation from the model's bounds for each row of `detect_anomalies`."""
    return anomalies.anomaly_metrics(
        _compute_model_scores(Snapshot(spark, folder, settings), trained_through)
    )


def actuals_and_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each project's actual spend, followed by its forecast and prediction interval."""
    models_df = _train_and_store_models(spark, folder, settings)
    return forecasting.actuals_and_forecast(
        models_df, settings.model.report_level, settings.model.report_horizon
    )


def explain_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each project's history and forecast into trend, weekly seasonality, spikes, level shifts and residual."""
    return forecasting.explain(
        _train_and_store_models(spark, folder, settings), settings.model.anomaly_level
    )


def total_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the project forecasts by day, with a combined prediction interval."""
    models_df = _train_and_store_models(spark, folder, settings)
    return forecasting.total_forecast(
        models_df, settings.model.report_level, settings.model.report_horizon
    )


def forecast_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out the last ``report_horizon`` days and compare their actual costs with model and naive forecasts."""
    horizon = settings.model.report_horizon
    cutoff = settings.training_days[1] - timedelta(days=horizon)
    series_df = materialize(Snapshot(spark, folder, settings).training_series())
    models_df = materialize(
        forecasting.fit_models(series_df.where(F.col(series.DAY) <= cutoff), horizon)
    )
    return forecasting.backtest(
        models_df, series_df, cutoff, settings.model.report_level
    )


def monthly_model_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrain, register the model version, publish the four model views, and return them joined by project-day."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    run_concurrently(
        spark,
        lambda: warehouse.project_daily_spend.overwrite(snapshot.project_spend()),
        lambda: training.import_history(
            warehouse.model_info, snapshot.table("model_info")
        ),
        lambda: training.import_history(
            warehouse.model_evaluation, snapshot.table("model_evaluation")
        ),
        lambda: alerting.import_alert_log(warehouse, snapshot.table("alert_log")),
        lambda: warehouse.threshold_settings.create(
            snapshot.table("threshold_settings")
        ),
        lambda: warehouse.project_owners.create(snapshot.table("project_owners")),
    )
    training.train(warehouse, warehouse.project_daily_spend.read())
    view_dfs = {
        name: spark.table(published_name)
        for name, published_name in views.publish_model_views(warehouse).items()
    }

    join_keys = series.PROJECT_DAY
    metric_columns = [series.COST, "lower_bound", "upper_bound", anomalies.DIRECTION]
    forecast_keys_df = view_dfs[views.FORECAST_VIEW].select(
        *join_keys, F.lit(True).alias("in_forecast_view")
    )
    unalerted_keys_df = (
        view_dfs[views.UNALERTED_VIEW]
        .withColumnRenamed("anomaly_date", series.DAY)
        .select(join_keys)
        .distinct()
    )
    return (
        view_dfs[views.EXPLANATION_VIEW]
        .select(*join_keys, "row_type", "actual_cost", "series_value")
        .join(forecast_keys_df, join_keys, "left")
        .join(
            view_dfs[views.METRICS_VIEW].select(*join_keys, *metric_columns),
            join_keys,
            "left",
        )
        .join(
            unalerted_keys_df.withColumn("is_unalerted", F.lit(True)), join_keys, "left"
        )
        .fillna(False, ["in_forecast_view", "is_unalerted"])
    )

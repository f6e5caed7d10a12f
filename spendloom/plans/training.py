"""The monthly training run: fit the spend models, store them and record the new version."""

from __future__ import annotations

import time
from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import local_day
from spendloom.operators import forecasting, model_history
from spendloom.operators.model_history import IS_LATEST, ModelVersion
from spendloom.operators.series import training_series
from spendloom.plans.warehouse import Warehouse
from spendloom.session import run_concurrently
from spendloom.sources.tables import Table


def train_and_store_models(warehouse: Warehouse, series_df: DataFrame) -> DataFrame:
    """Fit one model per series, overwrite the stored models and read them back."""
    warehouse.spend_models.overwrite(
        forecasting.fit_models(series_df, warehouse.settings.model.horizon)
    )
    return warehouse.spend_models.read()


def _with_creation_date(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("created_on", local_day("date_created", "UTC"))


def import_history(table: Table, history_df: DataFrame) -> None:
    """Create a version history table from an earlier deployment's rows, unless it already exists."""
    table.create(_with_creation_date(history_df))


def _append_version(
    table: Table, version: ModelVersion, records_df: DataFrame, superseded: Column
) -> None:
    """Upsert ``records_df``, rewriting only its own partition and those where the latest flag must be cleared."""
    superseded_days = (
        table.read()
        .where(superseded & F.col(IS_LATEST))
        .agg(F.collect_set("created_on"))
        .first()[0]
    )
    table.update(
        lambda df: model_history.upsert_version(
            df, version, _with_creation_date(records_df), superseded
        ),
        created_on={*superseded_days, version.created.astimezone(UTC).date()},
    )


def _get_model_version(warehouse: Warehouse) -> ModelVersion:
    return ModelVersion(warehouse.settings.model.name, warehouse.settings.as_of)


def register_version(
    warehouse: Warehouse, models_df: DataFrame, duration_ms: int
) -> None:
    """Record the run that produced ``models_df`` as the latest version for its model name."""
    version = _get_model_version(warehouse)
    record_df = model_history.build_version_record(
        version,
        forecasting.get_training_series(models_df),
        warehouse.settings.model.horizon,
        warehouse.root,
        duration_ms,
    )
    _append_version(
        warehouse.model_info, version, record_df, superseded=version.has_same_name()
    )


def record_evaluation(warehouse: Warehouse, models_df: DataFrame) -> None:
    """Record the fit statistics of ``models_df`` as the latest, also superseding projects no longer modelled."""
    version = _get_model_version(warehouse)
    records_df = model_history.build_evaluation_records(version, models_df)
    _append_version(
        warehouse.model_evaluation, version, records_df, superseded=F.lit(True)
    )


def train_with_timing(
    warehouse: Warehouse, spend_df: DataFrame
) -> tuple[DataFrame, int]:
    """Run `train_and_store_models` on the training window of ``spend_df``. Returns the models and duration in ms."""
    start_time = time.monotonic()
    models_df = train_and_store_models(
        warehouse, training_series(spend_df, warehouse.settings)
    )
    return models_df, int((time.monotonic() - start_time) * 1000)


def train(warehouse: Warehouse, spend_df: DataFrame) -> DataFrame:
    """Run the full training pipeline on the daily spend per project. Returns the stored models."""
    models_df, duration_ms = train_with_timing(warehouse, spend_df)
    model_settings = warehouse.settings.model
    forecast_df = forecasting.actuals_and_forecast(
        models_df, model_settings.report_level, model_settings.report_horizon
    )
    run_concurrently(
        warehouse.spark,
        lambda: register_version(warehouse, models_df, duration_ms),
        lambda: record_evaluation(warehouse, models_df),
        lambda: warehouse.spend_forecast.overwrite(forecast_df),
        lambda: warehouse.modelled_days.overwrite(
            forecasting.explain(models_df, model_settings.anomaly_level)
        ),
    )
    return models_df

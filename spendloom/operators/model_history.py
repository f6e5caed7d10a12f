"""Maintain the version history of trained models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.series import DAY, feature_profile
from spendloom.sources import schemas

MODEL_TYPE = "AUTO_ARIMA"
IS_LATEST = "is_latest_model_version"


@dataclass(frozen=True)
class ModelVersion:
    """A model name and creation time, which together identify one training run."""

    name: str
    created: datetime

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this version's model name and creation time to ``df``, and flag the rows as latest."""
        return df.withColumns(
            {
                "model_name": F.lit(self.name),
                "date_created": F.lit(self.created),
                IS_LATEST: F.lit(True),
            }
        )

    def has_same_name(self) -> Column:
        return F.col("model_name") == self.name

    def is_this(self) -> Column:
        return self.has_same_name() & (F.col("date_created") == F.lit(self.created))


def build_version_record(
    version: ModelVersion,
    series_df: DataFrame,
    horizon: int,
    dataset: str,
    duration_ms: int,
) -> DataFrame:
    """Build a version's metadata row with its settings, training date range and feature profile."""
    profile_df = feature_profile(series_df)
    date_range_df = series_df.agg(
        F.min(DAY).alias("min_usage_start_date"),
        F.max(DAY).alias("max_usage_start_date"),
    )
    metadata_cols = {
        "model_type": F.lit(MODEL_TYPE),
        "horizon": F.lit(horizon).cast("long"),
        "holiday_region": F.lit(None).cast("string"),
        "dataset": F.lit(dataset),
        "duration_ms": F.lit(duration_ms).cast("long"),
        "feature_info": profile_df.agg(
            F.sort_array(F.collect_list(F.struct(*profile_df.columns)))
        ).scalar(),
    }
    return version.stamp(date_range_df.withColumns(metadata_cols)).select(
        schemas.column_names(schemas.MODEL_INFO)
    )


def build_evaluation_records(version: ModelVersion, models_df: DataFrame) -> DataFrame:
    """Return a version's coefficients and fit statistics, one row per project, including failed fits."""
    return version.stamp(models_df).select(
        schemas.column_names(schemas.MODEL_EVALUATION)
    )


def upsert_version(
    history_df: DataFrame,
    version: ModelVersion,
    updates_df: DataFrame,
    is_superseded: Column,
) -> DataFrame:
    """Replace any rows for ``version`` with ``updates_df`` and clear the latest flag on superseded rows."""
    other_versions_df = history_df.where(~version.is_this())
    return other_versions_df.withColumn(
        IS_LATEST, F.col(IS_LATEST) & ~is_superseded
    ).unionByName(updates_df)

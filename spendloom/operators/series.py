"""Build per-project daily spend time series and select model training data.

A series has one row per day, so the size of a project's window partition or group is bounded by the
date range, regardless of how much the project spends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.functions.money import totals
from spendloom.operators.ranking import with_rank

PROJECT = "project_id"
DAY = "usage_start_date"
COST = "total_net_cost"
PROJECT_DAY = [PROJECT, DAY]


def project_days(spend_df: DataFrame) -> DataFrame:
    """Aggregate spend to one row per non-null project ID and date, summing across a renamed project's names.

    The result is partitioned by project, so downstream windows and aggregations can reuse the partitioning.
    """
    return (
        spend_df.where(F.col(PROJECT).isNotNull())
        .repartition(PROJECT)
        .groupBy(PROJECT_DAY)
        .agg(F.max("project_name").alias("project_name"), *totals(COST))
    )


def _eligibility_spend(settings: Settings) -> Column:
    return F.sum(F.when(F.col(DAY) >= settings.first_eligibility_day, F.col(COST)))


def eligible_projects(spend_df: DataFrame, settings: Settings) -> DataFrame:
    """Return projects whose spend in the past year exceeds the modeling threshold, along with that spend."""
    return (
        spend_df.where(F.col(PROJECT).isNotNull())
        .groupBy(PROJECT)
        .agg(_eligibility_spend(settings).alias(COST))
        .where(F.col(COST) > settings.model.min_spend)
    )


def with_training_flag(spend_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``is_training``, which is true for `eligible_projects` on the settled dates in the training window."""
    is_eligible = (
        _eligibility_spend(settings).over(Window.partitionBy(PROJECT))
        > settings.model.min_spend
    )
    project_spend_df = spend_df.where(F.col(PROJECT).isNotNull())
    return project_spend_df.withColumn(
        "is_training", is_eligible & F.col(DAY).between(*settings.training_days)
    )


def training_input(spend_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows of ``spend_df`` used for model training."""
    return (
        with_training_flag(spend_df, settings)
        .where("is_training")
        .select(DAY, PROJECT, "project_name", COST)
    )


def training_series(spend_df: DataFrame, settings: Settings) -> DataFrame:
    """Return `training_input` aggregated to one row per project and date."""
    return training_input(project_days(spend_df), settings).select(PROJECT, DAY, COST)


def feature_profile(series_df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics for each of the model's three input columns.

    The exact median uses a distributed ranking, because Spark's built-in median collects all values in one task.
    """
    ranked_df = with_rank(
        series_df, [], [F.asc(COST), F.asc(PROJECT), F.asc(DAY)], "position"
    )
    cost = F.col(COST).cast("double")
    is_median_row = F.abs(2 * F.col("position") - F.col("row_count") - 1) <= 1

    def build_profile(col_name: str, **stats: Column) -> Column:
        stat_types = {
            "min": "double",
            "max": "double",
            "median": "double",
            "stddev": "double",
            "category_count": "long",
        }
        return F.struct(
            F.lit(col_name).alias("input"),
            *[
                stats.get(stat, F.lit(None)).cast(data_type).alias(stat)
                for stat, data_type in stat_types.items()
            ],
            F.count_if(F.col(col_name).isNull()).alias("null_count"),
        )

    profiles = F.array(
        build_profile(DAY, category_count=F.count_distinct(DAY)),
        build_profile(PROJECT, category_count=F.count_distinct(PROJECT)),
        build_profile(
            COST,
            min=F.min(cost),
            max=F.max(cost),
            median=F.avg(F.when(is_median_row, cost)),
            stddev=F.stddev_samp(cost),
        ),
    )
    with_count_df = ranked_df.withColumn(
        "row_count", ranked_df.agg(F.count("*")).scalar()
    )
    return with_count_df.agg(profiles.alias("profiles")).select(F.inline("profiles"))

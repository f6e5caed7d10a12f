"""Select the anomalies to alert on from scored project-days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.config import AlertSettings, Settings
from spendloom.functions.money import format_percent, format_plain_dollars
from spendloom.functions.normal import BOUND_DECIMALS
from spendloom.operators import alert_log
from spendloom.operators.series import COST, DAY, PROJECT, PROJECT_DAY
from spendloom.session import materialize, disable_broadcast

DISTANCE = "absolute_distance_from_threshold"
RATIO = "absolute_percent_from_threshold"
DIRECTION = "anomaly_direction"
UNKNOWN_OWNER = "Owner Unknown"

# The anomaly fields passed to the alert handler.
ALERT_FIELDS = (
    PROJECT,
    "project_name",
    "anomaly_date",
    DISTANCE,
    RATIO,
    COST,
    DIRECTION,
    "forecast_upper_bound",
    "forecast_lower_bound",
    "owner",
    "slack_recipient_list",
)


def is_outside_band() -> Column:
    """Return whether the cost is strictly outside its forecast bounds, or null if the bounds are missing."""
    return (
        ~F.col(COST).cast("double").between(F.col("lower_bound"), F.col("upper_bound"))
    )


def distance_from(bound: Column) -> Column:
    """Return cost minus ``bound``, rounded so that floating-point error does not affect threshold comparisons."""
    return F.round(F.col(COST).cast("double") - bound, BOUND_DECIMALS)


def anomaly_metrics(scores: DataFrame) -> DataFrame:
    """Compute each anomaly's distance from the bound it crossed. The distance is negative below the lower bound."""
    is_anomaly = F.col("is_anomaly")
    is_above = F.col(COST).cast("double") > F.col("upper_bound")
    crossed_bound = F.when(is_anomaly & is_above, F.col("upper_bound")).when(
        is_anomaly, F.col("lower_bound")
    )
    return scores.select(
        *PROJECT_DAY,
        "project_name",
        COST,
        "lower_bound",
        "upper_bound",
        is_anomaly,
        distance_from(crossed_bound).alias(DISTANCE),
        F.abs(F.try_divide(distance_from(crossed_bound), crossed_bound)).alias(RATIO),
        F.when(is_anomaly & is_above, "Above")
        .when(is_anomaly, "Below")
        .alias(DIRECTION),
    )


def filter_increases(
    metrics: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return the anomalies above their upper bound, optionally limited to an inclusive ``date_range``."""
    increases = metrics.where(F.col(DIRECTION) == "Above")
    return (
        increases
        if date_range is None
        else increases.where(F.col(DAY).between(*date_range))
    )


def _resolve_overrides(overrides: DataFrame, calendar: Column) -> DataFrame:
    """Return the latest applicable override for each project and day in ``calendar``, an array of dates.

    A range join would be skewed: one task would pair every day with every override of a frequently
    edited project. Instead, overrides are deduplicated to the latest per project and period, which
    also distributes them across tasks, and each period is then exploded into its days.
    """
    start = F.col("setting_start_date")
    end = F.col("setting_end_date")
    override = F.struct(
        "setting_creation_timestamp",
        "absolute_delta_threshold",
        "absolute_percent_threshold",
        "max_cost_threshold",
    )
    effective_dates = F.filter(
        "calendar", lambda day: (start <= day) & (end.isNull() | (day <= end))
    )
    return (
        overrides.groupBy(PROJECT, start, end)
        .agg(F.max(override).alias("override"))
        .withColumn("calendar", calendar)
        .select(PROJECT, F.explode(effective_dates).alias(DAY), "override")
        .groupBy(PROJECT_DAY)
        .agg(F.max("override").alias("override"))
    )


def with_thresholds(
    df: DataFrame,
    overrides: DataFrame,
    defaults: AlertSettings,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Add the effective thresholds for each row's project and day.

    Only the latest applicable override is used: its null fields fall back to ``defaults``, never to an
    older override. ``date_range`` must cover every row of ``df``; if it is omitted, ``df`` is
    materialized first to determine its dates.
    """
    if date_range is None:
        df = materialize(df)
        calendar = df.agg(F.collect_set(DAY)).scalar()
    else:
        calendar = F.sequence(*map(F.lit, date_range))
    effective_overrides = disable_broadcast(_resolve_overrides(overrides, calendar))
    thresholds = {
        "delta_threshold": F.coalesce(
            "override.absolute_delta_threshold", F.lit(defaults.delta_threshold)
        ),
        "percent_threshold": F.coalesce(
            "override.absolute_percent_threshold", F.lit(defaults.percent_threshold)
        ),
        "max_cost_threshold": F.col("override.max_cost_threshold"),
        "has_override": F.col("override").isNotNull(),
    }
    return (
        df.join(effective_overrides, PROJECT_DAY, "left")
        .withColumns(thresholds)
        .drop("override")
    )


def filter_significant_increases(
    metrics: DataFrame,
    overrides: DataFrame,
    defaults: AlertSettings,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Return the `filter_increases` rows that pass the dollar, percentage and, if set, total cost thresholds."""
    cost_floor = F.col("max_cost_threshold")
    return with_thresholds(
        filter_increases(metrics, date_range), overrides, defaults, date_range
    ).where(
        (F.col(DISTANCE) > F.col("delta_threshold"))
        & (F.col(RATIO) >= F.col("percent_threshold"))
        & (cost_floor.isNull() | (F.col(COST) > cost_floor))
    )


def with_owners(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Join project owners, repeating each row once per distinct owner."""
    owner = F.coalesce("owner", F.lit(UNKNOWN_OWNER))
    owner_lookup = owners.select(PROJECT, owner.alias("owner")).distinct()
    return df.join(owner_lookup, PROJECT, "left").withColumn("owner", owner)


def eligible_anomalies(
    metrics: DataFrame,
    overrides: DataFrame,
    owners: DataFrame,
    log: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per recent significant increase and owner, with its latest alert log status."""
    date_range = settings.alert_days
    latest_status = alert_log.get_latest_status(
        log.where(F.col(DAY).between(*date_range))
    )
    anomalies = filter_significant_increases(
        metrics, overrides, settings.alerts, date_range
    ).join(latest_status, PROJECT_DAY, "left")
    return (
        with_owners(anomalies, owners)
        .withColumnsRenamed(
            {
                DAY: "anomaly_date",
                "upper_bound": "forecast_upper_bound",
                "lower_bound": "forecast_lower_bound",
            }
        )
        .withColumn("slack_recipient_list", F.lit(settings.alerts.recipient))
        .select(
            *ALERT_FIELDS,
            F.col("alert_suppressed").alias("alert_log_alert_suppressed"),
            F.col("slack_alert_success").alias("alert_log_slack_alert_success"),
            "alert_log_timestamp",
        )
    )


def filter_unalerted(anomalies: DataFrame) -> DataFrame:
    """Return the `eligible_anomalies` that were never logged or whose last send failed."""
    last_send_failed = alert_log.send_failed(
        F.col("alert_log_slack_alert_success"), F.col("alert_log_alert_suppressed")
    )
    return anomalies.where(
        F.col("alert_log_timestamp").isNull() | last_send_failed
    ).select(*ALERT_FIELDS)


def distance_histogram(
    anomalies: DataFrame, bucket_width: int = 50, num_buckets: int = 10
) -> DataFrame:
    """Count anomalies per distance bucket. The last includes its upper edge; an overflow bucket holds the rest."""
    distance = F.col(DISTANCE)
    bucket = F.col("bucket")
    max_distance = bucket_width * num_buckets
    bucket_id = F.when(
        distance.between(0, max_distance),
        F.least(F.floor(distance / bucket_width) + 1, F.lit(num_buckets)),
    )
    upper_edge = F.when(bucket == num_buckets, max_distance).otherwise(
        bucket * bucket_width - 1
    )
    label = F.when(
        bucket <= num_buckets,
        F.format_string("$%d-%d", (bucket - 1) * bucket_width, upper_edge),
    )
    return (
        anomalies.groupBy(bucket_id.otherwise(num_buckets + 1).alias("bucket"))
        .agg(
            F.count("*").alias("count_anomalies"),
            F.avg(distance).alias("mean_distance"),
            F.avg(RATIO).alias("mean_ratio"),
        )
        .withColumn("distance_bucket", label.otherwise(f"Over ${max_distance}"))
    )


def threshold_tuning(histogram: DataFrame) -> DataFrame:
    """Count the alerts that a threshold at each `distance_histogram` bucket would raise.

    The histogram has few rows, so an unpartitioned window is safe.
    """
    return histogram.select(
        F.format_string("%02d", "bucket").alias("bucket_order"),
        "distance_bucket",
        "count_anomalies",
        F.sum("count_anomalies")
        .over(Window.orderBy(F.desc("bucket")))
        .alias("cumulative_anomalies"),
        format_plain_dollars(F.col("mean_distance")).alias("avg_distance"),
        format_percent(F.col("mean_ratio"), 2).alias("avg_percent"),
    )

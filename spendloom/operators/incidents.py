"""Sessionize repeated anomalies into incidents, so that each incident triggers only one alert.

Anomalies for the same project and service share an incident as long as each is within a few days of
the previous one. Inputs have one row per day, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.config import AlertSettings
from spendloom.functions.dates import utc_midnight
from spendloom.operators import alert_log
from spendloom.sources.schemas import LOGGED_AMOUNT_TYPE

INCIDENT_GROUP_KEY = ["project_id", "most_likely_service"]
INCIDENT_SCHEMA = f"""
    project_id string, most_likely_service string, first_day date, last_day date,
    days array<date>, log_rows bigint, sent_rows bigint, peak_cost {LOGGED_AMOUNT_TYPE}, last_load string
"""

# Sort order for entries on the same day.
_FROM_LOG, _HANDLED_EARLIER, _NEW = range(3)


def new_incident_id(first_day_column: str) -> Column:
    """Build an incident ID of the form ``project~YYYY-MM-DD~service``."""
    return F.concat_ws(
        "~", "project_id", F.col(first_day_column).cast("string"), "most_likely_service"
    )


def history(
    log: DataFrame, settings: AlertSettings, handled_alerts: DataFrame | None = None
) -> DataFrame:
    """Return the past entries whose incidents a new anomaly can continue.

    These are the latest ``log`` row per project-day, plus all log rows of ``handled_alerts`` from earlier
    in the same request stream. With ``retry_failed``, a failed send is excluded so it cannot suppress its own retry.
    """

    def to_entries(df: DataFrame, order: int) -> DataFrame:
        return df.where(F.col("most_likely_service").isNotNull()).select(
            *INCIDENT_GROUP_KEY,
            F.col("usage_start_date").alias("anomaly_date"),
            "anomaly_id",
            F.lit(order).alias("order"),
        )

    latest_status = alert_log.get_latest_status(log)
    log_entries = to_entries(
        latest_status.where("handled") if settings.retry_failed else latest_status,
        _FROM_LOG,
    )
    if handled_alerts is None:
        return log_entries

    join_keys = ["project_id", "usage_start_date"]
    earlier_alerts = handled_alerts.groupBy(
        *join_keys, "most_likely_service", "anomaly_id"
    ).agg(F.max("alert_log_timestamp").alias("at"))
    if settings.retry_failed:
        failures = latest_status.where(~F.col("handled")).select(
            *join_keys, F.col("alert_log_timestamp").alias("failed_at")
        )
        earlier_alerts = earlier_alerts.join(failures, join_keys, "left").where(
            "failed_at IS NULL OR failed_at <= at"
        )
    return log_entries.unionByName(to_entries(earlier_alerts, _HANDLED_EARLIER))


def assign_incidents(
    anomalies: DataFrame, past_entries: DataFrame, gap_days: int, chained: bool = True
) -> DataFrame:
    """Add ``anomaly_id`` and ``opens_incident`` to ``anomalies``, which has one row per project and date.

    An anomaly inherits the ID of the latest entry at most ``gap_days`` before it, and otherwise opens
    an incident. The entries are the `history` rows in ``past_entries`` and, if ``chained``, the earlier
    anomalies themselves, which is equivalent to handling and logging them sequentially.
    """
    is_new = F.col("order") == _NEW
    group_window = Window.partitionBy(INCIDENT_GROUP_KEY).orderBy(
        "anomaly_date", "order"
    )
    entry = F.struct("anomaly_date", "anomaly_id", is_new.alias("is_new"))
    previous_entry = F.last(
        entry if chained else F.when(~is_new, entry), ignorenulls=True
    ).over(group_window.rowsBetween(Window.unboundedPreceding, -1))
    continues_incident = (
        F.datediff("anomaly_date", "previous.anomaly_date") <= gap_days
    ) & (F.col("previous.is_new") | F.col("previous.anomaly_id").isNotNull())
    # Null only when an anomaly continues another new anomaly, in which case the ID is forward-filled.
    known_id = F.when(
        F.col("opens_incident"), new_incident_id("anomaly_date")
    ).otherwise(F.col("previous.anomaly_id"))
    filled_id = F.last(known_id, ignorenulls=True).over(
        group_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        anomalies.withColumn("order", F.lit(_NEW))
        .unionByName(past_entries, allowMissingColumns=True)
        .withColumn("previous", previous_entry)
        .where(is_new)
        .withColumn("opens_incident", ~F.coalesce(continues_incident, F.lit(False)))
        .select(*anomalies.columns, filled_id.alias("anomaly_id"), "opens_incident")
    )


def _incident_window(date_column: str, gap_days: int) -> Column:
    # Pad by 12 hours so a gap of exactly `gap_days` stays in the session and one more day starts a new session.
    return F.session_window(utc_midnight(date_column), f"{gap_days * 24 + 12} hours")


def replay_incidents(anomalies: DataFrame, gap_days: int) -> DataFrame:
    """Rebuild incidents from attributed ``anomalies`` alone, ignoring the alert log."""
    return (
        anomalies.groupBy(
            *INCIDENT_GROUP_KEY, _incident_window("anomaly_date", gap_days)
        )
        .agg(
            F.min("anomaly_date").alias("first_day"),
            F.max("anomaly_date").alias("last_day"),
            F.count("*").alias("anomalies"),
            F.sum("absolute_distance_from_threshold").alias("total_overspend"),
        )
        .withColumn("anomaly_id", new_incident_id("first_day"))
        .select(
            *INCIDENT_GROUP_KEY,
            "first_day",
            "last_day",
            "anomaly_id",
            "anomalies",
            "total_overspend",
        )
    )


def log_to_daily_incidents(log: DataFrame, load_id: str) -> DataFrame:
    """Aggregate alert log rows into single-day incidents, ignoring their stored IDs."""
    day = F.col("usage_start_date")
    return (
        log.where(F.col("most_likely_service").isNotNull() & day.isNotNull())
        .groupBy(*INCIDENT_GROUP_KEY, day.alias("first_day"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if("slack_alert_success").alias("sent_rows"),
            F.max("actual_cost").alias("peak_cost"),
        )
        .withColumns(
            {
                "last_day": F.col("first_day"),
                "days": F.array("first_day"),
                "last_load": F.lit(load_id),
            }
        )
    )


def merge_incidents(
    existing: DataFrame, incoming: DataFrame, gap_days: int
) -> DataFrame:
    """Merge ``existing`` incidents and new `log_to_daily_incidents` rows that overlap or are within ``gap_days``.

    An incident's ``last_load`` is the latest load merged into it. Incoming rows from that load or earlier are already
    included and are skipped, which makes the merge idempotent.
    """
    group_window = Window.partitionBy(INCIDENT_GROUP_KEY).orderBy("first_day")
    incident_window = Window.partitionBy(*INCIDENT_GROUP_KEY, "number")
    previous_max_day = F.max("last_day").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_id = F.substring_index("last_load", "-", -1).cast("long")
    is_existing = F.col("is_known")
    return (
        existing.withColumn("is_known", F.lit(True))
        .unionByName(incoming.withColumn("is_known", F.lit(False)))
        .withColumn("opens", F.datediff("first_day", previous_max_day) > gap_days)
        .withColumn("number", F.count_if("opens").over(group_window))
        .withColumn(
            "merged_through",
            F.max(F.when(is_existing, batch_id).otherwise(-1)).over(incident_window),
        )
        .where(is_existing | (batch_id > F.col("merged_through")))
        .groupBy(*INCIDENT_GROUP_KEY, "number")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            *[F.sum(name).alias(name) for name in ("log_rows", "sent_rows")],
            F.max("peak_cost").alias("peak_cost"),
            F.max_by("last_load", batch_id).alias("last_load"),
        )
        .drop("number")
    )


def split_affected_incidents(
    existing: DataFrame, incoming: DataFrame, gap_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` incidents into those affected by incoming `log_to_daily_incidents` rows and the rest."""
    incoming_days = incoming.select(
        F.struct(*INCIDENT_GROUP_KEY).alias("subject"), F.col("first_day").alias("day")
    )
    is_within_gap = F.col("day").between(
        F.date_sub("first_day", gap_days), F.date_add("last_day", gap_days)
    )
    join_condition = (F.struct(*INCIDENT_GROUP_KEY) == F.col("subject")) & is_within_gap
    return existing.join(incoming_days, join_condition, "left_semi"), existing.join(
        incoming_days, join_condition, "left_anti"
    )


def published(incidents: DataFrame) -> DataFrame:
    """Select the published incident columns, dropping internal ones."""
    anomaly_days = F.size("days").cast("long").alias("anomaly_days")
    return incidents.select(
        *INCIDENT_GROUP_KEY,
        "first_day",
        "last_day",
        anomaly_days,
        "log_rows",
        "sent_rows",
        "peak_cost",
    )

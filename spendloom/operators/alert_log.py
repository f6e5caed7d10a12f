"""Query the current state of the append-only alert log and build new rows to append."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.sources.schemas import LOGGED_AMOUNT_TYPE

# Alert request statuses. Only the first two are logged.
SENT = "sent"
SUPPRESSED = "suppressed"
ERROR = "error"
SKIPPED = "skipped"

PROJECT_DAY = ["project_id", "usage_start_date"]

# The message key, and the delivery statuses derived from receipts.
MESSAGE_KEY = ["anomaly_id", "alert_log_timestamp"]
DELIVERED = "delivered"
UNDELIVERED = "failed"
UNCONFIRMED = "unconfirmed"

SUPPRESSED_ADVICE = "N/A (Suppressed)"

# Maps each amount column in the log to its source alert field. Values are rounded to four decimals.
LOGGED_AMOUNTS = {
    "expected_spend": "forecast_upper_bound",
    "actual_cost": "total_net_cost",
    "absolute_distance_from_threshold": "absolute_distance_from_threshold",
    "absolute_percent_from_threshold": "absolute_percent_from_threshold",
}


def send_failed(delivered: Column, suppressed: Column) -> Column:
    """Return whether a log row records a failed send: both flags must be false, not null."""
    return delivered.eqNullSafe(False) & suppressed.eqNullSafe(False)


def get_latest_status(log: DataFrame) -> DataFrame:
    """Return the latest log row per project-day, marked as ``handled`` unless it records a failed send."""
    latest_row = F.max(
        F.struct(
            "alert_log_timestamp",
            "alert_suppressed",
            "slack_alert_success",
            "anomaly_id",
            "most_likely_service",
        )
    )
    return (
        log.groupBy("project_id", "usage_start_date")
        .agg(latest_row.alias("newest"), F.count("*").alias("log_rows"))
        .select(
            "project_id",
            "usage_start_date",
            "newest.alert_log_timestamp",
            "newest.slack_alert_success",
            "newest.alert_suppressed",
            "newest.anomaly_id",
            "newest.most_likely_service",
            (
                ~send_failed(
                    F.col("newest.slack_alert_success"),
                    F.col("newest.alert_suppressed"),
                )
            ).alias("handled"),
            "log_rows",
        )
    )


def logged_advice() -> Column:
    """Return the recommendation to log: the advice for sent alerts, otherwise a placeholder."""
    return (
        F.when(F.col("status") == SENT, F.col("advice"))
        .otherwise(SUPPRESSED_ADVICE)
        .alias("ai_recommendation")
    )


def log_rows(
    outcomes: DataFrame, logged_at: datetime, *passthrough_columns: str
) -> DataFrame:
    """Build one log row per sent or suppressed alert, appending any ``passthrough_columns`` from ``outcomes``."""
    is_sent = F.col("status") == SENT
    return outcomes.where(F.col("status").isin(SENT, SUPPRESSED)).select(
        F.lit(logged_at).alias("alert_log_timestamp"),
        "project_id",
        F.col("anomaly_date").alias("usage_start_date"),
        "owner",
        "slack_recipient_list",
        F.lit(False).alias("email_alert_success"),
        is_sent.alias("slack_alert_success"),
        (~is_sent).alias("alert_suppressed"),
        *[
            F.bround(field, 4).try_cast(LOGGED_AMOUNT_TYPE).alias(name)
            for name, field in LOGGED_AMOUNTS.items()
        ],
        "anomaly_id",
        "most_likely_service",
        logged_advice(),
        *passthrough_columns,
    )


def _resolve_delivery_status(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts per message. One successful receipt overrides any failures, regardless of order."""
    return receipts.groupBy(MESSAGE_KEY).agg(F.max("delivered").alias("delivered"))


def get_undelivered_keys(receipts: DataFrame) -> DataFrame:
    """Return the keys of the messages that ``receipts`` report as undelivered."""
    return (
        _resolve_delivery_status(receipts)
        .where(~F.col("delivered"))
        .select(MESSAGE_KEY)
        .dropna()
    )


def with_delivery_status(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add a ``delivery`` status column derived from each message's ``receipts``."""
    status = (
        F.when(F.col("delivered"), DELIVERED)
        .when(~F.col("delivered"), UNDELIVERED)
        .otherwise(UNCONFIRMED)
    )
    return messages.join(
        _resolve_delivery_status(receipts), MESSAGE_KEY, "left"
    ).select(*messages.columns, status.alias("delivery"))


def get_latest_messages(log: DataFrame) -> DataFrame:
    """Return the latest sent row per project-day, unless a later log row supersedes it.

    A suppressed row with the same timestamp does not supersede it.
    """
    logged_at = F.col("alert_log_timestamp")
    is_sent = F.col("slack_alert_success") & ~F.col("alert_suppressed")
    message = F.struct(
        logged_at,
        "anomaly_id",
        "most_likely_service",
        F.struct(*log.columns).alias("row"),
    )
    return (
        log.groupBy(PROJECT_DAY)
        .agg(
            F.max(F.when(is_sent, message)).alias("message"),
            F.max(logged_at).alias("last_logged"),
        )
        .where(F.col("message.alert_log_timestamp") == F.col("last_logged"))
        .select("message.row.*")
    )


def failure_rows(log: DataFrame, lost: DataFrame) -> DataFrame:
    """Build log rows that reopen project-days whose latest message is in ``lost`` (see `get_undelivered_keys`).

    Each failure is timestamped one microsecond after its message, so any retry sorts later. Once a failure or retry
    is logged, the message is no longer the latest and its receipts have no further effect.
    """
    failed_messages = (
        get_latest_messages(log)
        .join(lost, MESSAGE_KEY, "left_semi")
        .select(log.columns)
    )
    failed_at = F.timestamp_micros(F.unix_micros("alert_log_timestamp") + 1)
    return failed_messages.withColumns(
        {"alert_log_timestamp": failed_at, "slack_alert_success": F.lit(False)}
    )

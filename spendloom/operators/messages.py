"""Render alerts as chat messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import format_dollars, zero_if_null, format_percent
from spendloom.functions.text import null_if_empty, render_template
from spendloom.operators.pruning import (
    CostSource,
    MaterializedRows,
    prune_to_project_days,
)
from spendloom.session import materialize

TITLE = "Cost Anomaly Detected in {project}"
NOT_AVAILABLE = "N/A"
NO_ADVICE = "No recommendation was generated."

MESSAGE_SCHEMA = """
    alert_log_timestamp timestamp, project_id string, usage_start_date date, anomaly_id string,
    title string, cost_text string, increase_text string, advice string, message string
"""

# Message field labels, mapped to their source columns.
MESSAGE_FIELDS = {
    "Project name": "project_name",
    "Project id": "project_id",
    "Date": "usage_start_date",
    "Owner": "owner",
    "Net cost": "cost_text",
    "Above expected by": "increase_text",
    "Likely service": "most_likely_service",
    "Incident": "anomaly_id",
}


def with_project_names(log_df: DataFrame, cost_source: CostSource) -> DataFrame:
    """Add ``project_name`` to log rows, looked up in ``cost_source`` by project and usage date."""
    join_keys = ["project_id", "usage_start_date"]
    project_days = MaterializedRows.stored(
        log_df.select(join_keys).distinct(), "usage_start_date"
    )
    costs_df = prune_to_project_days(cost_source, project_days, F.col("project_id"))
    distinct_names_df = costs_df.select(*join_keys, "project_name").distinct()
    names_df = distinct_names_df.groupBy(join_keys).agg(
        F.max("project_name").alias("project_name")
    )
    # Materialize first so that the join shuffles both sides and Spark can split skewed partitions.
    return log_df.join(materialize(names_df), join_keys, "left")


def _text_object(text_type: str, text: Column) -> Column:
    return F.struct(F.lit(text_type).alias("type"), text.alias("text"))


def _block(block_type: str, **fields: Column) -> Column:
    """Build a Slack message block. Unset fields default to null and are omitted from the JSON."""
    text_schema = "struct<type: string, text: string>"
    defaults = {
        "text": F.lit(None).cast(text_schema),
        "fields": F.lit(None).cast(f"array<{text_schema}>"),
    }
    return F.struct(
        F.lit(block_type).alias("type"),
        *[field.alias(name) for name, field in (defaults | fields).items()],
    )


def _message_json() -> Column:
    fields = [
        _text_object(
            "mrkdwn",
            F.concat(
                F.lit(f"*{label}*\n"),
                F.coalesce(F.col(name).cast("string"), F.lit(NOT_AVAILABLE)),
            ),
        )
        for label, name in MESSAGE_FIELDS.items()
    ]
    blocks = F.array(
        _block("header", text=_text_object("plain_text", F.col("title"))),
        _block("section", fields=F.array(*fields)),
        _block("divider"),
        _block("section", text=_text_object("mrkdwn", F.col("advice"))),
    )
    payload = [
        F.col("slack_recipient_list").alias("channel"),
        F.col("title").alias("text"),
        blocks.alias("blocks"),
    ]
    return F.to_json(F.struct(*payload), {"ignoreNullFields": "true"})


def render_messages(alerts_df: DataFrame) -> DataFrame:
    """Return one outbox row per unsuppressed alert log row. Requires a ``project_name`` column."""
    advice = F.replace(
        null_if_empty(F.col("ai_recommendation")), F.lit("<br>"), F.lit("\n")
    )
    text_cols = {
        "title": render_template(
            TITLE, project=F.coalesce("project_name", F.lit(NOT_AVAILABLE))
        ),
        "cost_text": format_dollars(zero_if_null("actual_cost")),
        "increase_text": render_template(
            "{amount} ({share})",
            amount=format_dollars(zero_if_null("absolute_distance_from_threshold")),
            share=format_percent(zero_if_null("absolute_percent_from_threshold"), 1),
        ),
        "advice": F.coalesce(advice, F.lit(NO_ADVICE)),
    }
    return (
        alerts_df.where(~F.col("alert_suppressed"))
        .withColumns(text_cols)
        .withColumn("message", _message_json())
        .select(
            "alert_log_timestamp",
            "project_id",
            "usage_start_date",
            "anomaly_id",
            *text_cols,
            "message",
        )
    )

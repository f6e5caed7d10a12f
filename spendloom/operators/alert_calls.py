"""Build and parse the JSON requests that pass anomalies to the alert handler."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.json_values import (
    STRICT_JSON,
    is_json_object,
    parse_iso_date,
    join_json_strings,
)
from spendloom.operators.anomalies import ALERT_FIELDS, DIRECTION

# Default values for fields missing from a request.
FIELD_DEFAULTS = {
    "project_id": "unknown",
    "project_name": "N/A",
    "owner": "default@example.com",
    "slack_recipient_list": "#default-channel",
}

# The Spark type used to parse each field. A variant preserves the JSON type, so it accepts a string or a list.
_JSON_TYPES = {
    **dict.fromkeys(ALERT_FIELDS, "double"),
    **dict.fromkeys(
        ("project_id", "project_name", "anomaly_date", DIRECTION), "string"
    ),
    **dict.fromkeys(("owner", "slack_recipient_list"), "variant"),
}


def build_payloads(anomalies: DataFrame) -> DataFrame:
    """Build one JSON payload per anomaly and owner, including null fields."""
    payload = F.to_json(F.struct(*ALERT_FIELDS), {"ignoreNullFields": "false"})
    return anomalies.select(
        "project_id", "anomaly_date", "owner", payload.alias("payload")
    )


def _field_with_default(name: str) -> Column:
    value = F.col("request")[name]
    if _JSON_TYPES[name] == "variant":
        value = join_json_strings(value, ",")
    elif name == "anomaly_date":
        value = parse_iso_date(value)
    return (
        F.coalesce(value, F.lit(FIELD_DEFAULTS[name]))
        if name in FIELD_DEFAULTS
        else value
    ).alias(name)


def decode(calls: DataFrame) -> DataFrame:
    """Parse each call into typed fields. Malformed calls have ``well_formed`` false and keep their ``raw_payload``.

    A field with the wrong type parses as null without affecting the other fields.
    """
    payload = F.col("payload")
    well_formed = F.col("well_formed")
    request = F.from_json(
        payload,
        ", ".join(f"{name} {dtype}" for name, dtype in _JSON_TYPES.items()),
        STRICT_JSON,
    )
    # Use a generator expression to stop Spark from re-parsing the payload in each downstream filter.
    parsed = F.inline(F.array(F.struct(request, is_json_object(payload)))).alias(
        "request", "well_formed"
    )
    return calls.select("call_id", payload, parsed).select(
        "call_id",
        *map(_field_with_default, ALERT_FIELDS),
        well_formed,
        F.when(~well_formed, payload).alias("raw_payload"),
    )


def select_valid_calls(decoded: DataFrame) -> DataFrame:
    """Return the well-formed calls as typed rows."""
    return decoded.where(F.col("well_formed")).select("call_id", *ALERT_FIELDS)


def skipped(decoded: DataFrame) -> DataFrame:
    """Return the malformed calls with their raw payloads."""
    return decoded.where(~F.col("well_formed")).select("call_id", "raw_payload")

"""Four named views over the stored models, for reporting tools.

A persistent view must be defined in SQL. Results that depend only on the models are therefore materialized at
training time, and the ``.sql`` files here join them to the current spend, thresholds and alert log at query time.
"""

from __future__ import annotations

from importlib import resources

from spendloom.operators import anomalies
from spendloom.plans.warehouse import Warehouse

FORECAST_VIEW = "actuals_and_forecast"
EXPLANATION_VIEW = "explain_forecast"
METRICS_VIEW = "model_anomaly_metrics"
UNALERTED_VIEW = "model_unalerted_anomalies"

_SOURCE_TABLES = (
    "spend_forecast",
    "modelled_days",
    "project_daily_spend",
    "threshold_settings",
    "project_owners",
    "alert_log",
    "alert_outcomes",
)


def _quote_sql_string(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def publish_model_views(
    warehouse: Warehouse, database: str | None = None, follow_clock: bool = False
) -> dict[str, str]:
    """Create temporary views, or persistent views in ``database`` if given. Returns their qualified names.

    The lookback for unalerted anomalies is relative to the run time or, with ``follow_clock``, to the query time.
    """
    spark = warehouse.spark
    settings = warehouse.settings
    alert_settings = warehouse.settings.alerts
    view_names = {
        view: f"`{database}`.{view}" if database else view
        for view in (FORECAST_VIEW, EXPLANATION_VIEW, METRICS_VIEW, UNALERTED_VIEW)
    }
    current_date_sql = f"CAST(convert_timezone({_quote_sql_string(settings.time_zone)}, localtimestamp()) AS DATE)"
    template_params = {
        **view_names,
        **{name: getattr(warehouse, name).as_sql() for name in _SOURCE_TABLES},
        "today": current_date_sql if follow_clock else f"DATE '{settings.local_today}'",
        "alerts": alert_settings,
        "recipient": _quote_sql_string(alert_settings.recipient),
        "unknown_owner": _quote_sql_string(anomalies.UNKNOWN_OWNER),
    }
    for view, name in view_names.items():
        query = (
            resources.files(__name__)
            .joinpath(f"{view}.sql")
            .read_text(encoding="utf-8")
            .format(**template_params)
        )
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {name} AS\n{query}"
        )
    return view_names

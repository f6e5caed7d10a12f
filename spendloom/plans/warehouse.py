"""Warehouse table definitions: schemas, partitioning and storage layout."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import Settings
from spendloom.errors import SpendloomError
from spendloom.functions.entries import ENTRY_LISTS
from spendloom.functions.money import MONEY
from spendloom.operators import (
    baseline,
    forecasting,
    incidents,
    labels,
    messages,
    recommendations,
    summary,
    taxonomy,
)
from spendloom.operators.line_items import COST_FIELDS
from spendloom.sources import schemas
from spendloom.sources.registers import AtomicDocument
from spendloom.sources.tables import LOAD_ID, Table

USAGE_DATE_COLUMN = "usage_start_date"
REPORTING_VIEW = "reporting_view"

# Load ID assigned to rows imported from a previous deployment.
IMPORTED_LOAD_ID = "adopted"

# This sort order makes adjacent line items share most values, so they compress well in any format.
LINE_ITEM_ORDER = ("project.id", "sku.id", "resource.name")
# With that sort order, values in these columns repeat only in adjacent rows.
_IDENTIFIER_COLUMNS = (
    "project.id",
    "project.number",
    "project.name",
    "project.ancestors.list.element.resource_name",
    "project.ancestors.list.element.display_name",
    "resource.global_name",
)
# Higher levels barely improve compression and have a high per-page setup cost on small files.
_TEXT_ZSTD_LEVEL = 6
# Storage layout for tables that hold full line items.
LINE_ITEM_LAYOUT = {
    "cluster_by": LINE_ITEM_ORDER,
    "wide": True,
    "together": "project.id",
    "plain": (
        *COST_FIELDS.values(),
        "credits.list.element.amount",
        "usage.amount",
        *_IDENTIFIER_COLUMNS,
    ),
    "zstd_level": _TEXT_ZSTD_LEVEL,
}

_SUMMARY_LAYOUT = {
    "cluster_by": ("project_id", "service_id", "sku_id"),
    "plain": ("project_id", "project_name", "all_project_ancestors", "all_labels"),
    "zstd_level": _TEXT_ZSTD_LEVEL,
}
# Label tables are mostly row keys, where higher zstd levels find only chance matches that cost more than they save.
_LABEL_LAYOUT = {"rebalance": False, "delta_encoded": True, "zstd_level": 1}
_ALERT_OUTCOMES_SCHEMA = f"""
    call_id bigint, project_id string, anomaly_date date, owner string, most_likely_service string,
    anomaly_id string, status string, actual_cost {MONEY}, expected_spend double, error string, raw_payload string,
    advice_source string, advice string
"""
_RUNNING_SPEND_SCHEMA = f"project_id string, {USAGE_DATE_COLUMN} date, total_net_cost {MONEY}, usage_month date"


def stored(table: Table, upstream_command: str, **scope: Collection) -> DataFrame:
    """Read ``table`` filtered by ``scope``, raising an error if ``upstream_command`` has not created it yet."""
    if not table.exists():
        raise SpendloomError(
            f"{table.path} does not exist; run '{upstream_command}' first"
        )
    return table.read(**scope)


class Warehouse:
    """The collection of tables stored under one root directory.

    Daily tables are partitioned by usage date, which reports filter on and which is the granularity for
    merging late-arriving data. Append-only tables are also partitioned by load ID.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

        # Cost reporting.
        self.usage_detail = self._by_load(
            "usage_detail",
            f"{schemas.BILLING_EXPORT}, {USAGE_DATE_COLUMN} date",
            USAGE_DATE_COLUMN,
            evolves=True,
            **LINE_ITEM_LAYOUT,
        )
        self.daily_summary = self._by_day(
            "daily_summary",
            summary.SUMMARY_SCHEMA,
            rebalance=False,
            spelled_out=ENTRY_LISTS,
            **_SUMMARY_LAYOUT,
        )
        self.project_daily_spend = self._table(
            "project_daily_spend",
            summary.PROJECT_SPEND_SCHEMA,
            USAGE_DATE_COLUMN,
            cluster_by=("project_id",),
        )
        self.product_taxonomy = self._table(
            "product_taxonomy", taxonomy.TAXONOMY_SCHEMA
        )
        self.product_arrivals = replace(
            self.product_taxonomy, schema=taxonomy.ARRIVAL_SCHEMA
        )
        self.latest_recommendations = self._table("latest_recommendations", None)
        self.geo_regions = self._table("geo_regions", schemas.GEO_REGIONS)
        self.batch_log = self._by_load("batch_log", schemas.BATCH_LOG)
        self.load_position = AtomicDocument(spark, f"{self.root}/load_position.json")
        self.load_index = AtomicDocument(spark, f"{self.root}/load_index.json")
        self.added_label_columns = AtomicDocument(
            spark, f"{self.root}/added_label_columns.json"
        )

        # Models.
        self.spend_models = self._table("spend_models", forecasting.MODEL_SCHEMA)
        self.spend_forecast = self._table("spend_forecast", forecasting.CHART_SCHEMA)
        self.modelled_days = self._table(
            "modelled_days", forecasting.EXPLANATION_SCHEMA
        )
        self.weekday_bands = self._table("weekday_bands", baseline.WEEKDAY_BAND_SCHEMA)
        self.model_info = self._table(
            "model_info", f"{schemas.MODEL_INFO}, created_on date", "created_on"
        )
        self.model_evaluation = self._table(
            "model_evaluation",
            f"{schemas.MODEL_EVALUATION}, created_on date",
            "created_on",
        )

        # Alerting.
        self.threshold_settings = self._table(
            "threshold_settings", schemas.THRESHOLD_SETTINGS
        )
        self.project_owners = self._table("project_owners", schemas.PROJECT_OWNERS)
        self.alert_log = self._by_load(
            "alert_log", schemas.ALERT_LOG, USAGE_DATE_COLUMN
        )
        self.alert_outbox = self._by_load("alert_outbox", messages.MESSAGE_SCHEMA)
        self.alert_outcomes = self._by_load("alert_outcomes", _ALERT_OUTCOMES_SCHEMA)
        self.alert_progress = AtomicDocument(spark, f"{self.root}/alert_progress.json")

        # Maintained by streaming jobs.
        self.waiting_days = AtomicDocument(
            spark, f"{self.root}/waiting_usage_days.json"
        )
        self.running_spend = self._table(
            "running_spend",
            f"{_RUNNING_SPEND_SCHEMA}, last_load string",
            "usage_month",
            evolves=True,
        )
        self.anomaly_flags = self._table(
            "anomaly_flags",
            f"{_RUNNING_SPEND_SCHEMA}, upper_bound double, overspend double",
            "usage_month",
        )
        self.alert_incidents = self._table(
            "alert_incidents",
            f"{incidents.INCIDENT_SCHEMA}, last_month date",
            "last_month",
        )
        self.incident_arrivals = self._table(
            "incident_arrivals",
            f"{incidents.INCIDENT_SCHEMA}, slot int",
            "slot",
            rebalance=False,
        )
        self.waiting_batches = AtomicDocument(
            spark, f"{self.root}/waiting_incident_batches.json"
        )
        self.recommendation_state = self._table(
            "recommendation_state", recommendations.STATE_SCHEMA, "last_seen"
        )

    def _table(
        self, name: str, schema: str | None, *partition_by: str, **layout: object
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, **layout)

    def _by_day(self, name: str, schema: str, **layout: object) -> Table:
        return self._table(name, schema, USAGE_DATE_COLUMN, evolves=True, **layout)

    def _by_load(
        self, name: str, schema: str, *partition_by: str, **layout: object
    ) -> Table:
        schema = f"{schema}, {LOAD_ID} string"
        return self._table(
            name, schema, *partition_by, LOAD_ID, rebalance=bool(partition_by), **layout
        )

    def at(self, as_of: datetime) -> Warehouse:
        """Return a warehouse over the same tables with a different ``as_of`` timestamp."""
        return Warehouse(self.spark, self.root, replace(self.settings, as_of=as_of))

    @property
    def pivots(self) -> dict[str, labels.PivotSpec]:
        """The pivot spec for each label table: configured columns followed by those added to the warehouse."""
        added_columns = self.added_label_columns.get() or {}
        configured_pivots = labels.pivots(self.settings).items()
        return {
            name: replace(pivot, keys={**pivot.keys, **added_columns.get(name, {})})
            for name, pivot in configured_pivots
        }

    @property
    def label_tables(self) -> dict[str, Table]:
        """The label tables by name. They are narrow and mirror the summary's files, so writes skip the shuffle."""
        return {
            name: self._by_day(
                name,
                ", ".join(
                    ["pk string", f"{USAGE_DATE_COLUMN} date", *pivot.column_types()]
                ),
                **_LABEL_LAYOUT,
            )
            for name, pivot in self.pivots.items()
        }

    @property
    def wide_summary(self) -> Table:
        columns = [
            column for pivot in self.pivots.values() for column in pivot.column_types()
        ]
        schema = ", ".join([summary.PUBLISHED_SCHEMA, *columns])
        layout = {
            "wide": True,
            "together": "project_id",
            "derived": (("pk", summary.summary_key),),
        }
        return self._by_day("wide_summary", schema, **_SUMMARY_LAYOUT, **layout)

    @property
    def reporting_tables(self) -> dict[str, Table]:
        """The tables built by a full refresh, keyed by name."""
        return {
            "usage_detail": self.usage_detail,
            "daily_summary": self.daily_summary,
            **self.label_tables,
            "wide_summary": self.wide_summary,
            "project_daily_spend": self.project_daily_spend,
            "product_taxonomy": self.product_taxonomy,
            "latest_recommendations": self.latest_recommendations,
        }

    def publish_reporting_view(self, database: str | None = None) -> str:
        """Create a view of the daily summary with net cost and return its name.

        The view is permanent if ``database`` is given, and temporary otherwise.
        """
        summary_df = self.daily_summary.read()
        columns = summary.reporting_columns(summary_df, self.settings.net_cost)
        if database is None:
            summary_df.selectExpr(*columns).createOrReplaceTempView(REPORTING_VIEW)
            return REPORTING_VIEW
        view_name = f"`{database}`.{REPORTING_VIEW}"
        source = f"parquet.`{self.daily_summary.path}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(columns)} FROM {source}"
        )
        return view_name

"""Queries that pivot labels and tags into columns, and reports that help choose which keys to pivot."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendloom.config import ColumnKeys, Settings
from spendloom.functions.entries import LABELS
from spendloom.functions.money import widen_decimal_columns
from spendloom.operators import allocation, labels, line_items, summary
from spendloom.plans import label_columns, rebuild
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot

ADDED_LABEL_COLUMNS = {
    "label_table": {"label_team_name": ["team-name"], "label_deploy_id": ["deploy-id"]},
    "project_label_table": {"project_label_team_name": ["team-name"]},
    "tag_table": {"tag_k8s_namespace": ["cluster-namespace", "k8s-namespace"]},
}


def _materialize_label_table(snapshot: Snapshot, table_name: str) -> DataFrame:
    warehouse = snapshot.new_warehouse()
    table = warehouse.label_tables[table_name]
    pivot = warehouse.pivots[table_name]
    table.overwrite(
        labels.label_table(
            summary.summary_by_key(snapshot.items(), pivot.entries.column), pivot
        )
    )
    return table.read()


def label_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the configured resource labels into columns, with one row per summary row."""
    return _materialize_label_table(Snapshot(spark, folder, settings), "label_table")


def project_label_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the configured project labels into columns, with one row per summary row."""
    return _materialize_label_table(
        Snapshot(spark, folder, settings), "project_label_table"
    )


def system_label_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the machine memory, cores and type labels into columns, with one row per summary row."""
    return _materialize_label_table(
        Snapshot(spark, folder, settings), "system_label_table"
    )


def tag_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the configured tags into columns, matching any of their key aliases, with one row per summary row."""
    return _materialize_label_table(Snapshot(spark, folder, settings), "tag_table")


def wide_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the summary denormalized with all label and tag columns, so dashboards can avoid joins."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    table = warehouse.wide_summary.unshuffled()
    table.overwrite(labels.wide_summary(snapshot.summary(), warehouse.pivots.values()))
    return widen_decimal_columns(table.read())


def multi_label_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the wide summary table into monthly spend by team, application, environment, namespace and machine."""
    return allocation.multi_label_spend(
        summary.with_net_cost(wide_summary(spark, folder, settings), settings.net_cost)
    )


def add_label_columns(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    added_columns: Mapping[str, ColumnKeys] = ADDED_LABEL_COLUMNS,
) -> DataFrame:
    """Backfill new label and tag columns into tables written without them, and profile each column's values."""
    column_names = [name for columns in added_columns.values() for name in columns]
    initial_columns = {
        label_type: {
            name: keys
            for name, keys in getattr(settings.labels, label_type).items()
            if name not in column_names
        }
        for label_type in ("resource", "project", "tags")
    }
    snapshot = Snapshot(
        spark,
        folder,
        replace(settings, labels=replace(settings.labels, **initial_columns)),
    )
    warehouse = snapshot.summarized_warehouse()
    rebuild.rebuild_label_tables(warehouse, None)
    label_columns.add_label_columns(warehouse, added_columns)
    return labels.profile_label_values(warehouse.wide_summary.read(), column_names)


def label_key_usage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the summary rows that use each resource label key."""
    return labels.count_label_keys(
        summary.summary_by_key(Snapshot(spark, folder, settings).items(), LABELS.column)
    )


def label_key_cost(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return net cost per resource label key, with unlabelled spend grouped under ``''``."""
    return labels.cost_by_key(Snapshot(spark, folder, settings).costs())


def top_label_values(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 1,000 label key-value pairs by net cost."""
    return labels.top_values(Snapshot(spark, folder, settings).costs())


def approx_label_cardinality(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate distinct counts of values and projects for each label and tag key."""
    return labels.key_cardinality(
        line_items.flatten(Snapshot(spark, folder, settings).items())
    )

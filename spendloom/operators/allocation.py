"""Monthly cost allocation by team, folder, region and project."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import usage_month
from spendloom.functions.entries import ANCESTORS, LABELS, PROJECT_LABELS
from spendloom.functions.money import subtotal, subtotals, total, totals
from spendloom.functions.text import null_if_empty
from spendloom.operators.summary import cost_after_commitments, cost_after_credits

UNASSIGNED_TEAM = "Unassigned"


def team_chargeback(net_costs: DataFrame, team_key: str) -> DataFrame:
    """Aggregate net cost by team and month, with the change from the previous calendar month.

    The team comes from the resource label, falling back to the project label.
    """
    team = F.coalesce(
        null_if_empty(LABELS.raw_value(team_key)),
        null_if_empty(PROJECT_LABELS.raw_value(team_key)),
        F.lit(UNASSIGNED_TEAM),
    )
    team_window = Window.partitionBy("team").orderBy("usage_month")
    has_previous_month = F.lag("usage_month").over(team_window) == F.add_months(
        "usage_month", -1
    )
    return (
        net_costs.groupBy(team.alias("team"), usage_month())
        .agg(*totals("total_net_cost"))
        .withColumn(
            "previous_net_cost",
            F.when(has_previous_month, F.lag("total_net_cost").over(team_window)),
        )
        .withColumn(
            "net_cost_change", F.col("total_net_cost") - F.col("previous_net_cost")
        )
    )


def folder_spend(net_costs: DataFrame) -> DataFrame:
    """Roll up monthly net cost to every level of the resource hierarchy, as of when the cost was incurred.

    Rows are pre-aggregated by project, path and month before being exploded to their ancestors.
    """
    path_costs = net_costs.groupBy(
        "project_id",
        F.col(ANCESTORS.column)[ANCESTORS.key_field].alias("path"),
        usage_month(),
    ).agg(*subtotals("total_net_cost"), F.sum("line_items").alias("line_items"))
    return (
        path_costs.withColumn(
            "resource_name", F.explode_outer(F.array_distinct(F.array_compact("path")))
        )
        .groupBy("resource_name", "usage_month")
        .agg(
            *totals("total_net_cost"),
            F.sum("line_items").alias("line_items"),
            F.count_distinct("project_id").alias("projects"),
        )
    )


def regional_spend(net_costs: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate cost and net cost by month and region, adding geographic names for mapped regions."""
    region_lookup = regions.select(
        F.col("region_code").alias("location_region"), "geo_name", "geo_type"
    )
    return (
        net_costs.groupBy(usage_month(), "location_region")
        .agg(*totals("total_cost", "total_net_cost"))
        .join(region_lookup, "location_region", "left")
        .select(
            "usage_month",
            "location_region",
            "geo_name",
            "geo_type",
            "total_cost",
            "total_net_cost",
        )
    )


def multi_label_spend(wide_net_costs: DataFrame) -> DataFrame:
    """Aggregate monthly row count, cost and net cost by team, application, environment, namespace and machine."""
    namespace = F.coalesce("label_k8s_namespace", "tag_k8s_namespace").alias(
        "k8s_namespace"
    )
    labels = (
        "project_label_team_name",
        "label_application_name",
        "label_environment_type",
        namespace,
        "machine_spec",
    )
    return wide_net_costs.groupBy(usage_month(), *labels).agg(
        F.count("*").alias("summary_rows"), *totals("total_cost", "total_net_cost")
    )


def invoice_bridge(costs: DataFrame) -> DataFrame:
    """Reconcile usage totals with invoice totals per account and month, allowing for late charges and corrections."""
    monthly_costs = costs.groupBy(
        "billing_account_id",
        F.date_format("usage_start_date", "yyyyMM").alias("usage_month"),
        "invoice_month",
    ).agg(subtotal(cost_after_credits()).alias("amount"))
    exploded = monthly_costs.select(
        "*",
        F.posexplode(F.array("usage_month", "invoice_month")).alias("side", "month"),
    )
    is_usage = F.col("side") == 0
    is_cross_month = ~F.col("usage_month").eqNullSafe(F.col("invoice_month"))
    measure_filters = {
        "usage_total": is_usage,
        "billed_elsewhere": is_usage & is_cross_month,
        "brought_in": ~is_usage & is_cross_month,
        "invoice_total": ~is_usage,
    }
    return exploded.groupBy("billing_account_id", "month").agg(
        *[
            total(F.when(condition, F.col("amount"))).alias(name)
            for name, condition in measure_filters.items()
        ]
    )


def net_cost_definitions(net_costs: DataFrame) -> DataFrame:
    """Aggregate gross cost and the three definitions of net cost by project and month."""
    return net_costs.groupBy("project_id", usage_month()).agg(
        *totals("total_cost"),
        total("total_net_cost").alias("reporting_net_cost"),
        total(cost_after_commitments()).alias("net_of_commitments"),
        total(cost_after_credits()).alias("net_of_all_credits"),
    )

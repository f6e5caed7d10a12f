"""What dashboards cost in warehouse queries: by data source, by hour and by job."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import local_day, local_hour
from spendloom.functions.money import subtotal, total, totals
from spendloom.operators.ranking import with_rank
from spendloom.session import materialize

# How the export marks a query that a dashboard ran: its service, its SKU and its leading label.
WAREHOUSE_SERVICE = "BigQuery"
QUERY_SKU_WORD = "Analysis"
DATA_SOURCE_LABEL = "looker_studio_datasource_id"

EXPENSIVE_ITEM_COST = 7


@dataclass(frozen=True)
class ChargeFilter:
    """Which charges to look at. What is not given does not restrict them."""

    first_ingest_day: date | None = None
    project: str | None = None
    data_source: str | None = None


def dashboard_charges(
    export: DataFrame, scope: ChargeFilter = ChargeFilter()
) -> DataFrame:
    """The line items of queries that dashboards ran, with their job and data source."""
    leading_label = F.get("labels", 0)
    if scope.first_ingest_day is not None:
        export = export.where(F.col("ingest_date") >= scope.first_ingest_day)
    if scope.project is not None:
        export = export.where(F.col("project.id") == scope.project)
    if scope.data_source is not None:
        export = export.where(leading_label["value"] == scope.data_source)
    return export.where(
        (F.col("service.description") == WAREHOUSE_SERVICE)
        & F.col("sku.description").contains(QUERY_SKU_WORD)
        & (leading_label["key"] == DATA_SOURCE_LABEL)
    ).select(
        F.col("project.id").alias("project_id"),
        F.col("resource.name").alias("job_id"),
        leading_label["value"].alias("data_source"),
        "usage_start_time",
        "cost",
    )


def hourly_cost(charges: DataFrame, time_zone: str) -> DataFrame:
    """Queries, cost and cost per query for each project, data source and local hour."""
    return (
        charges.groupBy(
            "project_id",
            "data_source",
            local_hour("usage_start_time", time_zone).alias("usage_hour"),
        )
        .agg(F.count("*").alias("line_items"), total("cost").alias("total_cost"))
        .withColumn(
            "cost_per_query", F.col("total_cost").cast("double") / F.col("line_items")
        )
    )


def filter_expensive_charges(
    charges: DataFrame, min_cost: float = EXPENSIVE_ITEM_COST
) -> DataFrame:
    """The charges that cost more than ``min_cost`` on their own."""
    return charges.where(F.col("cost") > min_cost)


def jobs(charges: DataFrame, time_zone: str) -> DataFrame:
    """The number of charges per project, job, data source and local day."""
    return charges.groupBy(
        "project_id",
        "job_id",
        "data_source",
        local_day("usage_start_time", time_zone).alias("usage_date"),
    ).agg(F.count("*").alias("line_items"))


def rank_data_sources(charges: DataFrame) -> DataFrame:
    """All data sources of each project, dearest first."""
    sources = charges.groupBy("project_id", "data_source").agg(
        total("cost").alias("total_cost"), F.count("*").alias("line_items")
    )
    return with_rank(
        sources,
        ["project_id"],
        [F.desc("total_cost"), F.asc_nulls_last("data_source")],
        "cost_rank",
    )


def job_details(history: DataFrame, charges: DataFrame) -> DataFrame:
    """The job history's entries for the jobs behind ``charges``. Job ids are unique per project only."""
    keys = ["project_id", "job_id"]
    # With its size known, a short list of jobs is joined without shuffling the query texts.
    return history.join(materialize(charges.select(keys).distinct()), keys, "left_semi")


def cost_by_user(
    charges: DataFrame, history: DataFrame, min_cost: float = EXPENSIVE_ITEM_COST
) -> DataFrame:
    """Each data source's jobs, charges and cost per user. Charges whose job is not in ``history`` have no user."""
    keys = ["project_id", "job_id"]
    per_job = charges.groupBy(*keys, "data_source").agg(
        F.count("*").alias("line_items"),
        subtotal("cost").alias("total_cost"),
        subtotal(F.when(F.col("cost") > min_cost, F.col("cost"))).alias(
            "expensive_cost"
        ),
    )
    users = history.groupBy(keys).agg(
        F.max("user_email").alias("user_email"), F.lit(True).alias("is_known")
    )
    return (
        per_job.join(users, keys, "left")
        .groupBy("project_id", "data_source", "user_email")
        .agg(
            F.count("job_id").alias("jobs"),
            F.sum("line_items").alias("line_items"),
            F.sum(F.when(F.col("is_known"), 0).otherwise(F.col("line_items"))).alias(
                "unmatched_items"
            ),
            *totals("total_cost", "expensive_cost"),
        )
    )

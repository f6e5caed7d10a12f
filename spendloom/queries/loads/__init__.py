"""Load jobs, each of which returns a report on the data it wrote."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.config import Settings
from spendloom.functions.money import MONEY, total
from spendloom.operators import line_items, quality, summary
from spendloom.plans import compaction, detail, refresh
from spendloom.plans.load_index import make_load_id
from spendloom.plans.rebuild import SUMMARY_ONLY
from spendloom.plans.warehouse import IMPORTED_LOAD_ID, USAGE_DATE_COLUMN, Warehouse
from spendloom.queries.snapshot import DEFAULT_SETTINGS, Snapshot
from spendloom.session import materialize
from spendloom.sources import exports, schemas

_BACKFILL_REPORT_SCHEMA = f"""
    ingest_month date, process_id bigint, records_added bigint, max_source_date date,
    days_rebuilt bigint, summary_cost_after {MONEY}
"""


def usage_detail_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the closed ingest days into a table partitioned by usage date and return totals per day and account."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    detail.reload(warehouse, snapshot.checked_export(), settings.last_closed_day)
    return quality.item_totals(
        warehouse.usage_detail.read(), USAGE_DATE_COLUMN, "billing_account_id"
    ).drop("rows_with_resource")


def full_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build all ten reporting tables from the raw exports and return the size and date range of each."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    recommendations_df = exports.read_recommendations(
        spark, snapshot.path("recommendations_export")
    )
    refresh.full_refresh(warehouse, snapshot.checked_export(), recommendations_df)
    stats_dfs = [
        quality.table_stats(name, table.read())
        for name, table in warehouse.reporting_tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), stats_dfs)


def daily_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resume from the folder's run log with one daily refresh and return daily totals, flagging rebuilt days."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    export = snapshot.checked_export()
    refresh.migrate_deployment(warehouse, export, snapshot.table("batch_log"))
    run = refresh.daily_refresh(warehouse, export)
    net_summary = summary.with_net_cost(
        warehouse.daily_summary.read(), settings.net_cost
    )
    daily_totals = quality.daily_table_totals(
        warehouse.usage_detail.read(), net_summary, warehouse.wide_summary.read()
    )
    return daily_totals.withColumn(
        "rebuilt", F.col(USAGE_DATE_COLUMN).isin(run.usage_days)
    )


def incremental_ingest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the ingest days after the run log's bookmark and report the rows added per usage date."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    warehouse.batch_log.put_load(snapshot.table("batch_log"), IMPORTED_LOAD_ID)
    run = refresh.load_increment(warehouse, snapshot.checked_export(), stages=())
    return quality.item_totals(warehouse.usage_detail.read(), USAGE_DATE_COLUMN).select(
        USAGE_DATE_COLUMN,
        F.col("line_items").alias("rows_added"),
        F.col("total_cost").alias("cost_added"),
        F.lit(run.process_id).cast("long").alias("process_id"),
        F.lit(run.records_added).cast("long").alias("records_added"),
        F.lit(run.bookmark).alias("max_source_date"),
    )


def late_data_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge data ingested after the bookmark into the summary and report each restated project-day before and after."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    export = snapshot.checked_export()
    refresh.migrate_deployment(
        warehouse, export, snapshot.table("batch_log"), SUMMARY_ONLY
    )
    captured_totals = []

    def capture_totals(warehouse: Warehouse, days: list[date]) -> None:
        captured_totals.append(
            materialize(
                quality.project_day_totals(
                    warehouse.daily_summary.read(usage_start_date=days)
                )
            )
        )

    refresh.load_increment(
        warehouse, export, [capture_totals, *SUMMARY_ONLY, capture_totals]
    )
    return quality.find_restatements(*captured_totals)


def backfill_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the full history by month and report each increment with the summary's total cost after it."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    increments = [
        {
            "ingest_month": run.bookmark.replace(day=1),
            "process_id": run.process_id,
            "records_added": run.records_added,
            "max_source_date": run.bookmark,
            "days_rebuilt": len(run.usage_days),
            "summary_cost_after": warehouse.daily_summary.read()
            .agg(total("total_cost"))
            .first()[0],
        }
        for run in refresh.backfill(warehouse, snapshot.checked_export(), SUMMARY_ONLY)
    ]
    return schemas.create_local_df(spark, _BACKFILL_REPORT_SCHEMA, increments)


def withdraw_ingest_days(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    since: date | None = None,
) -> DataFrame:
    """Roll back ingest days from ``since`` on (default: the last three) and report what remains on affected days."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    refresh.load_increment(warehouse, snapshot.checked_export(), SUMMARY_ONLY)
    withdrawn = refresh.withdraw(
        warehouse, since or settings.open_ingest_day - timedelta(days=3), SUMMARY_ONLY
    )
    return quality.withdrawal_report(withdrawn, warehouse.daily_summary.read())


def compact_stored_tables(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill by month, compact the resulting files, replay the last load and return file statistics per day."""
    snapshot = Snapshot(spark, folder, settings)
    warehouse = snapshot.new_warehouse()
    export = snapshot.checked_export()
    bookmarks = [run.bookmark for run in refresh.backfill(warehouse, export, stages=())]
    compaction.compact(warehouse)
    replay_start = (
        bookmarks[-2] + timedelta(days=1) if len(bookmarks) > 1 else settings.start_date
    )
    detail.append(
        warehouse,
        line_items.filter_by_ingest_date(
            export, replay_start, settings.last_closed_day
        ),
        make_load_id(replay_start),
    )
    return quality.daily_file_stats(warehouse.usage_detail.read())

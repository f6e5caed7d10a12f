"""Audit the load run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"


def audit_runs(log_df: DataFrame) -> DataFrame:
    """Report each run's status, duration and processed dates, and whether it advanced the bookmark.

    A running maximum over the whole log would sort it in a single task. Instead, every run is compared
    with the first successful run to reach each ingest date, a small list with at most one entry per day.
    """
    is_bookmark_candidate = (F.col("status") == SUCCEEDED) & F.col(
        "max_source_date"
    ).isNotNull()
    first_runs_by_date = (
        log_df.where(is_bookmark_candidate)
        .groupBy(F.col("max_source_date").alias("day"))
        .agg(F.min("process_id").alias("reached_by"))
        .agg(F.collect_list(F.struct("day", "reached_by")))
        .scalar()
    )
    earlier_runs = F.filter(
        "milestones", lambda run: run["reached_by"] < F.col("process_id")
    )
    processed_dates = F.array_distinct(F.array_compact("usage_dates_processed"))
    duration_micros = F.unix_micros("process_end_time") - F.unix_micros(
        "process_start_time"
    )
    prev_bookmark = F.col("bookmark_before")
    bookmark_advanced = is_bookmark_candidate & (
        prev_bookmark.isNull() | (prev_bookmark < F.col("max_source_date"))
    )
    return (
        log_df.withColumn("milestones", first_runs_by_date)
        .withColumn("bookmark_before", F.array_max(earlier_runs["day"]))
        .select(
            "process_id",
            "status",
            "records_added",
            F.floor(duration_micros / 1_000_000).alias("duration_seconds"),
            F.array_size(processed_dates).cast("long").alias("days_touched"),
            F.array_min(processed_dates).alias("oldest_day_touched"),
            prev_bookmark,
            F.coalesce(bookmark_advanced, F.lit(False)).alias("moved_bookmark"),
        )
    )

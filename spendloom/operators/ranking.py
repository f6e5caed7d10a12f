"""Rank rows within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.session import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, ranked from 1. Only those rows reach the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group without requiring a group to fit in one task.

    Rows are range-partitioned into evenly sized partitions. A row's rank is its row number within its
    group and partition, plus the group's row count in all preceding partitions.
    """
    partition_key = F.struct(*group_cols, F.spark_partition_id().alias("slice"))
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn("piece", partition_key)
    )

    cumulative_window = Window.partitionBy(
        *[f"piece.{name}" for name in group_cols]
    ).orderBy("piece.slice")
    offsets_df = (
        partitioned_df.groupBy("piece")
        .count()
        .select(
            "piece",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(
                "rows_before"
            ),
        )
    )
    return (
        partitioned_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy("piece").orderBy(*order_by)),
        )
        .join(offsets_df, "piece")
        .select(*df.columns, (F.col("rows_before") + F.col(rank_col)).alias(rank_col))
    )

"""Spark helpers for running Arrow batch functions as columns and aggregations, and for joining lookup tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from spendloom.llm import arrays
from spendloom.session import materialize, disable_broadcast

# Batch functions need tens of bytes of working memory per byte of text.
BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size. It caps a batch of empty texts at 32,768 rows.
_ROW_OVERHEAD_BYTES = 64

# Lookup tables hold a few numbers or a digest per row, so this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000


class WorkerCachedBase:
    """Base class for objects that are broadcast without their cached properties. Each worker computes them once."""

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for batch functions by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _bounded_slices(values: pa.Array, batch_bytes: int) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return arrays.slices_by_size(sizes.to_numpy() + _ROW_OVERHEAD_BYTES, batch_bytes)


def bounded_batches(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split a string, binary or list array into batches of bounded size. Individual values are never split."""
    return (values[row_slice] for row_slice in _bounded_slices(values, batch_bytes))


def bounded_record_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _bounded_slices(batch["text"], batch_bytes)
    )


def enumerate_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Enumerate a task's `bounded_record_batches` with shard ids that are unique across partitions."""
    return enumerate(
        bounded_record_batches(batches, shard_bytes),
        TaskContext.get().partitionId() << 32,
    )


def batch_column(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to bounded batches of non-null strings, binaries or lists."""
    _configure_local_worker_path()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def by_batch(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            for batch in bounded_batches(chunk, batch_bytes):
                yield func(batch).cast(arrow_type)

    return F.arrow_udf(by_batch, return_type)(values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield dicts of columns matching ``schema``."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. It must return a dict of columns matching ``schema``.

    The caller is responsible for bounding the group size.
    """
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups, as in `map_groups`."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    # Re-alias the columns to avoid ambiguous key references when both sides derive from the same DataFrame.
    cogrouped = (
        left_df.toDF(*left_df.columns)
        .groupBy(key)
        .cogroup(right_df.toDF(*right_df.columns).groupBy(key))
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(func(left, right), schema=arrow_schema), schema
    )


def sum_partition_counts(
    df: DataFrame,
    count_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-``shape`` arrays that ``count_func`` returns per partition. Only non-zero cells are shuffled."""

    def emit_sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = count_func(batches).ravel()
        nonzero = np.flatnonzero(counts)
        yield {"cell": nonzero, "n": counts[nonzero]}

    sums = (
        map_batches(df, emit_sparse_counts, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def with_fields(df: DataFrame, struct_col: Column, names: Iterable[str]) -> DataFrame:
    """Add the named fields of ``struct_col`` as top-level columns. Spark evaluates the struct only once."""
    return df.withColumns({name: struct_col[name] for name in names})


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for up to `BROADCAST_ROWS` rows, and a shuffle join otherwise.

    ``df`` should be materialized and have narrow, fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else disable_broadcast(df)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, so that its size can be checked and Spark can split skewed join keys."""
    return broadcast_if_small(materialize(df))


def _configure_local_worker_path() -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster it is shipped with ``--py-files``."""
    sc = SparkSession.active().sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_path = sc.environment.get("PYTHONPATH", "")
    if sc.master.startswith("local") and root not in python_path.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [python_path, root])
        )

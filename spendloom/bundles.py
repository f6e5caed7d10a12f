"""Shuffle wide, repetitive rows by day in a compressed columnar format.

A line item takes tens of bytes in Parquet, but hundreds in a row-based shuffle and over a thousand in a sort. Rows sent
from one task to another are therefore serialized together as a Parquet bundle. Rows are first counted per day, and each
day is assigned partitions based on its size, so more data increases the number of tasks rather than their size.

Bundles and files compress well because a project's rows repeat its names and labels. Large days are therefore split by
project where possible. Splitting by row would duplicate every project's values in every bundle and file.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from spendloom.functions.money import widen_decimal_type
from spendloom.session import row_hash

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 150_000

_BYTES_AT_ONCE = 32 << 20
_BYTES_WAITING = 96 << 20
_ROWS_PER_BATCH = 10_000
_BUCKETS_PER_DAY = 128
# Arrow's default, level 1, has a window of only half a megabyte, which is less than a few columns of a full bundle.
_ZSTD_LEVEL = 9
_SLICE = "slice"
_HASH = "hash"
_LIKENESS = "likeness"
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_RECORDS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)

# Map-side combiner: aggregates a table's rows by key and yields the result in chunks.
Combiner = Callable[[pa.Table], Iterator[pa.Table]]


@dataclass(frozen=True)
class _PartitionPlan:
    """The start bucket, first partition ID and partition count of each bucket range, in ascending order."""

    starts: np.ndarray
    first: np.ndarray
    shares: np.ndarray

    def __len__(self) -> int:
        return int(self.first[-1] + self.shares[-1])

    def of(self, rows: pa.Table) -> np.ndarray:
        range_idx = (
            np.searchsorted(self.starts, rows[_SLICE].to_numpy(), side="right") - 1
        ).clip(min=0)
        return self.first[range_idx] + rows[_HASH].to_numpy() % self.shares[range_idx]


def _bucket_id(day: str, together: str | None) -> Column:
    """Compute each row's bucket ID. Buckets per day are fixed, so their count is bounded for any number of projects."""
    start = (
        F.coalesce(F.unix_date(day), F.lit(-(2**31))).cast("long") * _BUCKETS_PER_DAY
    )
    return (
        start + F.pmod(F.xxhash64(together), F.lit(_BUCKETS_PER_DAY))
        if together
        else start
    )


def _clustering_key(fields: Sequence[str]) -> Column:
    """Build a numeric sort key that clusters rows by the first of ``fields``, then by the second, and so on."""
    sort_key = F.lit(0).cast("long")
    for field in fields:
        radix = 2 ** (62 // len(fields))
        sort_key = sort_key * radix + F.pmod(F.xxhash64(field), F.lit(radix))
    return sort_key


def _bucket_ranges(rows: DataFrame, number: Column) -> Iterator[tuple[int, int]]:
    """Yield the start bucket and row count of each day that fits in one task, and of each bucket of larger days."""
    counts = (
        rows.groupBy(number.alias(_SLICE)).count().toArrow().sort_by(_SLICE).to_pydict()
    )
    for day, buckets in groupby(
        zip(counts[_SLICE], counts["count"]), lambda entry: entry[0] // _BUCKETS_PER_DAY
    ):
        buckets = list(buckets)
        size = sum(count for _, count in buckets)
        yield from buckets if size > ROWS_PER_TASK else [(day * _BUCKETS_PER_DAY, size)]


def _plan_partitions(rows: DataFrame, number: Column) -> _PartitionPlan:
    """Bin-pack small days and buckets into partitions. Only buckets too large for one task are split by row."""
    ranges = list(_bucket_ranges(rows, number)) or [(0, 1)]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    capacity = min(
        ROWS_PER_TASK, math.ceil(sum(size for _, size in ranges) / parallelism)
    )
    assignments = []
    first_id = 0
    num_partitions = 0
    remaining = 0
    for start, size in ranges:
        if size > remaining:
            first_id = first_id + num_partitions
            num_partitions = math.ceil(size / ROWS_PER_TASK)
            remaining = capacity
        remaining -= size
        assignments.append((start, first_id, num_partitions))
    return _PartitionPlan(*map(np.array, zip(*assignments)))


def _make_nullable(field: pa.Field) -> pa.Field:
    """Make a field recursively nullable. Spark nulls even required fields of a null struct, which Parquet rejects."""
    data_type = field.type
    if pa.types.is_struct(data_type):
        data_type = pa.struct(map(_make_nullable, data_type))
    elif pa.types.is_map(data_type):
        data_type = pa.map_(data_type.key_field, _make_nullable(data_type.item_field))
    elif pa.types.is_list(data_type):
        data_type = pa.list_(_make_nullable(data_type.value_field))
    return field.with_type(data_type).with_nullable(True)


def _dictionary_columns(path: str, kind: pa.DataType) -> Iterator[str]:
    """Yield a field's Parquet column paths to dictionary-encode, excluding decimal and floating-point columns."""
    if pa.types.is_struct(kind):
        for field in kind:
            yield from _dictionary_columns(f"{path}.{field.name}", field.type)
    elif pa.types.is_map(kind):
        yield from _dictionary_columns(f"{path}.key_value", kind.field(0).type)
    elif pa.types.is_list(kind):
        yield from _dictionary_columns(f"{path}.list.element", kind.value_type)
    elif not (pa.types.is_decimal(kind) or pa.types.is_floating(kind)):
        yield path


def _serialize_bundle(rows: pa.Table) -> bytes:
    """Serialize to Parquet and compress the whole buffer to exploit redundancy across columns, like cost and list cost.

    Amounts are not dictionary-encoded: they rarely repeat within a column, and each column would use different indices.
    """
    sink, rows = pa.BufferOutputStream(), rows.cast(
        pa.schema(map(_make_nullable, rows.schema))
    )
    dictionary_paths = [
        path
        for field in rows.schema
        for path in _dictionary_columns(field.name, field.type)
    ]
    pq.write_table(
        rows,
        sink,
        compression="none",
        write_statistics=False,
        use_dictionary=dictionary_paths,
    )
    return pa.Codec("zstd", _ZSTD_LEVEL).compress(sink.getvalue(), asbytes=True)


def _deserialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            content = pa.input_stream(bundle.as_buffer(), compression="zstd").read()
            yield from pq.ParquetFile(pa.BufferReader(content)).read(
                use_threads=False
            ).to_batches()


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_AT_ONCE:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _build_bundles(rows: pa.Table, plan: _PartitionPlan) -> pa.RecordBatch:
    """Serialize ``rows`` into one bundle per target partition."""
    partition_ids = plan.of(rows)
    order = np.lexsort((rows[_LIKENESS].to_numpy(), partition_ids))
    rows = rows.drop_columns([_SLICE, _HASH, _LIKENESS]).take(order)
    partition_ids, sizes = np.unique(partition_ids, return_counts=True)
    bundles = [
        _serialize_bundle(rows.slice(end - size, size))
        for end, size in zip(np.cumsum(sizes), sizes)
    ]
    return pa.record_batch(
        {
            "task": pa.array(partition_ids, pa.int32()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def _flush_largest_first(
    parts: Iterable[pa.Table], plan: _PartitionPlan
) -> Iterator[pa.Table]:
    """Buffer rows and flush only the larger bundles when the buffer is full, since small bundles compress poorly."""
    buffer = None
    for rows in parts:
        buffer = rows if buffer is None else pa.concat_tables([buffer, rows])
        while buffer.nbytes >= _BYTES_WAITING:
            partition_ids = plan.of(buffer)
            bundle_sizes = np.bincount(partition_ids)[partition_ids]
            flush_mask = bundle_sizes >= np.median(bundle_sizes)
            rows = buffer.filter(flush_mask)
            buffer = buffer.filter(~flush_mask).combine_chunks()
            yield rows
    if buffer:
        yield buffer


def _shuffled(
    rows: DataFrame,
    number: Column,
    split_by: Column,
    combine: Combiner | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Shuffle ``rows`` as bundles with positional column names, co-locating rows by bucket and ``split_by``."""
    plan = _plan_partitions(rows, number)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pa.concat_tables(combine(table)) if combine else table
            for table in _buffer_batches(batches)
        )
        return (
            _build_bundles(chunk, plan) for chunk in _flush_largest_first(chunks, plan)
        )

    positions = map(str, range(len(rows.columns)))
    keyed_df = rows.select("*", number, split_by, _clustering_key(alike)).toDF(
        *positions, _SLICE, _HASH, _LIKENESS
    )
    return keyed_df.mapInArrow(pack, "task int, bundle binary").repartitionById(
        len(plan), F.col("task")
    )


@contextmanager
def batched_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only for this thread's jobs, unless the session sets its own limits.

    To enforce a byte limit, Spark recomputes every nested field's size after each row, which is slower than copying it.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_MAX_BYTES_KEY)
    if all(
        spark.conf.get(key, None) is None
        for key in (_ARROW_MAX_BYTES_KEY, _ARROW_MAX_RECORDS_KEY)
    ):
        sc.setLocalProperty(_ARROW_MAX_BYTES_KEY, _NO_BYTE_LIMIT)
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_MAX_BYTES_KEY, previous_limit)


def repartition_by_day(
    rows: DataFrame, day: str, together: str | None = None, alike: Sequence[str] = ()
) -> DataFrame:
    """Repartition by the date column ``day``, keeping each day in one partition where `ROWS_PER_TASK` allows.

    Larger days are split by the field ``together``; a single value is split further only if it is also too large.
    Rows are clustered by the fields in ``alike`` so that their other shared values compress well.
    """
    column_names = rows.columns

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(_deserialize_bundles(batches)):
            yield from table.rename_columns(column_names).to_batches(_ROWS_PER_BATCH)

    shuffled_df = _shuffled(
        rows, _bucket_id(day, together), row_hash(rows), alike=alike
    )
    return shuffled_df.mapInArrow(unpack, rows.schema.toNullable())


def _downcast_sums(sums: pa.Array, kind: pa.DataType) -> pa.Array:
    try:
        return sums.cast(kind)
    except pa.ArrowInvalid as error:
        raise OverflowError(
            f"an amount does not fit decimal({kind.precision},{kind.scale})"
        ) from error


def _sum_by_keys(
    rows: pa.Table, keys: list[str], amounts: Mapping[str, pa.DataType]
) -> Iterator[pa.Table]:
    # Arrow sums overflow silently. Widening to decimal256 prevents that, and the downcast is checked.
    columns = {name: rows[name] for name in keys} | {"row": np.arange(len(rows))}
    for name, dtype in amounts.items():
        columns[name] = rows[name].cast(
            pa.decimal256(76, dtype.scale) if pa.types.is_decimal(dtype) else dtype
        )
    groups = pa.table(columns).group_by(keys, use_threads=False)
    sums = groups.aggregate(
        [("row", "min"), *[(name, "sum") for name in amounts]]
    ).drop_columns(keys)
    dimensions = rows.drop_columns(list(amounts))
    for batch in sums.sort_by("row_min").to_batches(_ROWS_PER_BATCH):
        output_columns = dict(
            zip(dimensions.column_names, dimensions.take(batch["row_min"]).columns)
        )
        output_columns |= {
            name: _downcast_sums(batch[f"{name}_sum"], dtype)
            for name, dtype in amounts.items()
        }
        yield pa.table({name: output_columns[name] for name in rows.column_names})


def sum_by_day(
    rows: DataFrame,
    day: str,
    keys: Sequence[str],
    amounts: Mapping[str, DataType],
    together: str | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amounts`` by ``keys``, which must include ``day``, in one shuffle partitioned like `repartition_by_day`.

    ``amounts`` maps decimal or count columns to the types of their exact sums; decimal overflow fails the job.
    Other columns come from an arbitrary row of the group. Map-side aggregation prevents skew from hot keys.
    Rows with the same keys must have the same value of ``together``.
    """
    column_names = rows.columns
    positions = {name: str(idx) for idx, name in enumerate(column_names)}
    aggregate = partial(_sum_by_keys, keys=[positions[name] for name in keys])
    subtotal_types = {
        positions[name]: to_arrow_type(widen_decimal_type(dtype))
        for name, dtype in amounts.items()
    }
    total_types = {
        positions[name]: to_arrow_type(dtype) for name, dtype in amounts.items()
    }

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_data := list(_deserialize_bundles(batches)):
            partition_data = pa.Table.from_batches(partition_data).combine_chunks()
            for chunk in aggregate(partition_data, amounts=total_types):
                yield from chunk.rename_columns(column_names).to_batches()

    schema = StructType(
        [
            StructField(field.name, amounts.get(field.name, field.dataType))
            for field in rows.schema
        ]
    )
    combine = partial(aggregate, amounts=subtotal_types)
    shuffled_df = _shuffled(
        rows, _bucket_id(day, together), F.xxhash64(*keys), combine, alike
    )
    return shuffled_df.mapInArrow(unpack, schema.toNullable())

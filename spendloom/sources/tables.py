"""Partitioned Parquet tables and the write operations that the jobs use.

All changes go through Spark's own writer and commit protocol. A table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from spendloom import bundles
from spendloom.errors import SpendloomError
from spendloom.functions.entries import EntryList, restore_lists
from spendloom.session import (
    PARQUET_OPTIONS,
    run_concurrently,
    repartition_with_salt,
    shuffles_released,
)
from spendloom.sources import retyped, schemas
from spendloom.sources.files import glob
from spendloom.sources.registers import AtomicDocument

# Partition column identifying the load that wrote a row, so that a retry overwrites its own output.
LOAD_ID = "load_id"
# Load ID assigned to all rows that compaction has merged.
COMPACTED_LOAD_ID = "merged"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Use zstd because Spark's default codec does not compress the hexadecimal row keys stored in six tables.
_FILE_OPTIONS = {**PARQUET_OPTIONS, "compression": "zstd"}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# A partition's column values, as they appear in its directory names.
Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the partitions it wrote or emptied, and any requested metrics."""

    partitions: frozenset[Partition]
    metrics: dict[str, object]


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _build_partition_glob(values: Collection) -> str:
    """Build a glob for these partition values. A single value is looked up without listing sibling partitions."""
    alternatives = ",".join(map(_format_partition_value, values))
    return alternatives if len(values) == 1 else f"{{{alternatives}}}"


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a fixed layout.

    Several methods take a *scope*, a partition filter given as keyword arguments that map partition columns to
    values, as in ``usage_start_date=days``. Only matching partitions are listed, read or replaced.

    Attributes:
        schema: DDL of the columns. A table with a declared schema reads as empty until it is written.
        partition_by: Partition columns. Their values must be dates, numbers or simple strings that need no escaping.
        cluster_by: Sort order within each file, which improves compression and lets readers skip row groups.
        rebalance: Shuffle rows by partition before writing; Spark splits oversized partitions
            again. Disable it when the rows come directly from a table with the same layout.
        wide: Shuffle the rows as `bundles`, by the first partition column, which must be a date.
        together: The field used to split a large day of a ``wide`` table. Rows with the same value stay together.
        derived: Derived columns of a ``wide`` table, each with a function that builds its expression. They are
            recomputed after the shuffle instead of being shuffled, which pays off for incompressible hashes.
        plain: Fields that are smaller without dictionary encoding, as values repeat rarely or only in adjacent rows.
        zstd_level: The zstd compression level. A higher level pays off for long strings.
        delta_encoded: Use Parquet v2 encodings, which avoid a per-value length prefix on high-cardinality strings.
        spelled_out: Array columns that are also stored as strings. They may be written as null wherever
            splitting the string reproduces the array, and `read` restores them.
        evolves: Enable schema evolution, so writes may add fields and widen decimals. The table then records the
            merged schema of all its files, and uses it for reads and rewrites.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = True
    evolves: bool = False
    wide: bool = False
    together: str | None = None
    plain: tuple[str, ...] = ()
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    spelled_out: tuple[EntryList, ...] = ()
    zstd_level: int = 3
    delta_encoded: bool = False

    def unshuffled(self) -> Table:
        """Return a copy that skips the pre-write shuffle, for data that is already partitioned correctly."""
        return replace(self, rebalance=False)

    def exists(self) -> bool:
        return bool(glob(self.spark, self.path))

    def partitions(self, **scope: Collection) -> set[Partition]:
        """Return the existing partitions within ``scope``."""
        partitions = set()
        for path in self._folders(scope):
            values = [
                segment.split("=", 1)[1]
                for segment in path.split("/")[-len(self.partition_by) :]
            ]
            partitions.add(
                tuple(None if value == _NULL_PARTITION else value for value in values)
            )
        return partitions

    def read(self, **scope: Collection) -> DataFrame:
        """Read the rows within ``scope``, with the declared columns, or all columns if schema evolution is enabled."""
        return restore_lists(self._scan(scope), self.spelled_out)

    def _scan(self, scope: dict[str, Collection]) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        schema = self._stored_schema()
        paths = self._folders(scope) if scope else glob(self.spark, self.path)
        if not paths:
            return schemas.create_empty_df(self.spark, schema)

        def scan_with_schema(file_schema: str) -> DataFrame:
            return (
                self.spark.read.schema(file_schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

        if self.evolves and (history := self._earlier_writes.get()):
            return retyped.read(scan_with_schema, schema, history)
        return scan_with_schema(schema).selectExpr(
            *map("`{}`".format, schemas.column_names(schema))
        )

    def read_all_columns(self) -> DataFrame:
        """Read all columns, including undeclared ones. Without a recorded schema, this reads every Parquet footer."""
        if self.evolves and self._recorded_schema.get():
            return self.read()
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)

    def is_like(self, df: DataFrame) -> bool:
        """Return whether the table has been written and has exactly the columns and types of ``df``."""
        schema = (
            self._recorded_schema.get()
            if self.evolves
            else self.exists() and self.schema
        )
        return (
            bool(schema)
            and schemas.parse(schema).simpleString() == df.schema.simpleString()
        )

    def recorded_schemas(self) -> list[str]:
        """Return an evolving table's current schema followed by its previous ones. Empty before the first write."""
        current_schema = self._recorded_schema.get()
        return (
            [current_schema, *(self._earlier_writes.get() or ())]
            if current_schema
            else []
        )

    def retype(self, schema: str) -> None:
        """Change the field types of an evolving table. No files are rewritten; `read` casts the older ones."""
        current_schema = self._stored_schema()
        if self.exists() and not schemas.is_read_compatible(schema, current_schema):
            # Update the history first, which has no effect while the recorded schema still matches these files.
            self._earlier_writes.set(
                retyped.update_schema_history(
                    self.spark,
                    self.path,
                    current_schema,
                    self._earlier_writes.get() or {},
                )
            )
        self._recorded_schema.set(schema)

    def as_sql(self) -> str:
        """Return a SQL subquery for use in a view. Writes an empty file if Spark has none to infer the schema from."""
        if not self.partition_by:
            self.create()
        elif not self.partitions():
            self._write_empty((None,) * len(self.partition_by))
        types = {
            field.name: field.dataType.simpleString()
            for field in schemas.parse(self._stored_schema())
        }
        columns = ", ".join(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in types.items()
        )
        return f"(SELECT {columns} FROM parquet.`{self.path}`)"

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or from ``df``."""
        if not self.exists():
            self.append(
                schemas.create_empty_df(self.spark, self.schema) if df is None else df
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._evolve(df)
        self._save(self._arranged(df), "append")

    def overwrite(self, df: DataFrame, *metrics: Column) -> WriteResult:
        """Overwrite the whole table with ``df``."""
        # Commit any pending update first, or the next update would restore its stale rows.
        self.finish_update()
        return self._overwrite(df, "static", metrics)

    def replace(
        self, df: DataFrame, *metrics: Column, **scope: Collection
    ) -> WriteResult:
        """Overwrite the partitions within ``scope`` with ``df``, leaving the others unchanged.

        Dynamic partition overwrite skips partitions that receive no rows, so those
        are then overwritten with an empty DataFrame.
        """
        existing_partitions = self.partitions(**scope)
        # For a new table, a static overwrite is equivalent and avoids moving each partition into place.
        result = self._overwrite(df, "dynamic" if self.exists() else "static", metrics)
        for partition in existing_partitions - result.partitions:
            self._write_empty(partition)
        return WriteResult(result.partitions | existing_partitions, result.metrics)

    def put_load(self, df: DataFrame, load_id: str, *metrics: Column) -> WriteResult:
        """Append ``df`` idempotently, replacing any rows previously written by ``load_id``."""
        self.finish_update()
        return self.replace(
            df.withColumn(LOAD_ID, F.lit(load_id)), *metrics, **{LOAD_ID: [load_id]}
        )

    def update(
        self, transform: Callable[[DataFrame], DataFrame], **scope: Collection
    ) -> None:
        """Rewrite the rows within ``scope`` by applying ``transform``, as an all-or-nothing update.

        The new rows exist nowhere else, so they are written to a staging table before any partition is swapped.
        Without a scope, the whole table is rewritten.
        """
        self.finish_update()
        updated_df = transform(self.read(**scope))
        self._evolve(updated_df)
        self._staged().overwrite(updated_df)
        self._swap.set(
            {"scope": {name: list(values) for name, values in scope.items()}}
        )
        self.finish_update()

    def merge_loads(self, values: Collection[str | None], rows_per_file: int) -> None:
        """Compact each given top-level partition into one `COMPACTED_LOAD_ID` load, staging the rows like `update`."""
        self.finish_update()
        outer_column, _ = self.partition_by
        staging_table = self._staged(outer_column)
        staging_table.overwrite(
            self.read(**{outer_column: values}).withColumn(
                LOAD_ID, F.lit(COMPACTED_LOAD_ID)
            )
        )
        row_counts = dict(
            staging_table.read()
            .groupBy(F.col(outer_column).cast("string"))
            .count()
            .collect()
        )
        self._swap.set(
            {
                "files": [
                    (value, math.ceil(row_counts.get(value, 1) / rows_per_file))
                    for value in values
                ]
            }
        )
        self.finish_update()

    def finish_update(self) -> None:
        """Commit a pending `update`, if there is one, by swapping in its staged partitions."""
        if (pending_swap := self._swap.get()) is None:
            return
        staging_table = self._staged()
        if not staging_table.exists():
            raise SpendloomError(
                f"{self.path} is halfway through an update, but {staging_table.path} is gone; restore it"
            )
        if "files" in pending_swap:
            compacted_table = self._staged(self.partition_by[0])
            run_concurrently(
                self.spark,
                *[
                    partial(self._put_merged, compacted_table, *entry)
                    for entry in pending_swap["files"]
                ],
            )
        elif pending_swap["scope"]:
            self.replace(staging_table.read(), **pending_swap["scope"])
        else:
            self._overwrite(staging_table.read(), "static", ())
        self._swap.set(None)
        staging_table.overwrite(
            schemas.create_empty_df(self.spark, staging_table.schema)
        )

    def _put_merged(self, staging_table: Table, value: str | None, files: int) -> None:
        (outer_column,) = staging_table.partition_by
        writer = (
            staging_table.read(**{outer_column: [value]})
            .drop(outer_column)
            .coalesce(files)
            .write.partitionBy(LOAD_ID)
        )
        writer.options(
            partitionOverwriteMode="static", **self._file_options, **_NO_SUCCESS_FILE
        )
        writer.mode("overwrite").parquet(self._folder(_format_partition_value(value)))

    def _staged(self, *partition_by: str) -> Table:
        path = f"{self.path}_staged"
        encoding_options = {"plain": self.plain, "zstd_level": self.zstd_level}
        return Table(
            self.spark,
            path,
            self._stored_schema(),
            partition_by,
            rebalance=False,
            **encoding_options,
        )

    @property
    def _swap(self) -> AtomicDocument:
        return AtomicDocument(self.spark, f"{self.path}_staged.json")

    @property
    def _recorded_schema(self) -> AtomicDocument:
        return AtomicDocument(self.spark, f"{self.path}_schema.json")

    @property
    def _earlier_writes(self) -> AtomicDocument:
        return AtomicDocument(self.spark, f"{self.path}_earlier_writes.json")

    def _stored_schema(self) -> str:
        if not self.evolves:
            return self.schema
        if recorded_schema := self._recorded_schema.get():
            return recorded_schema
        return (
            self.read_all_columns().schema.toDDL() if self.partitions() else self.schema
        )

    def _write_empty(self, partition: Partition) -> None:
        empty_df = schemas.create_empty_df(self.spark, self._stored_schema()).drop(
            *self.partition_by
        )
        empty_df.write.options(**PARQUET_OPTIONS).mode("overwrite").parquet(
            self._folder(*map(_format_partition_value, partition))
        )

    def _folder(self, *values: str) -> str:
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def _folders(self, scope: dict[str, Collection]) -> list[str]:
        if not self.partition_by or not scope.keys() <= set(self.partition_by):
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(scope) or 'anything'}"
            )
        if not all(scope.values()):
            return []
        patterns = [
            _build_partition_glob(scope[name]) if name in scope else "*"
            for name in self.partition_by
        ]
        return glob(self.spark, self._folder(*patterns))

    def _gathered(self, df: DataFrame) -> DataFrame:
        derived_columns = {name: build_column() for name, build_column in self.derived}
        repartitioned_df = bundles.repartition_by_day(
            df.drop(*derived_columns),
            self.partition_by[0],
            self.together,
            self.cluster_by,
        )
        return (
            repartitioned_df.withColumns(derived_columns).select(df.columns)
            if derived_columns
            else repartitioned_df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.partition_by and self.rebalance:
            if self.wide:
                df = self._gathered(df)
            elif (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
            ):
                df = df.hint("rebalance", *self.partition_by)
            else:
                # Without AQE, Spark ignores the rebalance hint and every task would write a file for every day.
                df = repartition_with_salt(df, self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def _evolve(self, df: DataFrame) -> None:
        """Record the merged schema before ``df`` is written, so that it always covers every file."""
        if self.evolves:
            recorded_schema = self._recorded_schema.get()
            incoming_schema = df.schema.toNullable().toDDL()
            if incoming_schema != recorded_schema:
                existing_schemas = (
                    [self._stored_schema()]
                    if recorded_schema or self.partitions()
                    else []
                )
                self._recorded_schema.set(
                    schemas.merge_schemas(
                        self.spark, *existing_schemas, incoming_schema
                    )
                )

    @property
    def _file_options(self) -> dict[str, str]:
        options = _FILE_OPTIONS | {
            "parquet.compression.codec.zstd.level": str(self.zstd_level)
        }
        if self.delta_encoded:
            options["parquet.writer.version"] = "PARQUET_2_0"
        return options | {
            f"parquet.enable.dictionary#{field}": "false" for field in self.plain
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self._file_options).partitionBy(*self.partition_by)

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        spark = df.sparkSession
        # Skip row-count batching for unpartitioned tables: they are not bundled, and their input text can be any length.
        with shuffles_released(spark), (
            bundles.batched_by_rows(spark) if self.partition_by else nullcontext()
        ):
            self._writer(df).mode(mode).options(**options).parquet(self.path)

    def _overwrite(
        self, df: DataFrame, mode: str, metrics: Collection[Column]
    ) -> WriteResult:
        if mode == "dynamic":
            self._evolve(df)
        # Observe metrics after the shuffle, in the write tasks, so that a retried task is counted only once.
        observation = Observation()
        partition_values = F.array(
            *[F.col(name).cast("string") for name in self.partition_by]
        )
        observed_df = self._arranged(df).observe(
            observation,
            F.collect_set(partition_values.cast("array<string>")).alias("partitions"),
            *metrics,
        )
        self._save(observed_df, "overwrite", partitionOverwriteMode=mode)
        if mode == "static" and self.evolves:
            if self._earlier_writes.get():
                self._earlier_writes.set(None)
            # Record the schema last, so that an interrupted rewrite to a new schema is still seen as pending.
            self._recorded_schema.set(df.schema.toNullable().toDDL())
        observed_metrics = dict(observation.get)
        return WriteResult(
            frozenset(map(tuple, observed_metrics.pop("partitions"))), observed_metrics
        )

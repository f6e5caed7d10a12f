"""Helpers for reading file streams and starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spendloom.plans.warehouse import Warehouse
from spendloom.sources.files import glob

# Writes one micro-batch. The third argument is its load ID, which is stable across replays.
BatchWriter = Callable[[Warehouse, DataFrame, str], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class ContinuousMode:
    """Long-running stream settings: poll for files every ``interval`` and timestamp each batch with ``clock()``."""

    interval: str
    clock: Callable[[], datetime]


def _create_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` with an explicit schema, at most ``max_files`` per micro-batch."""
    return _create_stream_reader(spark, schema, max_files).parquet(folder)


def read_file_path_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``path`` and modification time (``written``) of each non-empty file in ``folder``.

    The files are not opened.
    """
    reader = (
        _create_stream_reader(spark, _BINARY_FILE_SCHEMA, max_files)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
    )
    return reader.load(folder).select(
        "path", F.unix_millis("modificationTime").alias("written")
    )


def last_written(spark: SparkSession, folder: str) -> int:
    """Return the latest modification time (epoch ms) of the files `read_file_path_stream` would find now, or 0."""
    if not glob(spark, folder):
        return 0
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files_df.agg(F.max(F.unix_millis("modificationTime"))).first()[0] or 0


def start(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: BatchWriter,
    continuous: ContinuousMode | None,
) -> StreamingQuery:
    """Start or resume the stream ``name``. Unless ``continuous`` is set, process the available data and stop."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write(
            warehouse.at(continuous.clock()) if continuous else warehouse,
            batch_df,
            f"{name}-{batch_id:06d}",
        )

    trigger = (
        {"processingTime": continuous.interval}
        if continuous
        else {"availableNow": True}
    )
    return (
        rows.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )

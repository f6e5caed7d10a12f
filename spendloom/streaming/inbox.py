"""Stream a billing export with schema evolution (new fields and wider numeric types).

A row stream keeps the schema it was started with. Any extra data in later files is lost permanently, because the
checkpoint marks those files as processed. A `FileSource` therefore streams only the file paths, and each
micro-batch reads its files using their own schemas.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import line_items
from spendloom.plans.warehouse import Warehouse
from spendloom.sources import exports
from spendloom.sources.json_lines import JsonExport
from spendloom.sources.registers import AtomicDocument
from spendloom.streaming import runner


@dataclass(frozen=True)
class FileSource:
    """A Parquet folder or JSON export monitored for new files, with at most ``max_files`` per micro-batch.

    If ``schema`` is set, Parquet files are read with that fixed schema, as in a row stream. Reading by path still
    allows column pruning in each job, whereas a row stream's batch decodes every field each time it is used.
    """

    source: exports.Source
    max_files: int | None = None
    schema: str | None = None

    @property
    def folder(self) -> str:
        return (
            self.source.source if isinstance(self.source, JsonExport) else self.source
        )


# A file source, or a streaming DataFrame of line items with a fixed schema.
StreamSource = FileSource | DataFrame


@dataclass(frozen=True)
class _Backlog:
    """Tracks progress through the files present at startup. ``last_written`` is their latest modification time."""

    last_written: int
    progress: AtomicDocument

    def outlasts(self, load_id: str, batch_max_mtime: int) -> bool:
        """Record a batch's latest file modification time and return whether unread files are known to remain."""
        batch_id = int(load_id.rpartition("-")[2])
        recorded_batch_id, max_read_mtime = (
            self.progress.get() if batch_id else None
        ) or (-1, 0)
        if recorded_batch_id not in (batch_id - 1, batch_id):
            # Batches with no recorded progress may have read any of the files.
            max_read_mtime = self.last_written
        max_read_mtime = max(max_read_mtime, batch_max_mtime)
        self.progress.set([batch_id, max_read_mtime])
        return max_read_mtime < self.last_written


def start(
    export: StreamSource,
    warehouse: Warehouse,
    name: str,
    write: runner.BatchWriter,
    end_date: date | None,
    continuous: runner.ContinuousMode | None,
    write_interim: runner.BatchWriter | None = None,
) -> StreamingQuery:
    """Start or resume a stream that passes validated line items to ``write``.

    Only items ingested between the configured start date and ``end_date``, inclusive, are passed on.
    A DataFrame stream over a folder can switch to a `FileSource` for that folder and reuse its checkpoint.
    In an ``availableNow`` run over a `FileSource`, ``write_interim`` handles the batches known not to be the last.
    """

    def validate_and_filter(items_df: DataFrame) -> DataFrame:
        return line_items.filter_by_ingest_date(
            exports.billing_export(items_df), warehouse.settings.start_date, end_date
        )

    if isinstance(export, DataFrame):
        return runner.start(
            validate_and_filter(export), warehouse, name, write, continuous
        )

    paths_df, backlog = (
        runner.read_file_path_stream(warehouse.spark, export.folder, export.max_files),
        None,
    )
    if write_interim and export.max_files and not continuous:
        progress = AtomicDocument(
            warehouse.spark, f"{warehouse.root}/{name}_files_read.json"
        )
        backlog = _Backlog(
            runner.last_written(warehouse.spark, export.folder), progress
        )

    def process_files(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        if file_mtimes := dict(batch_df.collect()):
            is_interim = (
                backlog
                and backlog.outlasts(load_id, max(file_mtimes.values()))
                and len(file_mtimes) == export.max_files
            )
            items_df = exports.read_export_files(
                warehouse.spark, export.source, list(file_mtimes), export.schema
            )
            (write_interim if is_interim else write)(
                warehouse, validate_and_filter(items_df), load_id
            )

    return runner.start(paths_df, warehouse, name, process_files, continuous)

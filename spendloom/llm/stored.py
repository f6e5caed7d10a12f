"""Persist expensive-to-compute tables across Spark sessions, along with the metadata needed to use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.errors import SpendloomError
from spendloom.session import PARQUET_OPTIONS
from spendloom.sources.registers import AtomicDocument


def _manifest(spark: SparkSession, path: str) -> AtomicDocument:
    return AtomicDocument(spark, f"{path}/_manifest.json")


def write(df: DataFrame, path: str, kind: str, **metadata: object) -> None:
    """Write ``df`` to the new directory ``path``. The manifest is written last and marks the table as complete."""
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    _manifest(df.sparkSession, path).set(
        {"kind": kind, "schema": df.schema.toDDL(), "facts": metadata}
    )


def read(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, dict]:
    """Return the DataFrame and metadata of a fully written table of the given ``kind``."""
    manifest = _manifest(spark, path).get()
    if not manifest or manifest["kind"] != kind:
        raise SpendloomError(f"{path} holds no complete {kind}")
    return spark.read.schema(manifest["schema"]).parquet(path), manifest["facts"]

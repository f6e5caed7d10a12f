"""Utilities for listing files and reading Parquet directories with mixed schemas.

By default, Spark infers the schema from one file and drops any extra fields in the others. It can merge the footers
of many files in one job, but fails when a type has changed, so files are split into runs with compatible schemas.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps a partition column to a predicate that selects which partition values to read.
PartitionFilters = Mapping[str, Callable[[str], bool]]

_PARTITION_PATTERN = re.compile(r"/([^/=]+)=([^/]*)(?=/)")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern`` on the Hadoop file system it refers to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _prune_paths(paths: list[str], filters: PartitionFilters) -> list[str]:
    """Return the paths whose partitions match ``filters``. If none match, return the last one to provide a schema."""

    def matches_filters(path: str) -> bool:
        return all(
            filters[name](value)
            for name, value in _PARTITION_PATTERN.findall(f"{path}/")
            if name in filters
        )

    return [
        escape_glob(path)
        for path in sorted(filter(matches_filters, paths)) or sorted(paths)[-1:]
    ]


def list_top_level_partitions(
    spark: SparkSession, source: str, **filters: Callable[[str], bool]
) -> list[str]:
    """Return the top-level partitions pruned by ``filters``, or ``source`` itself if it has none for those columns."""
    return _prune_paths(
        [path for name in filters for path in glob(spark, f"{source}/{name}=*")],
        filters,
    ) or [source]


def _list_data_files(
    spark: SparkSession, source: str, filters: PartitionFilters
) -> list[str]:
    """List the data files under ``source`` without descending into pruned top-level partitions."""
    partition_dirs = list_top_level_partitions(spark, source, **filters)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(partition_dirs)
    )
    return _prune_paths([unquote(uri) for uri in files_df.inputFiles()], filters)


def _iter_schema_runs(
    files: list[str], read_schema: Callable[..., StructType]
) -> Iterator[tuple[StructType, list[str]]]:
    """Yield the merged schema and paths of each run of consecutive files with compatible schemas.

    Schema changes are rare, so a binary search over individual footers finds them. One job then verifies each run.
    """
    first_schema = read_schema(files[0])
    if first_schema != read_schema(files[-1]):
        split_index = bisect_left(
            files,
            True,
            1,
            len(files) - 1,
            key=lambda file: read_schema(file) != first_schema,
        )
    else:
        try:
            merged_schema = read_schema(*files)
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            split_index = len(files) // 2
        else:
            yield merged_schema, files
            return
    yield from _iter_schema_runs(files[:split_index], read_schema)
    yield from _iter_schema_runs(files[split_index:], read_schema)


def read_by_schema(
    spark: SparkSession, source: str, **filters: Callable[[str], bool]
) -> list[DataFrame]:
    """Read the Parquet files under ``source`` into one DataFrame per schema, preserving all fields and types.

    ``filters`` prune partition directories by value. Callers must still filter the rows.
    """
    files = _list_data_files(spark, source, filters)
    if len(files) <= 1 and not any(map(_PARTITION_PATTERN.search, files)):
        return [spark.read.parquet(source)]
    return _group_and_read_files(spark, source, files)


def read_files_by_schema(
    spark: SparkSession, source: str, paths: Iterable[str], schema: str | None = None
) -> list[DataFrame]:
    """Read only ``paths`` under ``source``, as in `read_by_schema`. If given, ``schema`` applies to every file."""
    files = [escape_glob(path) for path in sorted(paths)]
    return (
        _read_schema_groups(spark, source, {schema: files})
        if schema
        else _group_and_read_files(spark, source, files)
    )


def _group_and_read_files(
    spark: SparkSession, source: str, files: list[str]
) -> list[DataFrame]:
    @cache
    def read_schema(*paths: str) -> StructType:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema

    files_by_schema = defaultdict(list)
    for schema, run_files in _iter_schema_runs(files, read_schema):
        files_by_schema[schema.toDDL()] += run_files
    return _read_schema_groups(spark, source, files_by_schema)


def _read_schema_groups(
    spark: SparkSession, source: str, files_by_schema: Mapping[str, list[str]]
) -> list[DataFrame]:
    roots = glob(spark, source)
    # Partition columns are discovered below the source path. A glob that matches multiple paths has none.
    options = (
        {"basePath": roots[0]}
        if len(roots) == 1 and glob(spark, f"{source}/*=*")
        else {}
    )
    return [
        spark.read.schema(schema).options(**options).parquet(*paths)
        for schema, paths in files_by_schema.items()
    ]

"""SparkSession setup, and the shared scratch storage that jobs use to truncate lineage."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALT_COLUMN = "_salt"
_SALTING_ROW_THRESHOLD = 100_000
_ROWS_PER_TASK = 1_000_000
_MAX_CONCURRENT_JOBS = 16

# Parquet checksums its own pages. On a local disk Hadoop would add a checksum file for every data file,
# which nearly doubles the cost of writing many daily partitions. Other file systems ignore these options.
PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("spendloom")
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every column doubles the time to build the wide plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(options or {}))
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults for configs that are not already set. None of them affects query results."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        SHUFFLE_PARTITIONS_KEY: cores if _is_local(spark) else max(200, 4 * cores),
        # A small table still has a file per day, so its write should not be coalesced into one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # These tables compress so well that they expand 20x when read. Both the broadcast size
        # estimate and the amount of data that each task reads and sorts must account for that.
        "spark.sql.sources.fileCompressionFactor": 20,
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "64k",
        # The JVM never JIT-compiles longer methods, such as the wide table's, so have Spark fall back to short ones.
        "spark.sql.codegen.hugeMethodLimit": 8000,
    }
    if _is_local(spark):
        # Listing local directories is so fast that one task per directory would be pure overhead.
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    else:
        # AQE coalesces small partitions, but cannot split the partitions of an aggregation.
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = max(
            2000, 64 * cores
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    return spark


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write finishes, unless the session already configures shuffle cleanup.

    By default they remain until garbage collection, so they accumulate in a job with many writes.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def spread(rows: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """Repartition round-robin to parallelize work that is expensive per row, even when the data is small."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    return rows.repartition(
        num_partitions
        if max_partitions is None
        else max(1, min(num_partitions, max_partitions))
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of all hashable columns, which keeps partitioning deterministic across task retries."""
    return F.xxhash64(
        *[
            f"`{name}`"
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )


def repartition_with_salt(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns``, salting large groups by size. The key must have low cardinality, such as a date."""
    key_hash = F.xxhash64(*columns)
    count = F.col("count")
    large_groups = (
        rows.groupBy(key_hash.alias("group"))
        .count()
        .where(count > _SALTING_ROW_THRESHOLD)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = F.ceil(
        F.greatest(
            count / _ROWS_PER_TASK,
            cores * count / large_groups.agg(F.sum(count)).scalar(),
        )
    )
    entries = large_groups.select(F.struct("group", num_buckets).alias("entry"))
    buckets_by_key = entries.agg(F.map_from_entries(F.collect_list("entry"))).scalar()
    salt = F.pmod(row_hash(rows), F.try_element_at(buckets_by_key, key_hash))
    return (
        rows.withColumn(_SALT_COLUMN, salt)
        .repartition(*columns, _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded input, which Spark would otherwise estimate at its pre-explode size."""
    return rows.hint("merge")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise SettingsError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    temp_dir = tempfile.TemporaryDirectory(
        prefix="spendloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result is computed once and survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner its actual size.
    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**PARQUET_OPTIONS, **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, **options: str
) -> tuple[DataFrame, dict[str, object]]:
    """`materialize` ``rows`` and observe named aggregate metrics during the write, avoiding a separate job."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics), **options), dict(
        observation.get
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent Spark jobs concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()

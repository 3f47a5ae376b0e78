"""Parallelism helpers for cases where Spark, which sizes partitions by compressed bytes, creates too few tasks."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from rainshed.plans.physical import estimated_bytes

# A reading takes about 5 bytes on disk, but 200 to 300 in memory during a sort or aggregation.
TASK_ROWS = 1_000_000
# Spark's default minimum input size for a file scan task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SCAN_CONF_LOCK = RLock()


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all of them, then return or raise in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores. Size-based partitioning would put small but compute-heavy rows in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def leaves_cores_idle(scan: DataFrame) -> bool:
    """Return whether a table's files are too small to produce scan tasks for half of the cores."""
    core_count = scan.sparkSession.sparkContext.defaultParallelism
    return estimated_bytes(scan) < _MIN_SPLIT_BYTES * core_count / 2


def compute_task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return the task count needed for at most :data:`TASK_ROWS` rows per task: 1 or a multiple of the core count.

    Counts ``df`` unless ``row_count`` (exact or an upper bound) is given, so the input should be materialized.
    """
    row_count = df.count() if row_count is None else row_count
    min_tasks = ceil(row_count / TASK_ROWS)
    core_count = df.sparkSession.sparkContext.defaultParallelism
    return core_count * ceil(min_tasks / core_count) if min_tasks > 1 else 1


def repartition_by_columns(
    df: DataFrame, *columns: str, row_count: int | None = None
) -> DataFrame:
    """Hash-partition a materialized DataFrame by ``columns``, scaling the partition count with the row count."""
    task_count = compute_task_count(df, row_count)
    return (
        df.repartition(task_count, *columns)
        if task_count > 1
        else df.repartition(*columns)
    )


def _repartition_round_robin(df: DataFrame, task_count: int) -> DataFrame:
    # A plain repartition sorts each input split first. Materialized rows keep their order across task retries.
    partition_id = (monotonically_increasing_id() % task_count).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(task_count, "_task")


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame evenly regardless of skew, scaling partitions with the row count."""
    task_count = compute_task_count(df)
    return (
        _repartition_round_robin(df, task_count).drop("_task") if task_count > 1 else df
    )


def distinct_bounded(df: DataFrame, *key_columns: str) -> DataFrame:
    """Run ``distinct`` with bounded task sizes on materialized input that has few distinct rows per key.

    Spark would hold all distinct rows of an input split in one task. Instead, rows are repartitioned round-robin
    and deduplicated within each partition first, so heavily duplicated rows do not skew the shuffle by key.
    """
    if (task_count := compute_task_count(df)) == 1:
        return df.distinct()
    return (
        _repartition_round_robin(df, task_count)
        .distinct()
        .drop("_task")
        .repartition(task_count, *key_columns)
        .distinct()
    )


@contextmanager
def divided_scans(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily split file scans into roughly ``min_partitions`` or more partitions.

    The setting is session-wide, so threads that need to raise it are serialized with a lock.
    """
    if min_partitions <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _SCAN_CONF_LOCK:
        previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
        spark.conf.set(
            _MIN_PARTITIONS_CONF, max(min_partitions, int(previous_value or 0))
        )
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_MIN_PARTITIONS_CONF)
            else:
                spark.conf.set(_MIN_PARTITIONS_CONF, previous_value)

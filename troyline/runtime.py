"""Spark session utilities for shared storage, partition sizing, caching and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_MIN_TASKS_KEY = "troyline.fewestTasks"

# A row of a sorted series takes about 3 bytes on disk but over 100 in an aggregation, so Spark's default partition
# size would need gigabytes of memory per task.
_FILE_BYTES_PER_TASK = 2**22
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _FILE_BYTES_PER_TASK,
    "spark.sql.files.openCostInBytes": 2**17,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**23,
}
_FILE_SAMPLE_SIZE = 32


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints. Only a local session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="troyline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_storage_root(spark: SparkSession) -> str:
    """Return a unique storage root under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/troyline/{uuid.uuid4().hex}"


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a stage dominated by compute or file-open cost rather than data size.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input file size to keep task size bounded.

    Inside ``small_tasks``, use the block's partition count if sufficient, so steps on the same key share a shuffle.
    """
    spark = rows.sparkSession
    min_partitions = (
        get_shuffle_partitions(spark) if spark.conf.get(_MIN_TASKS_KEY, None) else 0
    )
    return rows.repartition(max(estimate_task_count(rows), min_partitions), *keys)


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate one task per few megabytes of input files, rounded up to a multiple of the core count."""
    spark = tables[0].sparkSession
    paths = sorted({path for rows in tables for path in rows.inputFiles()})
    sample_sizes = [
        _get_file_size(spark, path)
        for path in paths[:: len(paths) // _FILE_SAMPLE_SIZE + 1]
    ]
    total_bytes = len(paths) * sum(sample_sizes) / max(len(sample_sizes), 1)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(
            total_bytes
            / _get_byte_limit(spark, "spark.sql.files.maxPartitionBytes")
            / cores
        ),
        1,
    )


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the task count with the input size of ``tables``."""
    spark = tables[0].sparkSession
    num_tasks = estimate_task_count(*tables)
    settings = {key: _get_byte_limit(spark, key) for key in _BYTE_LIMITS}
    settings |= {
        _MIN_TASKS_KEY: num_tasks,
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps every core busy. Clusters get more, as they may gain or lose executors."""
    min_tasks = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_MIN_TASKS_KEY, "0"))
    )
    return (
        min_tasks if _is_local(spark) else max(min_tasks, get_shuffle_partitions(spark))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing tasks at the target parallelism. By default, Spark starts one per directory."""
    return session_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_target_parallelism(spark),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so losing an executor only causes a recompute.

    The cache is partitioned by size and materialized eagerly, so plans inside the block have accurate statistics.
    """
    with session_setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_KEY, True):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    # Set the config once up front, so an action that caches doesn't change it while the others are running.
    with session_setting(
        spark, _CACHED_PLAN_PARTITIONING_KEY, True
    ), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_byte_limit(spark: SparkSession, key: str) -> int:
    """Return the tuned byte limit for config ``key``, or the session's value if it is lower."""
    configured_size = spark.conf.get(key, None) or str(_BYTE_LIMITS[key])
    return min(
        _BYTE_LIMITS[key],
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            configured_size
        ),
    )


def _get_file_size(spark: SparkSession, uri: str) -> int:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

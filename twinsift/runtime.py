"""Cluster utilities for shared storage, checkpointing, parallelism and concurrent writes."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
SPLITS_PER_CORE = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


class _CheckpointScope(threading.local):
    """Tracks DataFrames checkpointed in a thread's innermost ``temporary_checkpoints`` block, if any."""

    made: list[DataFrame] | None = None

    def note(self, frame: DataFrame) -> DataFrame:
        if self.made is not None:
            self.made.append(frame)
        return frame

    def __reduce__(self) -> tuple:
        # This module is pickled by value for tasks, so omit the driver-only DataFrames.
        return type(self), ()


_checkpoint_scope = _CheckpointScope()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="twinsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss.

    Upstream shuffle files are released immediately. Spark would otherwise keep them until the
    next driver garbage collection, letting them accumulate in multi-step jobs.
    """
    get_shared_dir(frame.sparkSession)
    # Use a separate query plan so the caller can still execute ``frame`` after shuffle cleanup.
    copy_df = frame.select("*")
    checkpointed_df = copy_df.checkpoint()
    copy_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _checkpoint_scope.note(checkpointed_df)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoint files of DataFrames this thread materialized in the block.

    Spark keeps them indefinitely by default, or until driver garbage collection if cleanup is on.
    """
    outer_checkpoints, _checkpoint_scope.made = _checkpoint_scope.made, []
    try:
        yield
    finally:
        checkpoints, _checkpoint_scope.made = _checkpoint_scope.made, outer_checkpoints
        for frame in checkpoints:
            checkpoint_path = (
                frame._jdf.queryExecution().logical().rdd().getCheckpointFile()
            )
            if checkpoint_path.isDefined():
                _delete_dir(frame.sparkSession, checkpoint_path.get())


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate checkpoints."""
    with temporary_checkpoints():
        result_df = materialize(build())
        _checkpoint_scope.made.pop()
    return _checkpoint_scope.note(result_df)


@contextmanager
def staged_by(frame: DataFrame, column: str) -> Iterator[DataFrame]:
    """Stage ``frame`` in the shared directory, partitioned by ``column`` to enable partition
    pruning, and yield the staged data. The staging directory is deleted on exit."""
    spark = frame.sparkSession
    staging_dir = make_unique_path(spark, "staged")
    try:
        frame.write.partitionBy(column).parquet(staging_dir)
        yield spark.read.schema(frame.schema).parquet(staging_dir)
    finally:
        _delete_dir(spark, staging_dir)


def _delete_dir(spark: SparkSession, owned_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(owned_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def estimate_scan_bytes(scan_df: DataFrame) -> int:
    """Estimate a scan's input size from optimizer statistics, without running a job."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-bound stage, regardless of data size."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    Large inputs already have enough splits and are returned without a shuffle.
    """
    num_cores = get_total_cores(scan_df.sparkSession)
    num_splits = scan_df.rdd.getNumPartitions()
    return (
        scan_df
        if num_splits > SPLITS_PER_CORE * num_cores
        else scan_df.repartition(max(num_cores, num_splits))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

"""Helpers for running jobs on a cluster whose executors can be lost at any time."""

import math
import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Readings compress so well that 1 MB of Parquet expands to 20 MB or more during a sort.
FILE_BYTES_PER_SORT = 2 << 20

# Above this partition count, Spark buffers and spills shuffle output instead of streaming it.
_STREAMED_PARTITIONS = 200
_UNKNOWN_BYTES = (1 << 63) - 1


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this count explicitly stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def sorting_tasks(df: DataFrame) -> int | None:
    """Estimate the task count needed to sort ``df`` in memory, or None if the default suffices.

    The estimate uses source file sizes from plan statistics and reads no data. Spark would use the
    compressed shuffle size instead, and never adds tasks. The result is capped at 200 or the
    session's number of shuffle partitions, whichever is larger.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    num_tasks = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / FILE_BYTES_PER_SORT
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(num_tasks, max(shuffle_partitions, _STREAMED_PARTITIONS))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

"""Broadcast, materialization and partitioning decisions based on a DataFrame's input size."""

from pyspark.sql import DataFrame

from waymark.session import task_count
from waymark.sources.scratch import materialize

# Minimum input bytes needed to justify the overhead of a task.
MIN_TASK_BYTES = 256 * 1024

# At or above this many input bytes per core, the scan already has enough parallelism.
FULL_TASK_BYTES = 2 * 1024 * 1024

# This many bytes on disk take about 200 MB of memory in a sort or aggregation task.
SHUFFLE_TASK_BYTES = 8 * 1024 * 1024
MAX_SHUFFLE_TASKS = 100_000

# Sources without size statistics report at least this value.
UNKNOWN_BYTES = 2**60


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the sources that ``rows`` reads.

    Returns at least ``UNKNOWN_BYTES`` if any source lacks size statistics.

    The result is an upper bound for filters, aggregates and joins on unique keys. The optimiser's
    estimate is unusable for these because it multiplies the sizes of joined tables.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` is small enough to broadcast, assuming it doesn't exceed its input."""
    return estimate_input_bytes(rows) <= get_broadcast_threshold(rows)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame unless its input is too small to justify the cost."""
    return rows if fits_broadcast(rows) else materialize(rows)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to use idle cores for expensive work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(rows)
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and input_bytes < num_cores * FULL_TASK_BYTES
        else rows
    )


def estimate_partition_count(rows: DataFrame, growth: float = 1) -> int:
    """Estimate the partitions needed for ``growth`` times the input size to fit in task memory.

    Returns 0 if the input size is unknown.
    """
    input_bytes = estimate_input_bytes(rows)
    num_partitions = min(
        int(input_bytes * growth / SHUFFLE_TASK_BYTES), MAX_SHUFFLE_TASKS
    )
    return num_partitions if input_bytes < UNKNOWN_BYTES else 0


def choose_shuffle_partitions(rows: DataFrame, growth: float = 1) -> int | None:
    """Return the shuffle partition count for a large input, or None to let Spark decide."""
    spark = rows.sparkSession
    num_partitions = estimate_partition_count(rows, growth)
    return (
        max(num_partitions, task_count(spark))
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def partition_by(rows: DataFrame, *keys: str, growth: float = 1) -> DataFrame:
    """Repartition by ``keys`` so that downstream steps on those keys share one shuffle.

    The partition count scales with the input size.
    """
    num_partitions = choose_shuffle_partitions(rows, growth)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )

"""Helpers for skew detection and partition sizing."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from meterbook.storage.scratch import materialize

GROUP_LIMIT_SETTING = "spark.meterbook.maxGroupRows"
# Roughly the number of usage lines that fit in a typical shuffle partition.
DEFAULT_GROUP_LIMIT = 2**18
# Blocks well under the limit balance better when several hash to the same task.
MAX_BLOCK_BITS = 15
MAX_BROADCAST_ROWS = 50_000
TASK_ROWS_SETTING = "spark.meterbook.taskRows"
# Roughly the number of billed lines a task can sort without spilling.
DEFAULT_TASK_ROWS = 250_000


def group_limit(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task. Larger groups are considered *skewed*."""
    return max(int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))), 2)


def block_bits(spark: SparkSession) -> int:
    """Return how many low bits of a unique id a block spans, keeping it within the group limit."""
    return min(group_limit(spark).bit_length() - 1, MAX_BLOCK_BITS)


def fits_one_task(spark: SparkSession, max_rows: int | None) -> bool:
    """Return whether a group of at most ``max_rows`` rows is known to be within the group limit."""
    return max_rows is not None and max_rows <= group_limit(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all shuffle partitions before a step that multiplies its rows.

    Adaptive execution would otherwise coalesce it into too few tasks based on its current size.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def is_large(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` is known to make materializing cheaper than reshuffling."""
    return (row_count or 0) > 2 * _rows_per_task(spark)


def estimate_task_count(spark: SparkSession, row_count: int | None) -> int | None:
    """Return the number of tasks for ``row_count`` rows, or None if one per core is enough."""
    num_tasks = ceil((row_count or 0) / _rows_per_task(spark))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_tasks, shuffle_partitions(spark))


def repartition_by_row_count(
    df: DataFrame, row_count: int | None, *keys: str
) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the number of partitions with ``row_count``."""
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def range_repartition_by_row_count(
    df: DataFrame, row_count: int | None, *keys: str
) -> DataFrame:
    """Range-partition ``df``, sized as in ``repartition_by_row_count``. Reads ``df`` twice."""
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else df.repartitionByRange(*keys)
    )


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Mark a narrow table for broadcast if the bound ``at_most``, or else its count, is small."""
    if at_most is None or at_most > MAX_BROADCAST_ROWS:
        at_most = df.count()
    return broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of the skewed groups, broadcast if small, or None if there are none."""
    group_counts = df.groupBy(*keys).count()
    skewed_keys = materialize(
        group_counts.where(f"count > {group_limit(df.sparkSession)}").drop("count")
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)

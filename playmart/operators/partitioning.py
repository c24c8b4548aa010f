"""Helpers for sizing partitions and distributing rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    rand,
    spark_partition_id,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName
from playmart.functions.epoch import CALENDAR_START_MS, SECOND_MS, to_micros

# Target input size for a task with expensive per-row work.
COSTLY_TASK_BYTES = 8 * 1024 * 1024
# Below this size, repartitioning takes longer than processing the input.
SPREAD_MIN_BYTES = 512 * 1024
# Spark's file splits are at least 4 MB, so inputs of this size or larger already use at least half of the cores.
SPREAD_MAX_BYTES_PER_CORE = 2 * 1024 * 1024
# Rows in the same second can span this many partitions. Finer slices would exceed double precision.
SLICES_PER_SECOND = 2**14
# Rows with a null timestamp are partitioned under this second, just before the calendar starts.
NULL_SENTINEL_SECOND = CALENDAR_START_MS // SECOND_MS - 1


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_salt(df: DataFrame) -> Column:
    """Return a salt for spreading rows that share a hot key.

    It depends on a row's values and its partition id but not on row order, so it is deterministic
    across task retries and still spreads exact duplicates.
    """
    return xxhash64(*df.columns, spark_partition_id())


def task_count(df: DataFrame) -> int:
    """Choose a task count for expensive work on `df` by size, between the core and shuffle partition counts."""
    spark = df.sparkSession
    target_tasks = max(
        estimated_bytes(df) // COSTLY_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(target_tasks, shuffle_partitions(spark))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few file splits to use every core. Large inputs are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        SPREAD_MIN_BYTES < estimated_bytes(df) < cores * SPREAD_MAX_BYTES_PER_CORE
    )
    return df.repartition(cores) if should_repartition else df


def fits_single_task(df: DataFrame) -> bool:
    """Return whether processing `df` in one task is cheaper than a shuffle. False if broadcasts are disabled."""
    return estimated_bytes(df) <= min(
        SPREAD_MIN_BYTES, df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, avoiding the shuffle for tiny inputs such as most catalogue batches."""
    return (df.coalesce(1) if fits_single_task(df) else df).distinct()


def repartition_fully(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions, ahead of a step that explodes rows.

    Adaptive query execution only considers input size, and would coalesce partitions that are about to grow.
    """
    return df.repartition(task_count(df), *keys)


def sort_across_partitions(
    df: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally using range partitioning. By default adaptive query execution sets the partition count.

    Unlike `orderBy`, this lets a heavily skewed value span several partitions.
    """
    range_keys = [*order, row_salt(df)]
    partitioned = (
        df.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else df.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*order)


def sort_by_time(
    df: DataFrame, time_col: str, reference_df: DataFrame, then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort like `sort_across_partitions` by a `time_col` in whole seconds, but compute `df` only once.

    Spark would compute it twice, first to sample the range bounds. Here the bounds come from the same column
    of `reference_df`, whose time distribution should be similar to that of `df`.

    `then_by` orders the rows within a second, which must then stay in one partition. If a second would fill
    more than a partition, this falls back to letting Spark sample bounds over all the sort columns.
    """
    num_tasks = task_count(reference_df)
    epoch_second = coalesce(to_micros(time_col) / 1_000_000, lit(NULL_SENTINEL_SECOND))
    reference_times = reference_df.select((epoch_second + rand(0)).alias("moment"))
    bounds = reference_times.approxQuantile(
        "moment", [i / num_tasks for i in range(1, num_tasks)], 0.1 / num_tasks
    )
    if then_by:
        bounds = [math.floor(bound) for bound in bounds]
        if len(set(bounds)) < len(bounds):
            return sort_across_partitions(df, [time_col, *then_by])

    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds) or {0}), math.inf],
        inputCol="_at",
        outputCol="_range",
    )
    salted_time = (
        epoch_second + pmod(row_salt(df), lit(SLICES_PER_SECOND)) / SLICES_PER_SECOND
    )
    bucketed = bucketizer.transform(df.withColumn("_at", salted_time)).drop("_at")
    partitioned = bucketed.repartitionById(num_tasks, col("_range").cast("int")).drop(
        "_range"
    )
    return partitioned.sortWithinPartitions(time_col, *then_by)

"""Ranking and row numbering without sending a whole table or a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from playmart.functions.columns import ColumnOrName
from playmart.operators.frames import literal_rows
from playmart.operators.partitioning import sort_across_partitions
from playmart.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Keep the first `count` rows of each group, numbered from 1 as `rank`.

    Spark applies this limit in every task before the shuffle, so skewed groups are reduced on the map side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by the `order` columns, with nulls lowest. Other columns are dropped."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order)).alias("_best"))
        .select(*keys, "_best.*")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    start: int = 0,
    cumulate: str | None = None,
) -> DataFrame:
    """Sort rows globally and add consecutive row numbers from `start` as `output_col`.

    If `cumulate` names an integer column, its `running_sum` in that order and its `total_sum` are added too.
    """
    return number_sorted_rows(
        sort_across_partitions(df, order), output_col, start, cumulate
    )


def number_sorted_rows(
    df: DataFrame, output_col: str, start: int = 0, cumulate: str | None = None
) -> DataFrame:
    """Add row numbers like `number_rows` to input that is already globally sorted.

    The input is materialized first, because sampled range bounds would differ in a second pass. Only one row
    per partition is collected and broadcast.
    """
    # Within one partition, these ids are consecutive.
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = materialize(df.withColumns(id_cols))
    partition_stats = indexed.groupBy("_part").agg(
        F.min("_id"), F.count("*"), F.sum(cumulate or lit(0))
    )

    offsets, next_number, running_sum = [], start, 0
    for partition_id, first_id, row_count, partition_sum in sorted(
        partition_stats.collect()
    ):
        offsets.append((partition_id, next_number - first_id, running_sum))
        next_number += row_count
        running_sum += partition_sum
    offsets_df = literal_rows(
        df.sparkSession, offsets, "_part int, _shift bigint, _sum_before bigint"
    )

    new_cols = {output_col: col("_id") + col("_shift")}
    if cumulate:
        new_cols["running_sum"] = col("_sum_before") + F.sum(cumulate).over(
            Window.partitionBy("_part").orderBy("_id")
        )
        new_cols["total_sum"] = lit(running_sum).cast("bigint")
    return (
        indexed.join(broadcast(offsets_df), "_part")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )

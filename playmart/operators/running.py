"""Running aggregates over ordered groups of any size.

A window partitioned by user or session sends the whole group to one task. Here each group is split into
blocks of adjacent positions instead. A first window runs over one summary row per block and computes
the contribution of the other blocks. That result is added to the block as a boundary row, and a second
window runs within each block. Lag, lead, forward fill and running totals can all be expressed as a min,
max or sum over the preceding or following rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit

from playmart.functions.columns import ColumnOrName, as_column, floor_to

# `F.min`, `F.max` or `F.sum`: an aggregate that also combines its own partial results.
Aggregate = Callable[[ColumnOrName], Column]


class RunningAggregate(NamedTuple):
    """An aggregate over the rows before or after each row; see `preceding` and `following`."""

    aggregate: Aggregate
    value: Column
    looks_back: bool

    def over(self, column: str, partition_keys: Sequence[str], position: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(
            position if self.looks_back else desc(position)
        )
        return self.aggregate(column).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )


def preceding(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate `value` over the group's rows at strictly smaller positions."""
    return RunningAggregate(aggregate, as_column(value), looks_back=True)


def following(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate `value` over the group's rows at strictly greater positions."""
    return RunningAggregate(aggregate, as_column(value), looks_back=False)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    block_width: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column for each of the `aggregates`, which is null where its window frame is empty.

    `position` is a non-null bigint column. A task receives either a group's rows within
    `block_width` positions, or one row for each of the group's blocks.
    """
    block_keys = [*keys, "_block"]
    values = {name: spec.value for name, spec in aggregates.items()}
    with_blocks = rows.withColumns(
        {"_block": floor_to(position, block_width), **values}
    )

    boundary_offsets = sorted(
        {-1 if spec.looks_back else block_width for spec in aggregates.values()}
    )
    boundary_rows = (
        with_blocks.groupBy(*block_keys)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {name: spec.over(name, keys, "_block") for name, spec in aggregates.items()}
        )
        .dropna("all", subset=list(aggregates))
        .withColumn("_side", explode(lit(boundary_offsets)))
        .withColumn(position, col("_block") + col("_side"))
    )
    return (
        with_blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: spec.over(name, block_keys, position)
                for name, spec in aggregates.items()
            }
        )
        .filter("_side IS NULL")
        .drop("_block", "_side")
    )

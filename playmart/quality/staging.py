"""Audits of the staging tables before the star schema is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    octet_length,
    stack,
    when,
    zeroifnull,
)

from playmart.functions.columns import all_of
from playmart.operators.frames import literal_rows
from playmart.operators.partitioning import repartition_small_input
from playmart.operators.running import preceding, with_running_aggregates
from playmart.star.events import ITEMS_PER_BLOCK, SESSION_KEY, session_items
from playmart.warehouse import TableSpec


def profile(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute null counts, distinct counts and string statistics for each column in a single scan."""
    # Unpivot all columns into one value column per data type.
    value_columns = {
        dtype: f"as_{dtype}" for dtype in ("string", *spec.columns.values())
    }
    typed_nulls = {dtype: lit(None).cast(dtype) for dtype in value_columns}
    stack_args = []
    for position, (name, column_type) in enumerate(spec.columns.items()):
        stack_args += [
            lit(position),
            *(
                name if dtype == column_type else typed_nulls[dtype]
                for dtype in value_columns
            ),
        ]
    unpivoted = (
        repartition_small_input(df)
        .select(stack(lit(len(spec.columns)), *stack_args))
        .toDF("position", *value_columns.values())
    )

    value_count = col("count")
    is_null = all_of(map(isnull, value_columns.values()))
    column_stats = (
        unpivoted.groupBy("position", *value_columns.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(is_null, value_count)).alias("nulls"),
            count_if(~is_null).alias("distinct_values"),
            F.sum(when(col("as_string") == "", value_count)).alias("empties"),
            F.max(octet_length("as_string")).alias("max_bytes"),
        )
    )
    column_metadata = [
        (position, spec.name, name, name in spec.text_columns)
        for position, name in enumerate(spec.columns)
    ]
    ddl = "position int, table_name string, column_name string, is_text boolean"
    return (
        literal_rows(df.sparkSession, column_metadata, ddl)
        .join(column_stats, "position", "left")
        .fillna(0, ["row_count", "nulls", "distinct_values"])
        .withColumn("empties", when(col("is_text"), zeroifnull("empties")))
        .drop("position", "is_text")
    )


def session_item_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing item numbers within each session, which indicate events lost upstream."""
    item = col("item")
    previous_item = col("previous")
    items = session_items(events).select(*SESSION_KEY, item).distinct()
    items_with_previous = with_running_aggregates(
        items, SESSION_KEY, "item", ITEMS_PER_BLOCK, previous=preceding(F.max, item)
    )
    return items_with_previous.filter(item - previous_item > 1).select(
        *SESSION_KEY,
        (previous_item + 1).cast("int").alias("first_missing"),
        (item - 1).cast("int").alias("last_missing"),
    )

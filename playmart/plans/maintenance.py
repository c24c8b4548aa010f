"""Star schema maintenance: sorting, compaction, ID assignment, deduplication and backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from playmart.operators.partitioning import (
    estimated_bytes,
    sort_across_partitions,
    sort_by_time,
)
from playmart.operators.ranking import number_sorted_rows
from playmart.schema import SONGPLAYS, TIME
from playmart.scratch import materialize
from playmart.star.dimensions import with_calendar_units
from playmart.star.fact import FACT_COLUMNS
from playmart.warehouse import Snapshot, Table, Warehouse, commit_in_order

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Minimum file count for a sorted table, so that range queries can skip files even when the table is small.
MIN_SORTED_FILES = 8


def write_sorted(snapshot: Snapshot, df: DataFrame) -> None:
    """Overwrite a sorted table with a file-backed DataFrame, sorted in ascending order across all output files."""
    num_files = max(_target_file_count(df), MIN_SORTED_FILES)
    sorted_rows = sort_across_partitions(df, [snapshot.table.spec.sort_by], num_files)
    commit_in_order(snapshot.replacing(sorted_rows).in_given_order())


def compact(table: Table) -> None:
    """Compact a table's files without changing its rows. Each append writes its own, independently sorted files.

    For a partitioned table, only partitions made up of multiple writes are rewritten.
    """
    snapshot = table.current()
    if table.spec.sort_by:
        write_sorted(snapshot, snapshot.read())
    elif table.spec.partition_by:
        fragmented = table.fragmented_partitions()
        df = snapshot.read(fragmented).withColumn(
            "_partition", expr(table.spec.partition_by)
        )
        snapshot.replace(df.hint("rebalance", "_partition"), partitions=fragmented)
    else:
        snapshot.replace(snapshot.read().coalesce(_target_file_count(snapshot.read())))


def append_with_dense_ids(
    warehouse: Warehouse, fact_rows: DataFrame, timed_like: DataFrame | None = None
) -> DataFrame:
    """Append fact rows with consecutive IDs that continue the existing sequence, and return the appended rows.

    IDs are deterministic: they follow the sort order of all columns, `start_time` first. To avoid recomputing
    a join, pass a cheaper DataFrame with a similar time distribution, such as the source plays, as `timed_like`.
    """
    fact_table, (time_column, *tiebreakers) = warehouse[SONGPLAYS], FACT_COLUMNS
    sorted_rows = sort_by_time(
        fact_rows,
        time_column,
        fact_rows if timed_like is None else timed_like,
        tiebreakers,
    )
    rows_with_ids = number_sorted_rows(
        sorted_rows, SONGPLAYS.identity, start=fact_table.commits.latest().next_id
    )
    commit_in_order(fact_table.appending(rows_with_ids).in_given_order())
    return fact_table.read_last_added()


def remove_repeated_plays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table, keeping the lowest `songplay_id` per group, and rewrite it in time order.

    Return the deduplicated rows with the size of each group in `copies`.
    """
    snapshot = warehouse[SONGPLAYS].current()
    deduplicated = materialize(
        snapshot.read()
        .groupBy(*FACT_COLUMNS)
        .agg(F.min("songplay_id").alias("songplay_id"), count("*").alias("copies"))
        .select(*SONGPLAYS.columns, "copies")
    )
    snapshot.replace(deduplicated)
    return deduplicated


def backfill_time(warehouse: Warehouse, songplays: DataFrame) -> DataFrame:
    """Backfill the time dimension with the fact timestamps it is missing, and return the added rows."""
    time_table = warehouse[TIME]
    timestamps = materialize(songplays.select("start_time").distinct())
    time_table.append(
        with_calendar_units(timestamps.join(time_table.read(), "start_time", "anti"))
    )
    if missing_count := timestamps.join(
        time_table.read(), "start_time", "anti"
    ).count():
        raise RuntimeError(
            f"{missing_count} seconds of the fact are still without a time row after the backfill"
        )
    return time_table.read_last_added()


def _target_file_count(df: DataFrame) -> int:
    return max(math.ceil(estimated_bytes(df) / TARGET_FILE_BYTES), 1)

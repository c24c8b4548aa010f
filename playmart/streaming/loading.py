"""Streaming equivalents of the batch load steps."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from playmart.operators.ranking import greatest_per_key
from playmart.plans import steps
from playmart.plans.upserts import EVENT_PRECEDENCE
from playmart.schema import LOAD_ERRORS, SONGPLAYS, STAGING_EVENTS, USERS
from playmart.scratch import materialize
from playmart.session import changed_settings
from playmart.sources.formats import LOG_FORMAT
from playmart.sources.raw import with_provisional_line_numbers
from playmart.sources.records import ParsedRecords
from playmart.star.events import (
    CREDIT_KEY,
    PLAY_PAGE,
    SESSION_KEY,
    on_page,
    user_events,
)
from playmart.star.fact import PLAY_ATTRIBUTES
from playmart.streaming.job import StreamJob
from playmart.streaming.state import MicroBatchRows, day_of_ms
from playmart.warehouse import Batch, Snapshot, TableSpec, Warehouse

DISTINCT_EVENTS = TableSpec(
    "distinct_events", STAGING_EVENTS.columns, partition_by=day_of_ms("ts")
)
# Push down one timestamp range per incoming day, up to this many days. Above that, scan the day partitions in full.
MAX_PUSHDOWN_RANGES = 100
# Target number of events per split of a day partition, so that a task can sort the split in memory.
EVENTS_PER_SPLIT = 250_000
# A task writing without a shuffle keeps one file open per day. At these limits it uses about as much memory as a sort.
MAX_LARGE_OPEN_FILES = 10
MAX_SMALL_OPEN_FILES = 16
SMALL_FILE_EVENTS = 1_000
# Shuffle the whole batch if directly written files would average fewer events than this.
MIN_EVENTS_PER_FILE = 5_000
# Concurrent writers avoid the default sort of each task's input by day. Each open file buffers its pages and row group.
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_LARGE_OPEN_FILES
    + MAX_SMALL_OPEN_FILES
    + 1,
    "parquet.page.size": 64 * 1024,
    "parquet.page.row.count.limit": 2_000,
    "parquet.block.size": 8 * 1024 * 1024,
}

# The users dimension, plus the ordering columns of each row's source event.
USER_BUCKETS = 32
CURRENT_USERS = TableSpec(
    "current_users",
    {**USERS.columns, "ts": "bigint", "item_in_session": "int"},
    primary_key=("user_id",),
    partition_by=f"pmod(xxhash64(user_id), {USER_BUCKETS})",
)


def stage_lines(warehouse: Warehouse, lines: DataFrame, batch: Batch) -> None:
    """Append valid log lines to staging and quarantine invalid ones, recording the source file and line number of each."""
    records = (
        lines if "line_no" in lines.columns else with_provisional_line_numbers(lines)
    )
    with ParsedRecords(records, LOG_FORMAT) as parsed:
        step = steps.LoadStep(
            STAGING_EVENTS,
            parsed.good("file_path", "line_no"),
            LOAD_ERRORS,
            parsed.bad(),
        )
        steps.run_steps(warehouse, step, batch=batch)


def append_songplays(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Join plays to the current song and artist dimensions and append them to the fact table."""
    steps.run_steps(
        warehouse, steps.build_songplays_step(events, warehouse), batch=batch
    )


def upsert_users(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Upsert each user's latest state, rewriting only the affected buckets.

    Stored and incoming rows are ranked together, so a late event cannot overwrite newer state. Data replaced
    by this run is purged one batch later, giving readers until then to finish.
    """
    table = warehouse[CURRENT_USERS]
    table.purge()
    snapshot = table.current()
    updates = materialize(greatest_per_key(events, ["user_id"], EVENT_PRECEDENCE))
    buckets = table.partitions_of(updates)
    latest = greatest_per_key(
        snapshot.read(buckets).unionByName(updates), ["user_id"], EVENT_PRECEDENCE
    )
    snapshot.replace(_repartition_for_write(latest, CURRENT_USERS), batch, buckets)


def append_unseen(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Deduplicate incoming events and append those not already stored.

    Events mostly arrive in time order, so each input task covers few days and can write them directly.
    Only the remaining days and the rows that needed a full duplicate check are shuffled.
    """
    table = warehouse[DISTINCT_EVENTS]
    day_stats = _collect_day_stats(events)
    incoming = MicroBatchRows(events, sum(stats.rows for stats in day_stats))
    new_events = incoming.sifted_against(
        find_duplicate_candidates(table.current(), incoming, day_stats),
        mark="_compared",
    )
    direct_days = _select_direct_write_days(day_stats)
    shuffle_days = [stats.day for stats in day_stats if stats.day not in direct_days]
    direct_events = new_events.filter(
        _day_partition_expr().isin(sorted(direct_days)) & ~col("_compared")
    )
    shuffle_events = new_events.filter(
        _day_partition_expr().isin(shuffle_days) | col("_compared")
    )
    num_splits = (
        max((stats.rows for stats in day_stats), default=0) // EVENTS_PER_SPLIT + 1
    )
    rebalanced = _repartition_for_write(
        shuffle_events, DISTINCT_EVENTS, pmod(xxhash64(*SESSION_KEY), lit(num_splits))
    )
    # Each streaming query has its own SparkSession, so these settings do not affect other jobs.
    with changed_settings(
        events.sparkSession, _UNSORTED_WRITE_CONF if direct_days else {}
    ):
        table.append(
            direct_events.unionByName(rebalanced.select(*direct_events.columns)), batch
        )


def _day_partition_expr() -> Column:
    return expr(DISTINCT_EVENTS.partition_by).cast("string")


def _collect_day_stats(events: DataFrame) -> list[Row]:
    """Collect the timestamp range (`first`, `last`), row count (`rows`) and input task count (`tasks`) per `day`.

    `fits` is true if the day is within the open file limit of every task that reads it. Larger days take priority.
    """
    task_stats = events.groupBy(
        spark_partition_id().alias("task"), _day_partition_expr().alias("day")
    ).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), count("*").alias("share")
    )
    max_files = when(col("share") < SMALL_FILE_EVENTS, MAX_SMALL_OPEN_FILES).otherwise(
        MAX_LARGE_OPEN_FILES
    )
    return (
        task_stats.withColumn("rows", F.sum("share").over(Window.partitionBy("day")))
        .withColumn(
            "fits",
            rank().over(
                Window.partitionBy("task", max_files).orderBy(desc("rows"), "day")
            )
            <= max_files,
        )
        .groupBy("day", "rows")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("tasks"),
            bool_and("fits").alias("fits"),
        )
        .collect()
    )


def _select_direct_write_days(day_stats: Sequence[Row]) -> set[str]:
    """Return the days within every task's open file limit, or an empty set if the average file would be too small."""
    eligible = [stats for stats in day_stats if stats.fits]
    if sum(stats.rows for stats in eligible) < MIN_EVENTS_PER_FILE * sum(
        stats.tasks for stats in eligible
    ):
        return set()
    return {stats.day for stats in eligible}


def find_duplicate_candidates(
    snapshot: Snapshot, incoming: MicroBatchRows, day_stats: Sequence[Row]
) -> DataFrame:
    """Return stored events that the batch may duplicate, given the `first` and `last` timestamp of each `day`.

    Duplicates share `user_id` and `ts`. These two columns are scanned first, so a late event
    with no match does not trigger a read of the other columns in its day partition.
    """
    range_filters = [col("ts").between(stats.first, stats.last) for stats in day_stats]
    ts_filter = (
        reduce(operator.or_, range_filters, isnull("ts"))
        if len(day_stats) <= MAX_PUSHDOWN_RANGES
        else lit(True)
    )
    stored_days = sorted(snapshot.partitions() & {stats.day for stats in day_stats})
    late_events = MicroBatchRows(
        incoming.rows.filter(_day_partition_expr().isin(stored_days)), incoming.count
    )
    candidate_days = snapshot.partitions_holding(
        lambda df: late_events.narrow(df.filter(ts_filter), ["user_id", "ts"]),
        stored_days,
    )
    return snapshot.read(candidate_days).filter(ts_filter)


def _repartition_for_write(
    rows: DataFrame, spec: TableSpec, piece: Column | int = 0
) -> DataFrame:
    """Rebalance by table partition to avoid small files. `piece` is a salt that splits large partitions."""
    shuffle_keys = {"_partition": expr(spec.partition_by), "_piece": lit(piece)}
    return rows.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys)


def _filter_play_page_events(events: DataFrame) -> DataFrame:
    return events.filter(on_page(PLAY_PAGE))


LOG_INGEST_JOB = StreamJob("log_ingest", STAGING_EVENTS, stage_lines)
DEDUP_EVENTS_JOB = StreamJob("dedup_events", DISTINCT_EVENTS, append_unseen)
USERS_CURRENT_JOB = StreamJob(
    "users_current",
    CURRENT_USERS,
    upsert_users,
    ("user_id", *EVENT_PRECEDENCE),
    user_events,
)
SONGPLAYS_JOB = StreamJob(
    "songplays",
    SONGPLAYS,
    append_songplays,
    ("page", "ts", *PLAY_ATTRIBUTES, *CREDIT_KEY),
    _filter_play_page_events,
)

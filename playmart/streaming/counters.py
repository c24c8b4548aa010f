"""Incremental play counts that handle late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
)

from playmart.functions.columns import floor_to
from playmart.functions.epoch import HOUR_MS, to_timestamp
from playmart.operators.joins import fits_broadcast
from playmart.operators.ranking import top_per_group
from playmart.star.events import CREDIT_KEY, credited_plays, play_events
from playmart.streaming.job import StreamJob
from playmart.streaming.state import MicroBatchRows, week_of_ms, week_of_timestamp
from playmart.warehouse import Batch, TableSpec, Warehouse, commit_in_order

# Trending songs use sliding windows that start every SLIDE_MS and span SLIDES_PER_WINDOW slide intervals.
SLIDE_MS = 6 * HOUR_MS
SLIDES_PER_WINDOW = 4
CHART_SIZE = 10
# Target number of new (song, slide) counts per window aggregation task, to bound task memory.
SLIDE_COUNTS_PER_TASK = 25_000

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
    },
    primary_key=("hour_start", "level"),
    partition_by=week_of_timestamp("hour_start"),
)
# State table of the users already counted for each hour and level.
HOURLY_LISTENERS = TableSpec(
    "hourly_listeners",
    {"hour_start": "timestamp_ntz", "level": "string", "user_id": "bigint"},
    partition_by=HOURLY_PLAYS.partition_by,
)

TRENDING_SONGS = TableSpec(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "song": "string",
        "artist": "string",
        "plays": "bigint",
    },
    primary_key=("window_start", "rank"),
    partition_by=week_of_timestamp("window_start"),
)
# State table of each micro-batch's play counts per song and slide.
SLIDE_PLAYS = TableSpec(
    "slide_plays",
    {"slide_ms": "bigint", "song": "string", "artist": "string", "plays": "bigint"},
    partition_by=week_of_ms("slide_ms"),
)


def count_hourly_plays(warehouse: Warehouse, plays: DataFrame, batch: Batch) -> None:
    """Update the play and distinct listener counts for each hour and subscription level."""
    hourly_snapshot = warehouse[HOURLY_PLAYS].current()
    listeners_table = warehouse[HOURLY_LISTENERS]
    hour_start = to_timestamp(floor_to("ts", HOUR_MS)).alias("hour_start")
    plays_per_user = plays.groupBy(hour_start, "level", "user_id").agg(
        count("*").alias("plays")
    )
    incoming = MicroBatchRows.computed_once(plays_per_user, HOURLY_PLAYS.partition_by)
    new_listeners = incoming.absent_from(listeners_table.read(incoming.weeks))
    totals = (
        hourly_snapshot.read(incoming.weeks)
        .unionByName(incoming.rows, allowMissingColumns=True)
        .unionByName(
            new_listeners.withColumn("listeners", lit(1)), allowMissingColumns=True
        )
        .groupBy(*HOURLY_PLAYS.primary_key)
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )
    # Commit the listener state last so that a retried batch finds the same new listeners.
    commit_in_order(
        hourly_snapshot.replacing(totals, batch, incoming.weeks),
        listeners_table.appending(new_listeners, batch),
    )


def update_trending_songs(warehouse: Warehouse, plays: DataFrame, batch: Batch) -> None:
    """Update the top songs for each sliding window.

    Counts only increase, so a window's candidates are its previous top songs and the songs in this batch.
    Only these need exact totals; undercounting any other song does not affect the ranking.
    """
    chart_snapshot = warehouse[TRENDING_SONGS].current()
    history_table = warehouse[SLIDE_PLAYS]
    new_counts = plays.groupBy(
        floor_to("ts", SLIDE_MS).alias("slide_ms"), *CREDIT_KEY
    ).agg(count("*").alias("plays"))
    incoming = MicroBatchRows.computed_once(new_counts, SLIDE_PLAYS.partition_by)
    weeks = incoming.weeks_around
    rankings = chart_snapshot.read(weeks).select(
        "window_start", "rank", *CREDIT_KEY, col("plays").alias("charted")
    )
    # Skip slides whose first window is outside the rewritten weeks, as they are days away from any incoming play.
    first_window_ms = f"slide_ms - {(SLIDES_PER_WINDOW - 1) * SLIDE_MS}"
    stored_counts = history_table.read(weeks).filter(
        expr(week_of_ms(first_window_ms)).isin(weeks)
    )

    # Repartition by song first so that windows are exploded and aggregated without another shuffle.
    num_partitions = max(
        incoming.count // SLIDE_COUNTS_PER_TASK,
        warehouse.spark.sparkContext.defaultParallelism,
    )
    counts_by_song = (
        _filter_slides_in_affected_windows(incoming, stored_counts, rankings)
        .unionByName(incoming.rows)
        .unionByName(rankings, allowMissingColumns=True)
        .repartition(num_partitions, *CREDIT_KEY)
    )
    candidates = (
        _explode_to_windows(counts_by_song)
        .groupBy("window_start", *CREDIT_KEY)
        .agg(greatest(F.sum("plays"), F.max("charted")).alias("plays"))
    )
    top_songs = top_per_group(
        candidates, ["window_start"], [desc("plays"), *CREDIT_KEY], CHART_SIZE
    )
    # Commit the history last so that a retried batch does not double-count these plays.
    commit_in_order(
        chart_snapshot.replacing(top_songs, batch, weeks),
        history_table.appending(incoming.rows, batch),
    )


def _filter_slides_in_affected_windows(
    incoming: MicroBatchRows, stored: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Prefilter each song's stored slides to those that share a window with one of its incoming slides."""
    offsets_ms = [n * SLIDE_MS for n in range(1 - SLIDES_PER_WINDOW, SLIDES_PER_WINDOW)]
    with_offsets = incoming.rows.withColumn("shift_ms", explode(lit(offsets_ms)))
    lookup_keys = with_offsets.select(
        (col("slide_ms") + col("shift_ms")).alias("slide_ms"), *CREDIT_KEY
    )
    # Every stored slide is the start of a ranked window, so only those slides need to be looked up.
    window_starts = rankings.filter("rank = 1").select("window_start")
    if fits_broadcast(window_starts):
        lookup_keys = lookup_keys.join(
            broadcast(window_starts),
            to_timestamp("slide_ms") == col("window_start"),
            "semi",
        )
    return MicroBatchRows(lookup_keys, incoming.count * len(offsets_ms)).narrow(
        stored, lookup_keys.columns
    )


def _explode_to_windows(counts: DataFrame) -> DataFrame:
    """Explode each slide count into one row per window containing it. Ranking rows keep their existing window."""
    exploded = counts.withColumn(
        "age_ms", explode(lit([n * SLIDE_MS for n in range(SLIDES_PER_WINDOW)]))
    )
    window_start = to_timestamp(col("slide_ms") - col("age_ms"))
    return exploded.withColumn("window_start", coalesce("window_start", window_start))


HOURLY_PLAYS_JOB = StreamJob(
    "hourly_plays",
    HOURLY_PLAYS,
    count_hourly_plays,
    ("page", "user_id", "ts", "level"),
    play_events,
)
TRENDING_SONGS_JOB = StreamJob(
    "trending_songs",
    TRENDING_SONGS,
    update_trending_songs,
    ("page", "user_id", "ts", *CREDIT_KEY),
    credited_plays,
)

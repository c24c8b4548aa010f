"""Song and artist charts, catalogue coverage and royalties.

Stored dimensions may contain duplicate keys, so each is deduplicated before it is joined to the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    greatest,
    lit,
    try_divide,
)

from playmart.functions.columns import floor_to
from playmart.functions.epoch import month_start, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows, top_per_group
from playmart.scratch import materialize


def build_weekly_song_chart(
    songplays: DataFrame, songs: DataFrame, top_n: int = 40
) -> DataFrame:
    """Return each week's `top_n` songs by plays, with the previous week's rank even if it was outside `top_n`."""
    weekly_counts = (
        songplays.filter("song_id IS NOT NULL")
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(*_play_and_listener_aggs())
    )
    numbered = number_rows(
        weekly_counts, ["week_start", desc("plays"), "song_id"], "place"
    )
    # Safe to broadcast: one row per calendar week.
    week_offsets = broadcast(
        numbered.groupBy("week_start").agg(F.min("place").alias("first_place"))
    )
    rank = (col("place") - col("first_place") + 1).cast("int")
    ranked = numbered.join(week_offsets, "week_start").withColumn("rank", rank)
    previous_ranks = ranked.select(date_add("week_start", 7), "song_id", "rank")
    return (
        ranked.filter(col("rank") <= top_n)
        .join(
            previous_ranks.toDF("week_start", "song_id", "previous_rank"),
            ["week_start", "song_id"],
            "left",
        )
        .join(
            songs.groupBy("song_id").agg(F.min("title").alias("title")),
            "song_id",
            "left",
        )
        .select(
            "week_start",
            "rank",
            "song_id",
            "title",
            "plays",
            "listeners",
            "previous_rank",
        )
    )


def rank_artists_by_location(
    songplays: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` artists by listener count for each listener location."""
    valid_plays = songplays.filter("artist_id IS NOT NULL AND location != ''")
    counts = valid_plays.groupBy("location", "artist_id").agg(
        *_play_and_listener_aggs()
    )
    top_artists = top_per_group(
        counts, ["location"], [desc("listeners"), desc("plays"), "artist_id"], top_n
    )
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    enriched = lookup_join(
        materialize(top_artists), artist_names, ["artist_id"], "left"
    )
    return enriched.select(
        "location", "rank", "artist_id", "name", "listeners", "plays"
    )


def compute_release_decade_coverage(
    songplays: DataFrame, songs: DataFrame
) -> DataFrame:
    """Count catalogue songs, played songs, plays and listeners by release decade. Decade 0 means unknown."""
    decades = songs.groupBy("song_id").agg(
        floor_to(greatest(F.max("year"), lit(0)), 10).alias("decade")
    )
    play_stats = (
        lookup_join(songplays.select("song_id", "user_id"), decades, ["song_id"])
        .groupBy("decade")
        .agg(
            count_distinct("song_id").alias("played_songs"), *_play_and_listener_aggs()
        )
    )
    return (
        decades.groupBy("decade")
        .agg(count("*").alias("songs"))
        .join(play_stats, "decade", "left")
        .fillna(0)
    )


def compute_catalog_long_tail(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank every catalogue song by play count and compute the cumulative share of plays."""
    counts = songplays.groupBy("song_id").agg(count("*").alias("plays"))
    catalog_counts = (
        songs.select("song_id").distinct().join(counts, "song_id", "left").fillna(0)
    )
    ranked = number_rows(
        catalog_counts, [desc("plays"), "song_id"], "rank", start=1, cumulate="plays"
    )
    return ranked.select(
        "song_id",
        "plays",
        "rank",
        try_divide("running_sum", "total_sum").alias("cumulative_share"),
    )


def compute_artist_royalty_shares(songplays: DataFrame) -> DataFrame:
    """Compute monthly artist royalty shares, both pro rata (by plays) and user-centric (equal weight per payer)."""
    paid_play_counts = materialize(
        songplays.filter("level = 'paid' AND artist_id IS NOT NULL")
        .groupBy(month_start("start_time").alias("month"), "user_id", "artist_id")
        .agg(count("*").alias("plays"))
    )
    payers = paid_play_counts.groupBy("month", "user_id").agg(
        F.sum("plays").alias("payer_plays")
    )
    # Safe to broadcast: one row per calendar month.
    totals = broadcast(
        payers.groupBy("month").agg(
            F.sum("payer_plays").alias("pool"), count("*").alias("payers")
        )
    )
    plays = col("plays")
    return (
        lookup_join(paid_play_counts, payers, ["month", "user_id"])
        .groupBy("month", "artist_id")
        .agg(
            F.sum(plays).alias("plays"), F.sum(plays / col("payer_plays")).alias("fees")
        )
        .join(totals, "month")
        .withColumns(
            {
                "pooled_share": plays / col("pool"),
                "per_listener_share": col("fees") / col("payers"),
            }
        )
        .select("month", "artist_id", "plays", "pooled_share", "per_listener_share")
    )


def _play_and_listener_aggs() -> list[Column]:
    return [count("*").alias("plays"), count_distinct("user_id").alias("listeners")]

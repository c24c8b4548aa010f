"""Reports on plays that are dropped, duplicated or misattributed by joining on song title and artist name.

These reports multiply match counts instead of fanning out rows as the fact load does, so heavily
duplicated titles stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.epoch import (
    date_of,
    is_valid_epoch_ms,
    epoch_ms_or_null,
    to_second_timestamp,
)
from playmart.operators.joins import lookup_join
from playmart.scratch import scratch_table
from playmart.star.events import (
    CREDIT_KEY,
    PLAY_PAGE,
    SESSION_KEY,
    credited_plays,
    on_page,
    play_events,
)
from playmart.star.fact import join_credits, with_match_counts

_PAIR_COLUMNS = ("song_id", "song_artist_id", "fact_artist_id")


def reconciliation(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count each day's events by fact load outcome, along with the fact rows they produce."""
    staged = events.select(
        date_of(to_second_timestamp(epoch_ms_or_null("ts"))).alias("event_date"),
        on_page(PLAY_PAGE).eqNullSafe(True).alias("is_play"),
        (isnotnull("user_id") & is_valid_epoch_ms("ts"))
        .eqNullSafe(True)
        .alias("is_complete"),
        *CREDIT_KEY,
    )
    is_play = col("is_play")
    is_complete = col("is_complete")
    fact_row_count = when(
        is_play & is_complete, zeroifnull(col("song_rows") * col("artist_rows"))
    )
    return (
        with_match_counts(staged, songs, artists)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(~is_play).alias("other_pages"),
            count_if(is_play & ~is_complete).alias("incomplete"),
            count_if(fact_row_count == 0).alias("unmatched"),
            count_if(fact_row_count > 0).alias("matched"),
            zeroifnull(F.sum(fact_row_count)).alias("fact_rows"),
        )
    )


def unmatched_plays(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return plays that produce no fact row, indicating whether the song, the artist or both are unmatched."""
    columns = [*SESSION_KEY, "ts", *CREDIT_KEY]
    no_song = isnull("song_rows")
    no_artist = isnull("artist_rows")
    missing = (
        when(no_song & no_artist, "both").when(no_song, "song").otherwise("artist")
    )
    match_counts = with_match_counts(
        play_events(events).select(*columns), songs, artists
    )
    return match_counts.filter(no_song | no_artist).select(
        *columns, missing.alias("missing")
    )


def title_fanout(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played titles that match multiple song rows, with the number of rows the join produces."""
    title_counts = songs.groupBy("title").agg(
        count("*").alias("song_rows"), count_distinct("song_id").alias("song_ids")
    )
    play_counts = play_events(events).groupBy("song").count().toDF("title", "plays")
    duplicate_titles = title_counts.filter("song_rows > 1").join(play_counts, "title")
    return duplicate_titles.withColumn("joined_rows", col("plays") * col("song_rows"))


def cross_artist_pairs(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count fact rows and distinct listeners for each misattributed song-artist pair.

    Most pairs come from a single logged credit (title and artist name), so listeners are counted once per
    credit and reused across its pairs. Only pairs matched by multiple credits need their own distinct count.
    """
    plays = credited_plays(events).select("user_id", *CREDIT_KEY)
    has_one_credit = count("*").over(Window.partitionBy(*_PAIR_COLUMNS)) == 1
    listener_group_key = struct(
        when(has_one_credit, struct(*CREDIT_KEY)),
        when(~has_one_credit, struct(*_PAIR_COLUMNS)),
    )
    credit_pairs = scratch_table(
        _count_misattributed_plays(plays, songs, artists).withColumn(
            "audience", listener_group_key
        )
    )
    listener_counts = (
        lookup_join(
            plays, credit_pairs.select(*CREDIT_KEY, "audience").distinct(), CREDIT_KEY
        )
        .groupBy("audience")
        .agg(count_distinct("user_id").alias("listeners"))
    )
    pair_counts = credit_pairs.groupBy(*_PAIR_COLUMNS, "audience").agg(
        F.sum("fact_rows").alias("fact_rows")
    )
    return lookup_join(pair_counts, scratch_table(listener_counts), ["audience"]).drop(
        "audience"
    )


def _count_misattributed_plays(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count `fact_rows` per credit and song-artist pair where the matched artist differs from the song's artist."""
    song_counts = (
        songs.filter("artist_id IS NOT NULL")
        .groupBy("title", "song_id", "artist_id")
        .count()
    )
    artist_counts = artists.groupBy("name", "artist_id").count()
    matched = join_credits(
        plays.groupBy(*CREDIT_KEY).agg(count("*").alias("plays")),
        song_counts.toDF("song", "song_id", "song_artist_id", "song_rows"),
        artist_counts.toDF("artist", "fact_artist_id", "artist_rows"),
    )
    fact_row_count = col("plays") * col("song_rows") * col("artist_rows")
    return matched.filter("song_artist_id != fact_artist_id").select(
        *CREDIT_KEY, *_PAIR_COLUMNS, fact_row_count.alias("fact_rows")
    )

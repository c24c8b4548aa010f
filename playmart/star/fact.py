"""The songplays fact table.

The log has no song or artist IDs, so plays are joined to songs by title and, independently, to artists
by name. A play that matches m song rows and n artist rows fans out to m * n fact rows, and a play
missing either match is dropped. `playmart.quality.matching` measures both effects.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, struct

from playmart.functions.epoch import (
    is_valid_epoch_ms,
    epoch_ms_or_null,
    to_second_timestamp,
)
from playmart.operators.joins import fits_broadcast, lookup_join
from playmart.schema import SONGPLAYS
from playmart.scratch import scratch_table
from playmart.star.events import CREDIT_KEY, PLAY_PAGE, on_page, timed_events

FACT_COLUMNS = [name for name in SONGPLAYS.columns if name != SONGPLAYS.identity]
# Columns copied unchanged from the event to the fact row.
PLAY_ATTRIBUTES = ("user_id", "level", "session_id", "location", "user_agent")


def candidate_plays(events: DataFrame) -> DataFrame:
    """Select the fact table's input columns from plays with a user ID. `start_time` is null if `ts` is invalid."""
    start_time = to_second_timestamp(epoch_ms_or_null("ts")).alias("start_time")
    return events.filter(on_page(PLAY_PAGE) & isnotnull("user_id")).select(
        start_time, *PLAY_ATTRIBUTES, *CREDIT_KEY
    )


def plays(events: DataFrame) -> DataFrame:
    """Return the candidate plays that have a valid timestamp."""
    return candidate_plays(timed_events(events))


def plays_without_time(events: DataFrame) -> DataFrame:
    """Return candidate plays rejected for a null or invalid `ts`. The scan skips row groups that contain none."""
    return candidate_plays(events.filter(isnull("ts") | ~is_valid_epoch_ms("ts")))


def songplays(plays_df: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join plays to the song and artist dimensions, returning all fact columns except `songplay_id`."""
    return with_dimension_ids(plays_df, songs, artists).select(*FACT_COLUMNS)


def with_dimension_ids(
    df: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Look up `song_id` by title and `artist_id` by name, returning one row per combination of matches."""
    song_lookup = songs.filter("song_id IS NOT NULL").select(
        col("title").alias("song"), "song_id"
    )
    artist_lookup = artists.filter("artist_id IS NOT NULL").select(
        col("name").alias("artist"), "artist_id"
    )
    return join_credits(df, song_lookup, artist_lookup)


def with_match_counts(df: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add `song_rows` and `artist_rows`: the number of matching rows in each dimension, or null if there are none."""
    song_counts = songs.groupBy("title").count().toDF("song", "song_rows")
    artist_counts = artists.groupBy("name").count().toDF("artist", "artist_rows")
    return join_credits(df, song_counts, artist_counts, "left")


def join_credits(
    df: DataFrame,
    song_lookup: DataFrame,
    artist_lookup: DataFrame,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join `df` to `song_lookup` on `song` and to `artist_lookup` on `artist`.

    If either lookup is too large to broadcast, both are first joined to the distinct (song, artist) pairs.
    The wide `df` is then shuffled once instead of twice, or not at all if few of the songs were played.
    """
    if fits_broadcast(song_lookup) and fits_broadcast(artist_lookup):
        return df.join(broadcast(song_lookup), "song", how).join(
            broadcast(artist_lookup), "artist", how
        )

    def pack_join_key(input_df: DataFrame) -> DataFrame:
        # Struct comparison treats null fields as equal, so a pair with one null field keeps the other field's match.
        return input_df.withColumn("_credit", struct(*CREDIT_KEY)).drop(*CREDIT_KEY)

    distinct_keys = scratch_table(df.select(*CREDIT_KEY).distinct())
    matches = lookup_join(
        lookup_join(distinct_keys, song_lookup, ["song"], how),
        artist_lookup,
        ["artist"],
        how,
    )
    joined_df = lookup_join(
        pack_join_key(df), pack_join_key(scratch_table(matches)), ["_credit"], how
    )
    return joined_df.select("_credit.*", "*").drop("_credit")

"""The user, song, artist and time dimensions.

Each is deduplicated on all columns rather than by key, so a user seen as both free and paid has two rows.
`playmart.plans.upserts` and `playmart.catalog.artists` build the variants with unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, dayofweek, hour, month, weekofyear, year

from playmart.functions.epoch import to_second_timestamp
from playmart.operators.partitioning import distinct_rows
from playmart.schema import ARTISTS, SONGS, USERS
from playmart.star.events import timed_events


def users(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of user ID, name, gender and level across all pages."""
    return events.filter("user_id IS NOT NULL").select(*USERS.columns).distinct()


def candidate_songs(catalog: DataFrame) -> DataFrame:
    """Return distinct song rows with a non-null `song_id`, including those missing required values."""
    return distinct_rows(catalog.filter("song_id IS NOT NULL").select(*SONGS.columns))


def songs(catalog: DataFrame) -> DataFrame:
    """Return the candidate songs that have a title and a duration."""
    return candidate_songs(catalog).filter(SONGS.is_complete())


def candidate_artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artist rows with a non-null `artist_id`, including those missing required values."""
    renamed_df = catalog.withColumnsRenamed(
        {f"artist_{name}": name for name in ARTISTS.columns}
    )
    return distinct_rows(
        renamed_df.filter("artist_id IS NOT NULL").select(*ARTISTS.columns)
    )


def artists(catalog: DataFrame) -> DataFrame:
    """Return the candidate artists that have a name."""
    return candidate_artists(catalog).filter(ARTISTS.is_complete())


def time(events: DataFrame) -> DataFrame:
    """Return one row per second in which an event was logged, across all pages and including anonymous events."""
    return with_calendar_units(
        timed_events(events)
        .select(to_second_timestamp("ts").alias("start_time"))
        .distinct()
    )


def with_calendar_units(df: DataFrame) -> DataFrame:
    """Add the date parts of `start_time`, using the ISO week, the calendar year and Sunday as weekday 0."""
    return df.withColumns(
        {
            "hour": hour("start_time"),
            "day": dayofmonth("start_time"),
            "week": weekofyear("start_time"),
            "month": month("start_time"),
            "year": year("start_time"),
            "weekday": dayofweek("start_time") - 1,
        }
    )

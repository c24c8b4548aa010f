"""Filters for staged events, shared by all jobs. Each can be pushed down to a Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playmart.functions.epoch import is_valid_epoch_ms

# Session IDs are not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")
# The log identifies a played song only by its title and artist name.
CREDIT_KEY = ("song", "artist")
# Long strings that repeat across many events, and therefore across many fact rows.
CLIENT_TEXT_COLUMNS = ("location", "user_agent")

PLAY_PAGE = "NextSong"

# Item numbers are 32-bit, so this bounds both the items per block and the blocks per session.
ITEMS_PER_BLOCK = 2**16


def on_page(*pages: str) -> Column:
    """Return a predicate that is true when `page` exactly matches one of `pages`."""
    return col("page").isin(*pages)


def timed_events(events: DataFrame) -> DataFrame:
    """Filter to events whose `ts` is a valid timestamp."""
    return events.filter(is_valid_epoch_ms("ts"))


def user_events(events: DataFrame) -> DataFrame:
    """Filter to events with a valid timestamp and a user ID."""
    return timed_events(events).filter("user_id IS NOT NULL")


def session_events(events: DataFrame) -> DataFrame:
    """Filter to events with a valid timestamp, a user ID and a session ID."""
    return user_events(events).filter("session_id IS NOT NULL")


def session_items(events: DataFrame) -> DataFrame:
    """Filter to events with a position in a session, regardless of timestamp, and add that position as `item`."""
    items = events.filter(
        "user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL"
    )
    return items.withColumn("item", col("item_in_session").cast("bigint"))


def play_events(events: DataFrame) -> DataFrame:
    """Filter to play events with a valid timestamp and a user ID."""
    return user_events(events).filter(on_page(PLAY_PAGE))


def credited_plays(events: DataFrame) -> DataFrame:
    """Filter to `play_events` that have both a song title and an artist name."""
    return play_events(events).filter("song IS NOT NULL AND artist IS NOT NULL")

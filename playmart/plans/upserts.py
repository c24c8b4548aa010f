"""Upsert incoming data into the dimension tables, keeping one row per primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.epoch import epoch_ms_or_null
from playmart.operators.merge import upsert
from playmart.operators.ranking import greatest_per_key
from playmart.schema import SONGS, USERS
from playmart.scratch import materialize
from playmart.warehouse import Snapshot, TableSpec, Warehouse

# Deduplication keeps the row that ranks highest on these columns, regardless of arrival order.
USER_PRECEDENCE = ("level", "first_name", "last_name", "gender")
EVENT_PRECEDENCE = ("ts", "item_in_session", *USER_PRECEDENCE)
SONG_PRECEDENCE = ("year", "duration", "title", "artist_id")


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert each user's latest logged state. Return the merged rows with an `action` column."""
    snapshot = warehouse[USERS].current()
    return _store(snapshot, merged_users(snapshot.read(), events))


def merge_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert a catalog batch into the songs table, deleting no songs. Return the merged rows with an `action` column."""
    snapshot = warehouse[SONGS].current()
    return _store(snapshot, merged_songs(snapshot.read(), catalog))


def merged_users(users: DataFrame, events: DataFrame) -> DataFrame:
    user_events = events.filter("user_id IS NOT NULL").withColumn(
        "ts", epoch_ms_or_null("ts")
    )
    target = greatest_per_key(users, ["user_id"], USER_PRECEDENCE)
    return _merged(
        USERS, target, greatest_per_key(user_events, ["user_id"], EVENT_PRECEDENCE)
    )


def merged_songs(songs: DataFrame, catalog: DataFrame) -> DataFrame:
    incoming_songs = catalog.filter("song_id IS NOT NULL").filter(SONGS.is_complete())
    target = greatest_per_key(songs, ["song_id"], SONG_PRECEDENCE)
    return _merged(
        SONGS, target, greatest_per_key(incoming_songs, ["song_id"], SONG_PRECEDENCE)
    )


def _merged(spec: TableSpec, target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert(
        target,
        source,
        spec.primary_key,
        [name for name in spec.columns if name not in spec.primary_key],
    )


def _store(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    merged = materialize(df)
    snapshot.replace(merged)
    return merged

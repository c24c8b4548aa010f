"""Handle late-arriving catalog data by deferring unmatched plays and rematching them later."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.joins import lookup_join
from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.star import fact
from playmart.star.events import CREDIT_KEY
from playmart.warehouse import Batch, TableSpec, Warehouse, commit_in_order

WRITER = "rematch"

WAITING_PLAYS = TableSpec(
    "waiting_plays",
    {"start_time": "timestamp_ntz"}
    | {
        name: STAGING_EVENTS.columns[name]
        for name in (*fact.PLAY_ATTRIBUTES, *CREDIT_KEY)
    },
    required=SONGPLAYS.required,
)

# The song and artist matches used by the latest rematch run.
REMATCHED_CREDITS = TableSpec(
    "rematched_credits",
    {"song": "string", "artist": "string", "song_id": "string", "artist_id": "string"},
)


def defer_unmatched_plays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, artists: DataFrame
) -> None:
    """Append plays that lack a matching song or a matching artist to `waiting_plays`."""
    plays_with_counts = fact.with_match_counts(fact.plays(events), songs, artists)
    warehouse[WAITING_PLAYS].append(
        plays_with_counts.filter("song_rows IS NULL OR artist_rows IS NULL")
    )


def rematch_waiting_plays(
    warehouse: Warehouse, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Move deferred plays that now match into the fact table, and return the new fact rows.

    The matches are persisted first and drive the updates to both tables. A run interrupted between
    the two commits therefore resumes consistently, even if the catalog has changed since.
    """
    waiting_table = warehouse[WAITING_PLAYS]
    matches_table = warehouse[REMATCHED_CREDITS]
    songplays = warehouse[SONGPLAYS]
    batch = Batch(WRITER, waiting_table.last_batch(WRITER) + 1)
    waiting_snapshot = waiting_table.current()
    plays = waiting_snapshot.read()
    matches_table.current().replace(
        fact.with_dimension_ids(plays.select(*CREDIT_KEY).distinct(), songs, artists),
        batch,
    )
    matched_credits = matches_table.read()
    commit_in_order(
        songplays.appending(lookup_join(plays, matched_credits, CREDIT_KEY), batch),
        waiting_snapshot.replacing(
            lookup_join(plays, matched_credits, CREDIT_KEY, "anti"), batch
        ),
    )
    return songplays.written_by(WRITER).added()

"""Merge an existing star schema, staged rows and raw files into one star schema that meets all key constraints."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    grouping,
    lit,
    monotonically_increasing_id,
)

from playmart.catalog.artists import build_golden_records
from playmart.catalog.matching import match_plays_to_songs
from playmart.functions.epoch import to_second_timestamp
from playmart.operators.codebook import Codebook
from playmart.operators.partitioning import sort_across_partitions
from playmart.plans import steps, upserts
from playmart.plans.etl import RawInputs
from playmart.quality.keys import constraint_report
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.scratch import scratch_table
from playmart.sources.formats import SONG_FORMAT
from playmart.sources.records import ParsedRecords
from playmart.star import dimensions
from playmart.star.events import CLIENT_TEXT_COLUMNS
from playmart.star.fact import PLAY_ATTRIBUTES
from playmart.star.flat import RECORDING_KEY, FactMetadata
from playmart.warehouse import Batch, TableSpec, Warehouse, commit_in_order

# Defaults for required dimension values that are missing from every source.
PLACEHOLDERS = {"title": "Unknown", "name": "Unknown", "duration": 0.0}


class ExistingData(NamedTuple):
    """Existing star schema tables, which may violate key constraints, and staged rows not yet loaded into them."""

    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    events: DataFrame
    catalog: DataFrame


class ConstraintViolationError(ValueError):
    """A stored table violates one of its declared constraints."""


def consolidate(
    warehouse: Warehouse, existing: ExistingData, raw_inputs: RawInputs
) -> FactMetadata | None:
    """Load the full history into a new warehouse and validate it. An interrupted run can be safely retried.

    Existing fact rows are preserved, and every staged or raw play adds exactly one, linked to its best
    matching song, if any. Each dimension gets one row per key, including keys found only in the fact table.
    Returns the fact metadata for later joins if this run wrote the fact table, and None otherwise.
    """
    batch = Batch("consolidation", 1)
    already_committed = warehouse[SONGPLAYS].holds(batch)
    with (
        ParsedRecords(raw_inputs.logs.records(), raw_inputs.log_format) as logs,
        ParsedRecords(raw_inputs.songs.records(), SONG_FORMAT) as song_files,
    ):
        steps.run_steps(
            warehouse, steps.stage(logs), steps.stage(song_files), batch=batch
        )
    events = existing.events.unionByName(warehouse[STAGING_EVENTS].read())
    catalog = existing.catalog.unionByName(warehouse[STAGING_SONGS].read())

    codebook = Codebook.of(CLIENT_TEXT_COLUMNS, events, existing.songplays)
    new_plays = _materialize_plays_with_ids(
        codebook.shorten(events), catalog, existing.songplays
    )
    songplays = codebook.shorten(existing.songplays).unionByName(new_plays)
    artist_renames = {
        name: f"artist_{name}"
        for name in ARTISTS.columns
        if name not in ARTISTS.primary_key
    }
    artist_records = catalog.unionByName(
        existing.artists.withColumnsRenamed(artist_renames), allowMissingColumns=True
    )
    start_times = (
        dimensions.time(events)
        .select("start_time")
        .union(existing.songplays.select("start_time"))
        .distinct()
    )
    user_keys, recording_keys = _materialize_fact_keys(
        existing.songplays.unionByName(new_plays)
    )
    dimension_tables = [
        (
            USERS,
            _backfill_dimension(
                user_keys, USERS, upserts.merged_users(existing.users, events)
            ),
        ),
        # Materialize the songs: sorting reads them twice, which would otherwise recompute their joins.
        (
            SONGS,
            scratch_table(
                _backfill_dimension(
                    recording_keys, SONGS, upserts.merged_songs(existing.songs, catalog)
                )
            ),
        ),
        (
            ARTISTS,
            _backfill_dimension(
                recording_keys, ARTISTS, build_golden_records(artist_records)
            ),
        ),
        (TIME, dimensions.with_calendar_units(start_times)),
    ]
    fact = codebook.restore(sort_across_partitions(songplays, [SONGPLAYS.sort_by]))
    writes = [warehouse[spec].appending(df, batch) for spec, df in dimension_tables]
    commit_in_order(
        *writes, warehouse[SONGPLAYS].appending(fact, batch).in_given_order()
    )
    if (
        violations := constraint_report(warehouse)
        .filter("violating_rows > 0")
        .collect()
    ):
        raise ConstraintViolationError(
            f"the consolidated star is not sound: {violations}"
        )
    return None if already_committed else FactMetadata(codebook, recording_keys)


def _materialize_plays_with_ids(
    events: DataFrame, catalog: DataFrame, existing_plays: DataFrame
) -> DataFrame:
    """Materialize one fact row per play, with a surrogate key greater than all existing ones."""
    first_id = existing_plays.agg(
        greatest(F.max(SONGPLAYS.identity) + 1, lit(0))
    ).first()[0]
    new_cols = {
        SONGPLAYS.identity: monotonically_increasing_id() + first_id,
        "start_time": to_second_timestamp("ts"),
    }
    matched = match_plays_to_songs(events, catalog, kept=("ts", *PLAY_ATTRIBUTES))
    return scratch_table(matched.withColumns(new_cols).select(*SONGPLAYS.columns))


def _materialize_fact_keys(songplays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the fact table's distinct user ids and distinct (song, artist) pairs in a single scan."""
    grouped = songplays.groupingSets(
        [["user_id"], list(RECORDING_KEY)], "user_id", *RECORDING_KEY
    )
    fact_keys = scratch_table(grouped.agg((grouping("user_id") == 0).alias("is_user")))
    return fact_keys.filter("is_user").select("user_id"), fact_keys.filter(
        "NOT is_user"
    ).select(*RECORDING_KEY)


def _backfill_dimension(
    fact_keys: DataFrame, spec: TableSpec, dimension_df: DataFrame
) -> DataFrame:
    """Add dimension rows for keys found only in the fact table, and fill null required values with placeholders."""
    referenced_keys = fact_keys.select(*spec.primary_key).dropna().distinct()
    filled_cols = {
        name: coalesce(name, lit(PLACEHOLDERS[name])) for name in spec.required
    }
    return dimension_df.join(
        referenced_keys, list(spec.primary_key), "full"
    ).withColumns(filled_cols)

"""Denormalize the star schema into one wide table for tools that do not support joins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, xxhash64

from playmart.operators.codebook import Codebook
from playmart.operators.joins import fits_broadcast, lookup_join
from playmart.operators.ranking import greatest_per_key
from playmart.scratch import scratch_table
from playmart.session import side_by_side
from playmart.star.dimensions import with_calendar_units
from playmart.star.events import CLIENT_TEXT_COLUMNS

RECORDING_KEY = ("song_id", "artist_id")


class FactMetadata(NamedTuple):
    """Metadata from the job that wrote a fact table: its string codebook and distinct `RECORDING_KEY` values."""

    codebook: Codebook
    recordings: DataFrame


def flat_songplays(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Enrich each fact row with user, song, artist and time attributes, preserving the row count.

    Dimensions are deduplicated by keeping the greatest row per key. Unmatched keys get null attributes.
    """
    user_dim = greatest_per_key(
        users, ["user_id"], ["level", "first_name", "last_name", "gender"]
    )
    song_dim = greatest_per_key(songs, ["song_id"], ["year", "duration", "title"])
    artist_dim = greatest_per_key(
        artists, ["artist_id"], ["latitude", "longitude", "location", "name"]
    )
    artist_exprs = [
        f"{name} AS artist_{name}"
        for name in ("name", "location", "latitude", "longitude")
    ]
    enriched_df = with_attributes(
        songplays,
        user_dim.select("user_id", "first_name", "last_name", "gender"),
        song_dim.selectExpr("song_id", "title", "duration", "year AS release_year"),
        artist_dim.selectExpr("artist_id", *artist_exprs),
    )
    return with_calendar_units(enriched_df)


def with_attributes(
    songplays: DataFrame, *lookups: DataFrame, known: FactMetadata | None = None
) -> DataFrame:
    """Left join lookups to the fact table. Each lookup's first column is its join key and must be unique.

    Passing precomputed metadata as `known` avoids two scans of the fact table.
    """
    with side_by_side(songplays.sparkSession, scratch_table, lookups) as results:
        tables = list(results)
    small = list(filter(fits_broadcast, tables))
    large = list(filterfalse(fits_broadcast, tables))
    # Run shuffle joins first, while the rows are still narrow.
    enriched_df = _join_lookups(
        _shuffle_join_lookups(songplays, large, known) if large else songplays, small
    )
    return enriched_df.select(
        *songplays.columns, *(name for lookup in lookups for name in lookup.columns[1:])
    )


def _join_lookups(df: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    for lookup in lookups:
        df = lookup_join(df, lookup, lookup.columns[:1], "left")
    return df


def _shuffle_join_lookups(
    songplays: DataFrame, lookups: Sequence[DataFrame], known: FactMetadata | None
) -> DataFrame:
    """Join large lookups to the fact table, dictionary-encoding its long strings to reduce shuffle size.

    Songs and artists form few distinct pairs, so their lookups are combined and share one shuffle of the fact table.
    """
    codebook = known.codebook if known else Codebook.of(CLIENT_TEXT_COLUMNS, songplays)
    encoded_df = codebook.shorten(songplays)
    to_join = [lookup for lookup in lookups if lookup.columns[0] not in RECORDING_KEY]
    if recording_lookups := [
        lookup for lookup in lookups if lookup.columns[0] in RECORDING_KEY
    ]:
        recordings = (
            known.recordings
            if known
            else scratch_table(songplays.select(*RECORDING_KEY).distinct())
        )
        join_key = _find_collision_free_hash(recordings).alias("_pair")
        encoded_df = encoded_df.select(join_key, "*").drop(*RECORDING_KEY)
        to_join.append(
            scratch_table(
                _join_lookups(recordings, recording_lookups).select(join_key, "*")
            )
        )
    return codebook.restore(_join_lookups(encoded_df, to_join))


def _find_collision_free_hash(distinct_df: DataFrame) -> Column:
    """Find a null-aware hash that is unique for each row of `distinct_df`, for use as a surrogate key."""
    hashes = (
        xxhash64(lit(seed), *distinct_df.columns, *map(isnull, distinct_df.columns))
        for seed in count()
    )
    return next(
        key
        for key in hashes
        if distinct_df.groupBy(key).count().filter("count > 1").isEmpty()
    )


def export(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` to a new directory as plain Parquet, readable without a warehouse, and read it back."""
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)

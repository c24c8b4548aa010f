"""Catalog queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import artists, matching, recordings
from playmart.sources.dataset import read_table, read_tables
from playmart.warehouse import Warehouse


def plays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged play to at most one song, without duplicating or dropping plays.

    Joins on title and artist, then picks the song whose duration is closest to the play length. Unmatched
    plays have null ids.
    """
    return matching.match_plays_to_songs(
        *read_tables(spark, data_dir, "staging_events", "staging_songs")
    )


def plays_normalized_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map logged (title, artist) pairs to songs that differ only in case, spacing or Unicode form.

    Exact matching misses these plays. If several songs match, returns the smallest id and the candidate count.
    """
    return matching.find_normalized_matches(
        *read_tables(spark, data_dir, "staging_events", "staging_songs")
    )


def plays_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest songs within an edit distance of two for unmatched logged titles.

    The artist must match exactly. Picks the closest title, breaking ties by smallest song id.
    """
    return matching.find_fuzzy_matches(
        *read_tables(spark, data_dir, "staging_events", "staging_songs")
    )


def missing_song_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for songs with no exact, normalized or fuzzy match in the catalog.

    Shows which songs are most worth adding.
    """
    return matching.compute_missing_song_demand(
        *read_tables(spark, data_dir, "staging_events", "staging_songs")
    )


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings that appear under multiple ids in the staged catalog.

    Their plays are split across those ids. `canonical_song_id` is the id to merge them into.
    """
    return recordings.find_duplicate_recordings(
        read_table(spark, data_dir, "staging_songs")
    )


def artists_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an artists table with one golden record per artist id.

    Each record holds the artist's most frequent name, location and coordinates.
    """
    golden_records = artists.build_golden_records(
        read_table(spark, data_dir, "staging_songs")
    )
    return Warehouse.scratch(spark).publish(artists.GOLDEN_ARTISTS, golden_records)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster existing and staged artist ids that name matching cannot distinguish.

    A cluster is a connected component of ids linked by shared names, labeled with its smallest id.
    """
    catalog, existing_artists = read_tables(
        spark, data_dir, "staging_songs", "past_artists"
    )
    aliases = existing_artists.select("artist_id", "name").union(
        catalog.select("artist_id", "artist_name")
    )
    return artists.cluster_artist_ids(aliases)


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five nearest neighbors within 50 km.

    Used for local music scene listings. Artists without valid coordinates are excluded.
    """
    return artists.find_nearby_artists(read_table(spark, data_dir, "staging_songs"))

"""Discovery queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import affinity, flow
from playmart.sources.dataset import read_table


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next songs for each song.

    These are good autoplay candidates when a queue ends.
    """
    return flow.get_top_transitions(read_table(spark, data_dir, "past_songplays"))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the song transition graph.

    Unlike a play count, this favors songs that follow other high-ranking songs. Scores sum to 1.
    """
    return flow.compute_song_pagerank(read_table(spark, data_dir, "past_songplays"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related artists for each artist, based on session co-occurrence.

    Jaccard similarity prevents popular artists who appear in most sessions from being related to everyone.
    A pair must share at least three sessions.
    """
    return affinity.related_artists(read_table(spark, data_dir, "past_songplays"))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs and triples that frequently co-occur in a session, for use as playlist seeds.

    An itemset must appear in at least five sessions and 0.1% of all sessions. `artist_c` is null for pairs.
    """
    return affinity.find_frequent_artist_sets(
        read_table(spark, data_dir, "past_songplays")
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities as a proxy for genres, which the catalog lacks.

    Returns one row per played artist, with its community id and size.
    """
    return affinity.detect_artist_communities(
        read_table(spark, data_dir, "past_songplays")
    )


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose sets of played songs have a Jaccard similarity of at least 0.6.

    These are likely duplicate accounts or play fraud rings. Accounts with fewer than ten songs are excluded.
    """
    return affinity.find_similar_listeners(
        read_table(spark, data_dir, "past_songplays")
    )

"""Artist co-occurrence and listener similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, zeroifnull

from playmart.functions.columns import weighted_mode
from playmart.operators.communities import modularity_communities
from playmart.operators.cooccurrence import most_similar_items
from playmart.operators.itemsets import frequent_itemsets
from playmart.operators.joins import lookup_join
from playmart.operators.set_similarity import similar_sets
from playmart.scratch import materialize
from playmart.star.events import SESSION_KEY


def related_artists(
    songplays: DataFrame, top_n: int = 10, min_sessions: int = 3
) -> DataFrame:
    """Return the `top_n` related artists for each artist, ranked by Jaccard similarity of their sessions."""
    similar_artists = most_similar_items(
        _build_session_baskets(songplays), top_n, min_sessions
    )
    return similar_artists.toDF(
        "artist_id", "rank", "related_id", "shared_sessions", "jaccard"
    )


def find_frequent_artist_sets(
    songplays: DataFrame,
    min_sessions: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find artist pairs and triples that meet both the minimum session count and the minimum support."""
    baskets = _build_session_baskets(songplays)
    total_sessions = baskets.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        baskets, max(min_sessions, math.ceil(min_support * total_sessions))
    )
    return itemsets.toDF("artist_a", "artist_b", "artist_c", "sessions").withColumn(
        "support", col("sessions") / total_sessions
    )


def detect_artist_communities(songplays: DataFrame) -> DataFrame:
    """Cluster artists into genre-like communities by session co-occurrence.

    All artists in a session are connected, regardless of play order. Each community is labeled with its
    highest-degree artist. An artist who never shares a session forms a singleton community.
    `ties` is the number of sessions an artist shares with any other artist.
    """
    labels = modularity_communities(_build_session_baskets(songplays))
    communities = labels.groupBy("community").agg(
        weighted_mode("item", "degree").alias("hub"), count("*").alias("size")
    )
    artists = songplays.select("artist_id").dropna().distinct().toDF("item")
    return artists.join(
        lookup_join(labels, communities, ["community"]), "item", "left"
    ).select(
        col("item").alias("artist_id"),
        coalesce("hub", "item").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
        zeroifnull("degree").alias("ties"),
    )


def find_similar_listeners(
    songplays: DataFrame, threshold: Fraction = Fraction(3, 5), min_songs: int = 10
) -> DataFrame:
    """Find user pairs whose song sets have high Jaccard similarity, suggesting duplicate accounts or play fraud."""
    user_songs = (
        songplays.filter("song_id IS NOT NULL").select("user_id", "song_id").distinct()
    )
    pairs = similar_sets(
        materialize(user_songs.toDF("owner", "item")), threshold, min_songs
    )
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")


def _build_session_baskets(songplays: DataFrame) -> DataFrame:
    session_artists = songplays.filter(
        "session_id IS NOT NULL AND artist_id IS NOT NULL"
    ).select(*SESSION_KEY, "artist_id")
    return materialize(
        session_artists.distinct()
        .select(concat_ws(" ", *SESSION_KEY), "artist_id")
        .toDF("basket", "item")
    )

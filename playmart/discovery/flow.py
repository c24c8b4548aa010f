"""Song-to-song transitions within listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    least,
    nullif,
    struct,
)

from playmart.functions.columns import explode_symmetric_pair
from playmart.functions.epoch import HOUR_MS, to_micros
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import top_per_group
from playmart.operators.running import following, with_running_aggregates
from playmart.scratch import materialize, scratch_table
from playmart.star.events import SESSION_KEY

_HOUR_MICROS = HOUR_MS * 1_000


def with_next_song(songplays: DataFrame) -> DataFrame:
    """Return each play with its `next_song_id`, which is null if the session ends or the song repeats.

    The fact table may match one play to several songs with the same title. Only the smallest song id is kept.
    """
    plays = (
        _get_session_plays(songplays)
        .groupBy(*SESSION_KEY, "moment")
        .agg(F.min("song_id").alias("song_id"))
    )
    plays_with_next = with_running_aggregates(
        plays,
        SESSION_KEY,
        "moment",
        _HOUR_MICROS,
        next=following(F.min, struct("moment", "song_id")),
    )
    return plays_with_next.select(
        "user_id", "song_id", nullif("next.song_id", "song_id").alias("next_song_id")
    )


def build_song_edges(songplays: DataFrame) -> DataFrame:
    """Count the distinct `listeners` who played `song_id` and `other_id` consecutively, in either order.

    Each edge is emitted in both directions. Counting listeners rather than plays prevents a single
    account on repeat from inflating an edge weight.
    """
    pair_cols = ("song_id", "next_song_id")
    return (
        with_next_song(songplays)
        .filter("next_song_id IS NOT NULL")
        .groupBy(
            least(*pair_cols).alias("song_id"), greatest(*pair_cols).alias("other_id")
        )
        .agg(count_distinct("user_id").alias("listeners"))
        .select(explode_symmetric_pair("song_id", "other_id"), "listeners")
    )


def get_top_transitions(songplays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most frequent next songs for each song, with their transition probabilities."""
    transitions = materialize(
        _count_transitions(songplays).filter("next_song_id IS NOT NULL")
    )
    totals = transitions.groupBy("song_id").agg(F.sum("transitions").alias("leaving"))
    top_transitions = top_per_group(
        transitions, ["song_id"], [desc("transitions"), "next_song_id"], top_n
    ).join(totals, "song_id")
    probability = (col("transitions") / col("leaving")).alias("probability")
    return top_transitions.select(
        "song_id", "rank", "next_song_id", "transitions", probability
    )


def compute_song_pagerank(songplays: DataFrame) -> DataFrame:
    """Compute the PageRank of each played song, using transition counts as edge weights."""
    edges = scratch_table(
        _count_transitions(songplays).toDF("node", "target", "weight")
    )
    return pagerank(edges).toDF("song_id", "score")


def _get_session_plays(songplays: DataFrame) -> DataFrame:
    valid_plays = songplays.filter(isnotnull("session_id") & isnotnull("song_id"))
    return valid_plays.select(
        *SESSION_KEY, to_micros("start_time").alias("moment"), "song_id"
    )


def _count_transitions(songplays: DataFrame) -> DataFrame:
    return (
        with_next_song(songplays)
        .groupBy("song_id", "next_song_id")
        .agg(count("*").alias("transitions"))
    )

"""Detection of duplicate recordings in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, rint

from playmart.operators.joins import lookup_join
from playmart.scratch import scratch_table

# A larger gap between consecutive sorted durations marks a different recording.
MAX_GAP_SECONDS = 2

_RECORDING_GROUP_KEY = ("artist_id", "title")


def find_duplicate_recordings(catalog: DataFrame) -> DataFrame:
    """Find songs that share an artist, title and duration cluster, using the smallest id as the canonical id.

    Clusters are built with gaps-and-islands. Durations that round to the same second always share a cluster,
    so the window runs over one row per rounded second, however many songs share a title.
    """
    songs = (
        catalog.select(*_RECORDING_GROUP_KEY, "song_id", "duration")
        .dropna()
        .withColumn("second", rint("duration"))
    )
    duration_window = Window.partitionBy(*_RECORDING_GROUP_KEY).orderBy("second")
    clusters = (
        songs.groupBy(*_RECORDING_GROUP_KEY, "second")
        .agg(F.min("duration").alias("shortest"), F.max("duration").alias("longest"))
        .withColumn("gap", col("shortest") - lag("longest").over(duration_window))
        .select(
            *_RECORDING_GROUP_KEY,
            "second",
            count_if(col("gap") > MAX_GAP_SECONDS).over(duration_window).alias("chain"),
        )
    )
    clustered_songs = scratch_table(
        lookup_join(songs.distinct(), clusters, [*_RECORDING_GROUP_KEY, "second"])
    )
    duplicate_groups = (
        clustered_songs.groupBy(*_RECORDING_GROUP_KEY, "chain")
        .agg(
            F.min("song_id").alias("canonical_song_id"),
            count_distinct("song_id").alias("group_songs"),
        )
        .filter("group_songs > 1")
    )
    columns = [
        *_RECORDING_GROUP_KEY,
        "song_id",
        "duration",
        "canonical_song_id",
        "group_songs",
    ]
    return lookup_join(
        clustered_songs, duplicate_groups, [*_RECORDING_GROUP_KEY, "chain"]
    ).select(*columns)

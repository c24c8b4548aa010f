"""Imputation of release years that are missing from the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from playmart.models.evaluation import ModelRun, mean_absolute_error
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize, materialize_with_metrics

# Smoothing weight of the global mean in each artist's mean, as a pseudo-count of songs.
PRIOR_SONGS = 0.05


def estimate_release_years(catalog: DataFrame) -> ModelRun:
    """Estimate each song's year as the mean of its artist's other songs, smoothed toward the global mean.

    Both means are leave-one-out, so the error on songs with a known year is free of target leakage.
    The baseline always predicts the median year.
    """
    year = col("year")
    per_song = (
        catalog.filter("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(
            F.max(when(year > 0, year)).alias("known_year"),
            F.min("artist_id").alias("artist_id"),
        )
    )
    aggregates = {
        "year_sum": zeroifnull(F.sum("known_year")),
        "dated": count("known_year"),
    }
    songs, global_stats = materialize_with_metrics(
        materialize, per_song, **aggregates, median=percentile_approx("known_year", 0.5)
    )
    artist_stats = songs.groupBy("artist_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

    own_year = zeroifnull("known_year")
    own_count = isnotnull("known_year").cast("int")
    global_mean = try_divide(
        global_stats["year_sum"] - own_year, global_stats["dated"] - own_count
    )
    smoothed_sum = zeroifnull(col("year_sum") - own_year) + PRIOR_SONGS * global_mean
    smoothed_count = zeroifnull(col("dated") - own_count) + PRIOR_SONGS
    estimate = F.round(smoothed_sum / smoothed_count, 2).alias("estimated_year")
    estimates, errors = materialize_with_metrics(
        materialize,
        lookup_join(songs, artist_stats, ["artist_id"], "left").select(
            "song_id", "known_year", estimate
        ),
        mean_absolute_error=mean_absolute_error("estimated_year", "known_year"),
        baseline_error=mean_absolute_error(lit(global_stats["median"]), "known_year"),
    )
    return ModelRun(estimates, errors)

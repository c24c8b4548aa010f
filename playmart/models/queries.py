"""Queries that run the models on a directory of tables. Each logs its metrics and stores them in a new warehouse.

A model is trained on data before its `cutoff` and evaluated on data after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    embeddings,
    forecast,
    recommendations,
    release_year,
    segments,
    skips,
    subscribers,
)
from playmart.models.evaluation import ModelRun, record_metrics
from playmart.sources.dataset import read_table
from playmart.warehouse import Warehouse

BEHAVIOUR_CUTOFF = date(2025, 1, 4)
FORECAST_CUTOFF = date(2025, 1, 18)
RECOMMENDATION_CUTOFF = date(2024, 10, 1)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = BEHAVIOUR_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next four weeks.

    Used to target retention efforts before users leave. `churned` is the ground-truth label.
    """
    return _report_run(
        "churn",
        subscribers.churn(read_table(spark, data_dir, "staging_events"), cutoff),
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = BEHAVIOUR_CUTOFF
) -> DataFrame:
    """Predict the probability that each free user upgrades to a paid plan within four weeks.

    Used to target upgrade offers. `upgraded` is the ground-truth label.
    """
    return _report_run(
        "upgrade",
        subscribers.upgrade_propensity(
            read_table(spark, data_dir, "staging_events"), cutoff
        ),
    )


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = BEHAVIOUR_CUTOFF
) -> DataFrame:
    """Predict the probability that each play is skipped.

    Uses only features available when the song starts. `skipped` is the ground-truth label.
    """
    return _report_run(
        "skip",
        skips.skip_prediction(read_table(spark, data_dir, "staging_events"), cutoff),
    )


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual plays per hour over a two-week horizon.

    Used for capacity planning.
    """
    return _report_run(
        "forecast",
        forecast.forecast_hourly_plays(
            read_table(spark, data_dir, "staging_events"), cutoff
        ),
    )


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten songs to each user that they have not played yet.

    Recommendations are learned from the full user-song interaction history.
    """
    return _report_run(
        "recommender",
        recommendations.recommend(
            read_table(spark, data_dir, "past_songplays"), cutoff
        ),
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's behavioural features and assign the user to one of six segments.

    The features are the shares of plays that are paid, on mobile, on a weekend and in the evening.
    """
    return _report_run(
        "segments",
        segments.listener_segments(read_table(spark, data_dir, "past_songplays")),
    )


def release_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of every staged song.

    Many songs are missing a release year, which excludes them from all reports by decade.
    """
    return _report_run(
        "release_year",
        release_year.estimate_release_years(
            read_table(spark, data_dir, "staging_songs")
        ),
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an L2-normalized embedding for every played song, for song radio and similar-song lists.

    Consecutively played songs get vectors with a large dot product.
    """
    return embeddings.song_embeddings(read_table(spark, data_dir, "past_songplays"))


def _report_run(model: str, run: ModelRun) -> DataFrame:
    record_metrics(Warehouse.scratch(run.predictions.sparkSession), model, run)
    return run.predictions

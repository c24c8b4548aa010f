"""Query entry points that run the analytics reports against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    audience,
    charts,
    operations,
    sessions,
    sketches,
    subscriptions,
)
from playmart.sources.dataset import read_table, read_tables
from playmart.star import dimensions
from playmart.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 songs with their previous week's rank.

    Weeks start on Monday. `previous_rank` may exceed 40, and is null if the song was not played the previous week.
    """
    return charts.build_weekly_song_chart(
        *read_tables(spark, data_dir, "past_songplays", "past_songs")
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listener count in each location.

    Ranking by distinct listeners prevents one account's repeat plays from skewing a location's chart.
    """
    return charts.rank_artists_by_location(
        *read_tables(spark, data_dir, "past_songplays", "past_artists")
    )


def release_decade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, plays and listeners by release decade.

    Shows which decades are over- or underrepresented in the catalogue relative to demand.
    """
    return charts.compute_release_decade_coverage(
        *read_tables(spark, data_dir, "past_songplays", "past_songs")
    )


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalogue by play count, including songs with no plays.

    `cumulative_share` shows how concentrated plays are among the top songs.
    """
    return charts.compute_catalog_long_tail(
        *read_tables(spark, data_dir, "past_songplays", "past_songs")
    )


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of subscription revenue under two payout models.

    `pooled_share` (pro rata) weights every paid play equally. `per_listener_share` (user-centric) weights every
    paying user equally, so heavy users have less influence.
    """
    return charts.compute_artist_royalty_shares(
        read_table(spark, data_dir, "past_songplays")
    )


def star_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and listeners in the staged batch by weekday and hour.

    Shows the weekly listening pattern in UTC. Sunday is weekday 0.
    """
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    return audience.count_plays_by_weekday_and_hour(
        events, dimensions.songs(catalog), dimensions.artists(catalog)
    )


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by month, level, gender and mobile use, with all subtotals.

    Distinct listener counts are not additive, so dashboards need each subtotal computed separately.
    """
    return audience.build_plays_cube(
        *read_tables(spark, data_dir, "past_songplays", "past_users")
    )


def user_listening_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening summary for each user.

    Includes minutes listened, distinct song and artist counts, and the top song, artist and hour.
    """
    return audience.summarize_user_listening(
        *read_tables(spark, data_dir, "past_songplays", "past_songs")
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners for every day.

    The counts are exact, and days without plays are included.
    """
    return audience.count_active_users(read_table(spark, data_dir, "past_songplays"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive listening days.

    Streaks distinguish daily listeners from sporadic ones with the same number of active days.
    """
    return audience.compute_listening_streaks(
        read_table(spark, data_dir, "past_songplays")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each registration-month cohort that is active in each subsequent month.

    Comparing cohorts at the same age shows whether retention is improving.
    """
    return audience.compute_cohort_retention(
        read_table(spark, data_dir, "staging_events")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sessions table with start and end times, event and play counts, and entry and exit pages.

    Session-level queries can then run without rescanning the events.
    """
    summaries = sessions.summarize_sessions(
        read_table(spark, data_dir, "staging_events")
    )
    return Warehouse.scratch(spark).publish(sessions.SESSIONS, summaries)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint.

    Play counts alone make frequently skipped songs look popular. A session's last play cannot be classified.
    """
    return sessions.compute_skip_rates(read_table(spark, data_dir, "staging_events"))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and dislikes per song.

    Feedback events do not identify a song, so each is attributed to the preceding play in its session.
    """
    return sessions.attribute_song_feedback(
        read_table(spark, data_dir, "staging_events")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits for each page of the app.

    A null `next_page` marks the end of the session.
    """
    return sessions.count_page_transitions(
        read_table(spark, data_dir, "staging_events")
    )


def anonymous_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the user of the nearest signed-in event in the same session.

    This captures activity before sign-in. Session ids are reused, so matches must be within 30 minutes either way.
    """
    return sessions.attribute_anonymous_events(
        read_table(spark, data_dir, "staging_events")
    )


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, churned and total paying users per month.

    `paid_users` is the running total of net gains. Events misdated by a clock reset are excluded
    and counted in a separate row with a null month.
    """
    return subscriptions.count_monthly_movements(
        read_table(spark, data_dir, "staging_events")
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly funnel from advert to confirmed upgrade.

    Shows the drop-off at each step. A session is counted in the week of its first advert.
    """
    return subscriptions.build_upgrade_funnel(
        read_table(spark, data_dir, "staging_events")
    )


def account_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are used concurrently from different locations.

    Such usage indicates that an account is shared or compromised.
    """
    return sessions.detect_account_sharing(
        read_table(spark, data_dir, "staging_events")
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent plays.

    Capacity planning depends on peak load rather than the average.
    """
    return operations.compute_peak_concurrent_plays(
        read_table(spark, data_dir, "staging_events")
    )


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly error rates with a trailing one-week baseline.

    An hour is a spike if it has at least five errors and over three times the baseline error rate.
    """
    return operations.detect_error_spikes(read_table(spark, data_dir, "staging_events"))


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall distinct listeners from stored sketches.

    Sketches can be merged for any set of months without rescanning the plays.
    """
    monthly = sketches.build_artist_month_sketches(
        read_table(spark, data_dir, "past_songplays")
    )
    return sketches.estimate_artist_reach(
        Warehouse.scratch(spark).publish(sketches.ARTIST_SKETCHES, monthly)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of session duration.

    A few very long sessions skew the mean. Durations are in seconds.
    """
    return sketches.estimate_session_quantiles(
        read_table(spark, data_dir, "staging_events")
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs that account for at least 0.1% of plays.

    Runs in a single pass, without shuffling per-song counts.
    """
    return sketches.find_heavy_hitter_songs(
        read_table(spark, data_dir, "staging_events")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared listeners for each pair of the 100 most played artists.

    Suggests candidates for joint tours or cross-promotion.
    """
    return sketches.estimate_audience_overlap(
        read_table(spark, data_dir, "past_songplays")
    )

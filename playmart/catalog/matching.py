"""Play-to-song matching strategies that are stricter or more lenient than the fact table load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    transform,
)

from playmart.functions.epoch import to_second_timestamp
from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_small_input
from playmart.operators.running import preceding, following, with_running_aggregates
from playmart.scratch import materialize, scratch_table
from playmart.star.events import CREDIT_KEY, SESSION_KEY, credited_plays, play_events

# A play is compared with every candidate duration for its title and artist, up to this many candidates.
MAX_CANDIDATES = 64
# Above that, play lengths and song durations are bucketed by microsecond and processed in one-second blocks.
_BUCKETS_PER_SECOND = 1_000_000
_MAX_BUCKETED_SECONDS = 1e12

_NORMALIZED_CREDIT_COLUMNS = ("plain_song", "plain_artist")


def match_plays_to_songs(
    events: DataFrame,
    catalog: DataFrame,
    kept: Sequence[str] = (*SESSION_KEY, "ts"),
    max_shortlist: int = MAX_CANDIDATES,
) -> DataFrame:
    """Match each play to at most one song by title and artist name, choosing the closest duration.

    Returns the play's `kept` columns plus `song_id` and `artist_id`.
    """
    candidates = materialize(
        _get_matchable_records(catalog)
        .filter("artist_id IS NOT NULL")
        .groupBy(*CREDIT_KEY, "duration")
        .agg(F.min(struct("song_id", "artist_id", "duration")).alias("option"))
    )
    plays = play_events(events).select(*kept, *CREDIT_KEY, "length")

    def build_sort_key(candidate: Column) -> Column:
        difference = F.abs(candidate.duration - col("length"))
        return struct(
            difference.isNull().alias("is_unknown"),
            difference.alias("difference"),
            candidate.alias("option"),
        )

    return (
        _with_candidates(plays, candidates, max_shortlist)
        .withColumn("best", array_min(transform("shortlist", build_sort_key)).option)
        .select(*kept, "best.song_id", "best.artist_id")
    )


def find_normalized_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map unmatched (title, artist) pairs to songs that differ only in case, spacing or Unicode form."""
    songs = (
        _with_normalized_credit(
            repartition_small_input(_get_matchable_records(catalog))
        )
        .groupBy(*_NORMALIZED_CREDIT_COLUMNS)
        .agg(
            F.min("song_id").alias("song_id"),
            count_distinct("song_id").alias("candidates"),
        )
    )
    unmatched_credits = _with_normalized_credit(_get_unmatched_credits(events, catalog))
    return lookup_join(unmatched_credits, songs, _NORMALIZED_CREDIT_COLUMNS).select(
        *CREDIT_KEY, "song_id", "candidates", "plays"
    )


def find_fuzzy_matches(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched title, find the closest title by the same artist within edit distance `max_distance`."""
    return (
        _join_similar_titles(
            _get_unmatched_credits(events, catalog), catalog, max_distance
        )
        .groupBy(*CREDIT_KEY, "plays")
        .agg(F.min(struct("distance", "song_id", "title")).alias("best"))
        .select(*CREDIT_KEY, "best.song_id", "best.title", "best.distance", "plays")
    )


def compute_missing_song_demand(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Compute demand for songs with no exact, normalized or fuzzy catalog match, to show which to license or add."""
    plays = credited_plays(events).select(*CREDIT_KEY, "user_id", "ts")
    records = _get_matchable_records(catalog)
    demand = materialize(
        lookup_join(plays, records.select(*CREDIT_KEY).distinct(), CREDIT_KEY, "anti")
        .groupBy(*CREDIT_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            to_second_timestamp(F.max("ts")).alias("last_played"),
        )
    )
    fuzzy_matches = _join_similar_titles(
        demand.select(*CREDIT_KEY), catalog, max_distance
    ).select(*CREDIT_KEY)
    catalog_keys = (
        _with_normalized_credit(repartition_small_input(records))
        .select(*_NORMALIZED_CREDIT_COLUMNS)
        .distinct()
    )
    unmatched_demand = _with_normalized_credit(
        demand.join(fuzzy_matches, list(CREDIT_KEY), "anti")
    )
    return lookup_join(
        unmatched_demand, catalog_keys, _NORMALIZED_CREDIT_COLUMNS, "anti"
    ).select(*demand.columns)


def _get_matchable_records(catalog: DataFrame) -> DataFrame:
    """Return catalog records with a song id, title and artist name, renaming the join keys to match the log."""
    valid_records = catalog.filter(
        "song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL"
    )
    return valid_records.withColumnsRenamed({"title": "song", "artist_name": "artist"})


def _get_unmatched_credits(events: DataFrame, catalog: DataFrame) -> DataFrame:
    play_counts = (
        credited_plays(events).groupBy(*CREDIT_KEY).agg(count("*").alias("plays"))
    )
    return materialize(
        play_counts.join(
            _get_matchable_records(catalog).select(*CREDIT_KEY).distinct(),
            list(CREDIT_KEY),
            "anti",
        )
    )


def _with_normalized_credit(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            target: normalize_text(source)
            for target, source in zip(
                _NORMALIZED_CREDIT_COLUMNS, CREDIT_KEY, strict=True
            )
        }
    )


def _join_similar_titles(
    logged_credits: DataFrame, catalog: DataFrame, max_distance: int
) -> DataFrame:
    titles = (
        _get_matchable_records(catalog)
        .groupBy(*CREDIT_KEY)
        .agg(F.min("song_id"))
        .toDF("title", "artist", "song_id")
    )
    return edit_distance_join(
        logged_credits, "song", titles, "title", ["artist"], max_distance
    )


def _with_candidates(
    plays: DataFrame, candidates: DataFrame, max_shortlist: int
) -> DataFrame:
    """Add a `shortlist` column: a small array of candidates guaranteed to contain the play's best match."""

    def collect_candidates(
        df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(collect_list("option").alias(output_col))

    skewed_keys = (
        candidates.groupBy(*CREDIT_KEY)
        .count()
        .filter(col("count") > max_shortlist)
        .select(*CREDIT_KEY)
    )
    if skewed_keys.isEmpty():
        return lookup_join(
            plays,
            collect_candidates(candidates, CREDIT_KEY, "shortlist"),
            CREDIT_KEY,
            "left",
        )

    skewed_keys, bucket_key = scratch_table(skewed_keys), [*CREDIT_KEY, "slot"]
    regular_candidates, skewed_candidates = (
        lookup_join(candidates, skewed_keys, CREDIT_KEY, how)
        for how in ("anti", "semi")
    )
    plays = plays.withColumn("slot", _duration_bucket("length"))
    play_buckets = scratch_table(
        lookup_join(
            plays.select(*bucket_key), skewed_keys, CREDIT_KEY, "semi"
        ).distinct()
    )
    plays = lookup_join(
        plays,
        collect_candidates(regular_candidates, CREDIT_KEY, "all_options"),
        CREDIT_KEY,
        "left",
    )
    plays = lookup_join(
        plays,
        scratch_table(
            collect_candidates(
                _find_nearest_candidates(play_buckets, skewed_candidates),
                bucket_key,
                "beside",
            )
        ),
        bucket_key,
        "left",
    )
    return plays.withColumn("shortlist", coalesce("all_options", "beside"))


def _duration_bucket(seconds_col: str) -> Column:
    limit = lit(_MAX_BUCKETED_SECONDS)
    return floor(least(greatest(seconds_col, -limit), limit) * _BUCKETS_PER_SECOND)


def _find_nearest_candidates(
    play_buckets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidates in each play bucket and in the nearest non-empty bucket on either side.

    The candidate with the smallest ids for the title and artist is also included, as the fallback when no
    duration is closer than another.
    """
    bucketed_candidates = candidates.filter("duration IS NOT NULL").select(
        *CREDIT_KEY, _duration_bucket("duration").alias("occupied"), "option"
    )
    buckets = play_buckets.unionByName(
        bucketed_candidates.drop("option").withColumn("slot", col("occupied")),
        allowMissingColumns=True,
    )
    neighbor_aggs = {
        "below": preceding(F.max, "occupied"),
        "above": following(F.min, "occupied"),
    }
    nearest_buckets = (
        with_running_aggregates(
            buckets, CREDIT_KEY, "slot", _BUCKETS_PER_SECOND, **neighbor_aggs
        )
        .filter("occupied IS NULL")
        .select(
            *CREDIT_KEY,
            "slot",
            explode(array("below", "slot", "above")).alias("occupied"),
        )
    )
    fallback_candidates = candidates.groupBy(*CREDIT_KEY).agg(
        F.min("option").alias("option")
    )
    nearest_candidates = lookup_join(
        nearest_buckets, bucketed_candidates, [*CREDIT_KEY, "occupied"]
    ).drop("occupied")
    return nearest_candidates.unionByName(
        lookup_join(play_buckets, fallback_candidates, CREDIT_KEY)
    )

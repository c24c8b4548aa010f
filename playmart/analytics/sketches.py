"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    substr,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from playmart.functions.columns import truncated_div
from playmart.functions.epoch import SECOND_MS, month_start, to_date, week_start
from playmart.scratch import materialize
from playmart.star.events import SESSION_KEY, credited_plays, session_events
from playmart.warehouse import TableSpec

# Distinct-count sketches keep 2 ** 13 entries, for a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of per-task frequent-items sketches combined in each intermediate merge before the final one.
_MERGE_FAN_IN = 512

ARTIST_SKETCHES = TableSpec(
    "artist_month_sketches",
    {"artist_id": "string", "month": "date", "plays": "bigint", "sketch": "binary"},
    primary_key=("artist_id", "month"),
)


def build_artist_month_sketches(songplays: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners for each artist and month."""
    return (
        songplays.filter("artist_id IS NOT NULL")
        .groupBy("artist_id", month_start("start_time").alias("month"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_artist_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's monthly and overall distinct listeners using only the sketches."""
    year_month = substring_index(col("month").cast("string"), "-", 2)
    listeners = greatest(hll_sketch_estimate(hll_union_agg("sketch")), lit(1))
    return (
        sketches.withColumn("period", explode(array(year_month, lit("all"))))
        .groupBy("artist_id", "period")
        .agg(F.sum("plays").alias("plays"), listeners.alias("listeners"))
    )


def estimate_session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration in seconds, by session start week."""
    duration_seconds = (col("ended") - col("started")) / SECOND_MS
    estimates = percentile_approx(
        duration_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
        .groupBy(week_start(to_date("started")).alias("week_start"))
        .agg(
            count("*").alias("sessions"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_songs(events: DataFrame, k: int = 1_000) -> DataFrame:
    """Find the songs that account for at least 1 / `k` of all plays, using a frequent-items sketch.

    A sketch with m slots has an error of at most 3.5 / m of all plays. It is sized for an error of 10% of
    the threshold, and songs are reported from 90% of the threshold, so there are no false negatives.
    """
    slots = lit(35 * k)
    # The sketch takes a single string per item. Prefix the title length so song and artist can be split again.
    song_key = concat(length("song"), lit(":"), "song", "artist")
    sketch_agg = call_function("approx_top_k_accumulate", song_key, slots).alias(
        "sketch"
    )
    merge_aggs = (
        F.sum("total").alias("total"),
        call_function("approx_top_k_combine", "sketch", slots).alias("sketch"),
    )
    merged = (
        credited_plays(events)
        .select("song", "artist", spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(count("*").alias("total"), sketch_agg)
        .groupBy(truncated_div("task", _MERGE_FAN_IN))
        .agg(*merge_aggs)
        .groupBy(lit("all"))
        .agg(*merge_aggs)
    )
    top_songs = inline(call_function("approx_top_k_estimate", "sketch", lit(2 * k)))
    parts = split("credit", ":", 2)
    title_length = parts[0].cast("int")
    text = parts[1]
    return (
        merged.select("total", top_songs.alias("credit", "plays"))
        .filter(col("plays") >= col("total") * 0.9 / k)
        .select(
            left(text, title_length).alias("song"),
            substr(text, title_length + 1).alias("artist"),
            "plays",
        )
    )


def estimate_audience_overlap(songplays: DataFrame, artists: int = 100) -> DataFrame:
    """Estimate shared listeners for each pair of the most played artists by intersecting theta sketches.

    Both broadcast tables hold at most `artists` rows, each of bounded size.
    """
    plays = songplays.filter("artist_id IS NOT NULL")
    top_artists = (
        plays.groupBy("artist_id")
        .count()
        .orderBy(desc("count"), "artist_id")
        .limit(artists)
    )
    indexed = top_artists.select(
        posexplode(sort_array(collect_list("artist_id"))).alias("place", "artist_id")
    )
    artist_sketches = materialize(
        plays.join(broadcast(indexed), "artist_id")
        .groupBy("place", "artist_id")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS))
    )
    pair_indices = explode(sequence(col("place") + 1, lit(artists)))
    shared_listeners = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        artist_sketches.toDF("place", "artist_a", "sketch_a")
        .withColumn("place", pair_indices)
        .join(broadcast(artist_sketches.toDF("place", "artist_b", "sketch_b")), "place")
        .select("artist_a", "artist_b", shared_listeners.alias("shared_listeners"))
    )

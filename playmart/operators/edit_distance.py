"""An exact edit distance join that avoids comparing all pairs.

Based on Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011): if a string is split into k + 1 segments,
then after at most k edits at least one segment is unchanged and near its original position.

A segment shared by many strings, such as the prefix of "Track 1" to "Track 9999", is a hot key with poor selectivity.
Those strings are matched by symmetric deletion: two similar strings become equal after deleting a few characters from each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from playmart.functions.columns import truncated_div
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully
from playmart.scratch import scratch_table

# A segment is hot if its row count exceeds both this and the estimated number of deletion variants per string.
MIN_HOT_BUCKET_SIZE = 64


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    targets: DataFrame,
    target_col: str,
    on: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Join distinct rows that have equal `on` keys and strings within a Levenshtein `distance` of `max_distance`.

    The result is not deduplicated: a pair appears once for each way it was matched.
    """
    join_key = [*on, "_piece"]
    target_segments = _explode_segments(targets, target_col, max_distance)
    probe_segments = _explode_candidate_segments(probes, probe_col, max_distance)
    hot_threshold = greatest(
        F.length(target_col) ** max_distance, lit(MIN_HOT_BUCKET_SIZE)
    )
    hot_keys = (
        target_segments.groupBy(*join_key, hot_threshold.alias("_limit"))
        .count()
        .filter("count > _limit")
        .select(*join_key)
    )

    if hot_keys.isEmpty():
        candidates = lookup_join(probe_segments, target_segments, join_key)
    else:
        hot_keys = scratch_table(hot_keys)
        probe_variants = _explode_deletion_variants(
            lookup_join(probe_segments, hot_keys, join_key, "semi"),
            probe_col,
            max_distance,
        )
        target_variants = _explode_deletion_variants(
            lookup_join(target_segments, hot_keys, join_key, "semi"),
            target_col,
            max_distance,
        )
        segment_matches = lookup_join(
            probe_segments,
            lookup_join(target_segments, hot_keys, join_key, "anti"),
            join_key,
        )
        candidates = segment_matches.unionByName(
            lookup_join(probe_variants, scratch_table(target_variants), join_key)
        )
    distance = levenshtein(probe_col, target_col, max_distance)
    return (
        candidates.drop("_piece")
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _explode_segments(df: DataFrame, text_col: str, max_distance: int) -> DataFrame:
    """Emit one row per segment of each string, with the segment's hash in `_piece`."""
    return (
        df.withColumn("_target_length", F.length(text_col))
        .withColumn("_segment", _explode_range(0, max_distance))
        .withColumns(_segment_bounds(max_distance))
        .select(*df.columns, _segment_hash(text_col, col("_start")))
    )


def _explode_candidate_segments(
    df: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Emit one row per substring that could be a segment of a string within `max_distance`, with its hash in `_piece`."""
    segment, length_diff, shift = map(col, ("_segment", "_growth", "_shift"))
    offset = col("_start") + shift
    # A segment's shift from the start is bounded by the edits before it, and its shift from the end by those after it.
    return (
        df.withColumn("_growth", _explode_range(-max_distance, max_distance))
        .withColumn("_segment", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-segment, segment))
        .filter(F.abs(length_diff - shift) <= max_distance - segment)
        .withColumn("_target_length", F.length(text_col) - length_diff)
        .filter("_target_length >= 0")
        .withColumns(_segment_bounds(max_distance))
        .filter(offset.between(0, F.length(text_col) - col("_width")))
        .select(*df.columns, _segment_hash(text_col, offset))
    )


def _explode_deletion_variants(
    df: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Deduplicate rows, then emit a new `_piece` hash for each way to delete up to `max_distance` characters."""
    deduplicated = df.drop("_piece").distinct()
    position = col("_place")
    variants = repartition_fully(deduplicated, *deduplicated.columns).withColumns(
        {"_rest": col(text_col), "_place": lit(0)}
    )
    for _ in range(max_distance):
        # The position past the last character means no further deletion.
        variants = variants.withColumn(
            "_place", _explode_range(position, F.length("_rest"))
        )
        variants = variants.withColumn(
            "_rest", overlay("_rest", lit(""), position + 1, 1)
        )
    return variants.select(*deduplicated.columns, xxhash64("_rest").alias("_piece"))


def _segment_bounds(max_distance: int) -> dict[str, Column]:
    segment = col("_segment")
    length = col("_target_length")
    start, end = (
        truncated_div(index * length, max_distance + 1)
        for index in (segment, segment + 1)
    )
    return {"_start": start, "_width": end - start}


def _segment_hash(text_col: str, offset: Column) -> Column:
    return xxhash64(
        "_target_length", "_segment", substr(text_col, offset + 1, "_width")
    ).alias("_piece")


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))

"""Tests that sketch estimates stay within their error bounds, including on inputs too large for exact results."""

import math
from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import col, expr, lit, when

from playmart.analytics import queries, sketches
from playmart.definitions import expand_sql_references
from tests.support import assert_same_rows, run_sql, sorted_rows


def large_audiences(spark):
    """Build plays where artist n has user IDs 20,000 * n to 20,000 * n + 49,999, each appearing in two months."""
    return spark.range(400_000).select(
        (col("id") % 4).cast("string").alias("artist_id"),
        expr("id % 4 * 20000 + id div 4 % 50000").alias("user_id"),
        expr("make_timestamp_ntz(2024, 5 + id div 200000, 1, 0, 0, 0)").alias(
            "start_time"
        ),
    )


def test_reach_of_small_audiences_is_exact(spark, odd_dir):
    exact_sql = """
        SELECT artist_id, coalesce(month, 'all'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(start_time, '%Y-%m') AS month FROM past_songplays WHERE artist_id IS NOT NULL)
        GROUP BY artist_id, ROLLUP (month)
    """
    assert_same_rows(
        queries.approx_artist_reach(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )


def test_reach_deduplicates_listeners_across_months(spark):
    rows = sketches.estimate_artist_reach(
        sketches.build_artist_month_sketches(large_audiences(spark))
    ).collect()
    assert len(rows) == 12 and all(abs(row.listeners - 50_000) < 2_500 for row in rows)
    assert all(
        row.plays == (100_000 if row.period == "all" else 50_000) for row in rows
    )


def test_overlap_of_small_audiences_is_exact(spark, odd_dir):
    sql = "SELECT artist_id, list(user_id) FROM past_songplays WHERE artist_id IS NOT NULL GROUP BY artist_id"
    pairs = combinations(sorted_rows(run_sql(odd_dir, sql)), 2)
    expected = [
        (a, b, len(set(users_a) & set(users_b))) for (a, users_a), (b, users_b) in pairs
    ]
    assert_same_rows(queries.approx_audience_overlap(spark, odd_dir), expected)


def test_overlap_of_large_audiences_is_within_tolerance(spark):
    rows = sketches.estimate_audience_overlap(large_audiences(spark)).collect()
    assert len(rows) == 6
    for a, b, estimate in rows:
        exact_overlap = max(50_000 - 20_000 * (int(b) - int(a)), 0)
        assert abs(estimate - exact_overlap) <= 0.05 * (100_000 - exact_overlap)


def test_overlap_is_limited_to_top_artists(spark):
    pairs_df = sketches.estimate_audience_overlap(large_audiences(spark), artists=2)
    assert_same_rows(pairs_df.select("artist_a", "artist_b"), [("0", "1")])


def test_session_quantiles_are_within_rank_error(spark, large_dir):
    sql = """
        SELECT date_trunc('week', epoch_ms(min(ts)))::DATE, (max(ts) - min(ts)) / 1000
        FROM ${session_events} GROUP BY user_id, session_id
    """
    durations_by_week = defaultdict(list)
    for week, seconds in sorted_rows(run_sql(large_dir, expand_sql_references(sql))):
        durations_by_week[week].append(seconds)
    rows = queries.approx_session_quantiles(spark, large_dir).collect()
    assert {row.week_start: row.sessions for row in rows} == {
        week: len(durations) for week, durations in durations_by_week.items()
    }
    for row in rows:
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.sessions), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.sessions), row.sessions)
            assert (
                durations_by_week[row.week_start][min_rank - 1]
                <= row[name]
                <= durations_by_week[row.week_start][max_rank - 1]
            )


def test_heavy_hitters_of_small_catalog_are_exact(spark, odd_dir):
    sql = "SELECT song, artist, count(*) FROM ${plays} WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        queries.approx_heavy_songs(spark, odd_dir),
        run_sql(odd_dir, expand_sql_references(sql)),
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total_plays, row_id = 600_000, col("id")
    song = (
        when(row_id % 3 == 0, "1:hit")
        .when(row_id % 3_000 < 5, "at the threshold")
        .when(row_id % 3_000 < 8, "below it")
        .otherwise(row_id.cast("string"))
    )
    other_columns = {
        "artist": lit(":a"),
        "page": lit("NextSong"),
        "user_id": lit(1),
        "ts": row_id,
    }
    heavy_hitters = sorted_rows(
        sketches.find_heavy_hitter_songs(
            spark.range(total_plays).withColumns({"song": song, **other_columns})
        )
    )
    assert [row[:2] for row in heavy_hitters] == [
        ("1:hit", ":a"),
        ("at the threshold", ":a"),
    ]
    assert all(
        abs(row[2] - plays) <= 0.0002 * total_plays
        for row, plays in zip(heavy_hitters, (200_000, 600), strict=True)
    )

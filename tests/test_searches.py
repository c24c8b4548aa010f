"""Test that optimized searches return the same results as brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import count_distinct

from playmart.catalog.matching import match_plays_to_songs
from playmart.definitions import statement
from playmart.functions.geo import EARTH_RADIUS_M, position_or_null
from playmart.operators.cooccurrence import most_similar_items
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import literal_rows
from playmart.operators.itemsets import frequent_itemsets
from playmart.operators.nearest import nearest_neighbours
from playmart.operators.set_similarity import similar_sets
from playmart.sources.dataset import read_tables
from tests.support import assert_matches_sql, assert_same_rows, count_rows_shuffled

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_memberships_df(spark, sets, id_column):
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    return literal_rows(spark, rows, f"{id_column} int, item int")


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def rounded_distance_metres(a, b):
    def to_unit_vector(latitude, longitude):
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return round(
        2
        * EARTH_RADIUS_M
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def assert_finds_all_close_texts(spark, probes, targets, max_distance):
    matches_df = edit_distance_join(
        literal_rows(spark, [(1, text) for text in probes], "key int, probe string"),
        "probe",
        literal_rows(
            spark,
            [(key, text) for text in targets for key in (1, 2)],
            "key int, target string",
        ),
        "target",
        ["key"],
        max_distance,
    )
    pairs = [
        (1, probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    assert_same_rows(
        matches_df.distinct(), [pair for pair in pairs if pair[3] <= max_distance]
    )
    return matches_df


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edit_distance_join(spark, max_distance):
    rng = random.Random(4)
    probes, targets = (
        {"".join(rng.choices("ab🎵", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    assert_finds_all_close_texts(spark, probes, targets, max_distance)


def test_edit_distance_join_with_common_prefix(spark):
    rng = random.Random(4)
    targets = {f"No. {rng.randrange(100_000):05}" for _ in range(400)} | {
        "Other",
        "No. 1",
    }
    probes = {
        f"{rng.choice(['No. ', 'No ', 'Nr. ', 'No.  '])}{rng.randrange(100_000):05}"
        for _ in range(80)
    }
    matches_df = assert_finds_all_close_texts(
        spark, probes | {"Otter", "No. 2", min(targets)}, targets, 2
    )
    assert "overlay" in matches_df._jdf.queryExecution().optimizedPlan().toString()


def test_nearest_neighbours_in_dense_and_sparse_areas_at_pole_and_across_antimeridian(
    spark,
):
    rng = random.Random(5)

    def sample_positions(latitude, longitude, max_offset, count):
        offsets = [
            (rng.uniform(-max_offset, max_offset), rng.uniform(-max_offset, max_offset))
            for _ in range(count)
        ]
        return [
            (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    positions = [
        *[(48.0, 11.0)] * 30,
        *sample_positions(48.0, 11.0, 5e-6, 150),
        *sample_positions(48.0, 11.0, 4e-5, 60),
        *sample_positions(48.0, 11.0, 0.8, 40),
        *sample_positions(-17.0, 180.0, 0.01, 30),
        *[(89.9, rng.uniform(-180, 180)) for _ in range(12)],
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 0.0),
    ]
    points = dict(enumerate(rng.sample(positions, len(positions))))
    expected = []
    for point_id, position in points.items():
        neighbours = sorted(
            (rounded_distance_metres(position, other_position), other_id)
            for other_id, other_position in points.items()
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, distance_m)
            for rank, (distance_m, other_id) in enumerate(neighbours[:3], start=1)
            if distance_m <= 30_000
        ]
    points_df = literal_rows(
        spark,
        [(point_id, *position) for point_id, position in points.items()],
        "id int, a double, b double",
    )
    actual_df = nearest_neighbours(
        points_df.select("id", position_or_null("a", "b").alias("position")), 3, 30_000
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(3, 5), 5), (Fraction(1, 3), 1), (Fraction(1), 2)],
)
def test_similar_sets(spark, threshold, min_size):
    rng = random.Random(6)
    base_sets = [rng.sample(range(1, 60), rng.randrange(1, 16)) for _ in range(8)]
    sets = [
        {0, *(item for item in rng.choice(base_sets) if rng.random() < 0.85)}
        for _ in range(60)
    ]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= min_size
        and len(left & right) >= threshold * len(left | right)
    ]
    assert expected
    assert_same_rows(
        similar_sets(
            make_memberships_df(spark, sets, "owner"),
            threshold,
            min_size,
            miss_rate=1e-6,
        ),
        expected,
    )


def test_similar_sets_shuffle_scales_linearly_with_set_count(spark):
    def measure_shuffle(num_sets):
        rng = random.Random(num_sets)
        memberships_df = make_memberships_df(
            spark, [rng.sample(range(1_000), 30) for _ in range(num_sets)], "owner"
        )
        return count_rows_shuffled(
            spark, lambda: similar_sets(memberships_df, Fraction(3, 5), 10).collect()
        )

    assert measure_shuffle(4_000) < 2.2 * measure_shuffle(2_000)


@pytest.mark.parametrize("stretch_items", [64, 4])
def test_frequent_itemsets(spark, stretch_items):
    rng = random.Random(7)
    baskets = [
        set(rng.choices(range(15), range(15, 0, -1), k=rng.randrange(1, 7)))
        for _ in range(150)
    ]
    baskets += [set(range(200)), {1, 2, 3}, {1, 2, 3}]
    support_counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (*(*itemset, None)[:3], count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert_same_rows(
        frequent_itemsets(
            make_memberships_df(spark, baskets, "basket"), 4, stretch_items
        ),
        expected,
    )


@pytest.mark.parametrize(
    "large_baskets", [0, 3, 80], ids=["whole", "masked", "masked and tiled"]
)
def test_most_similar_items(spark, large_baskets):
    rng = random.Random(8)
    baskets = [set(rng.sample(range(60), rng.randrange(1, 6))) for _ in range(120)]
    baskets += [
        set(rng.sample(range(60), rng.randrange(30, 55))) for _ in range(large_baskets)
    ]
    baskets_by_item = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in items:
            baskets_by_item[item].add(basket_id)

    expected = []
    for item, item_baskets in baskets_by_item.items():
        scores = [
            (
                other,
                len(item_baskets & other_baskets),
                len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
        ]
        candidates = [
            (other, overlap, jaccard)
            for other, overlap, jaccard in scores
            if other != item and overlap >= 2
        ]
        top_candidates = sorted(
            candidates, key=lambda candidate: (-candidate[2], candidate[0])
        )[:3]
        expected += [
            (item, rank, *candidate)
            for rank, candidate in enumerate(top_candidates, start=1)
        ]
    actual_df = most_similar_items(
        make_memberships_df(spark, baskets, "basket"),
        count=3,
        min_shared=2,
        tile_items=8,
    )
    assert_same_rows(actual_df, expected)


def test_most_similar_items_shuffle_scales_linearly_with_basket_size(spark):
    def measure_shuffle(num_items):
        rng = random.Random(num_items)
        memberships_df = make_memberships_df(
            spark,
            [rng.sample(range(num_items), num_items // 4) for _ in range(40)],
            "basket",
        )
        return count_rows_shuffled(
            spark,
            lambda: most_similar_items(
                memberships_df, count=10, min_shared=3
            ).collect(),
        )

    assert measure_shuffle(4_000) < 2.2 * measure_shuffle(2_000)


def test_matches_closest_duration_when_candidates_exceed_shortlist_limit(
    spark, odd_dir
):
    events_df, catalog_df = read_tables(
        spark, odd_dir, "staging_events", "staging_songs"
    )
    assert (
        catalog_df.groupBy("title", "artist_name")
        .agg(count_distinct("duration").alias("n"))
        .filter("n > 2")
        .count()
    )
    assert_matches_sql(
        match_plays_to_songs(events_df, catalog_df, max_shortlist=1),
        odd_dir,
        statement("plays_best_match"),
    )

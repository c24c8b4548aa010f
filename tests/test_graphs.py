"""Test graph algorithms against exact solutions and synthetic graphs with known structure."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from playmart.definitions import expand_sql_references
from playmart.discovery import affinity, queries
from playmart.operators.communities import (
    _split_disconnected_communities,
    modularity_communities,
)
from playmart.operators.components import connected_components
from playmart.operators.frames import literal_rows
from playmart.operators.pagerank import pagerank
from playmart.schema import SONGPLAYS
from tests.support import (
    assert_same_rows,
    count_bytes_shuffled,
    make_table_df,
    run_sql,
    sorted_rows,
)

GENRES = [[f"{genre}{i}" for i in range(8)] for genre in "abcd"]


def compute_expected_pagerank(edges):
    nodes = sorted({node for node, _, _ in edges})
    weights = np.zeros((len(nodes), len(nodes)))
    for node, target, weight in edges:
        if target is not None:
            weights[nodes.index(node), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_on_chain_hub_and_ring_graphs(spark):
    nodes = random.Random(9).sample(range(400), 400)
    chain = nodes[:150]
    spokes = nodes[150:390]
    ring = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((spokes[0], spoke) for spoke in spokes),
        *pairwise([*ring, ring[0]]),
        (nodes[-1],) * 2,
    ]
    expected = [
        (node, min(component))
        for component in (chain, spokes, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(literal_rows(spark, edges * 2, "node int, other int")),
        expected,
    )


def test_pagerank_handles_sliced_hub_and_dangling_nodes(spark):
    rng = random.Random(10)
    edges = [
        (rng.randrange(15), rng.randrange(25), rng.randrange(1, 9)) for _ in range(60)
    ]
    edges += [(0, target, 1) for target in range(25)] + [
        (node, None, 1) for node in range(26)
    ]
    scores_df = pagerank(
        literal_rows(spark, edges, "node int, target int, weight bigint"), slice_edges=8
    )
    assert dict(sorted_rows(scores_df)) == pytest.approx(
        compute_expected_pagerank(edges), rel=1e-6
    )


def test_song_pagerank_matches_exact_solution(spark, odd_dir):
    edges = sorted_rows(
        run_sql(
            odd_dir,
            expand_sql_references(
                "SELECT song_id, nullif(next_song_id, song_id), 1 FROM ${song_steps}"
            ),
        )
    )
    assert dict(sorted_rows(queries.song_pagerank(spark, odd_dir))) == pytest.approx(
        compute_expected_pagerank(edges), rel=1e-6
    )


def collect_communities(spark, sessions):
    plays = [
        {
            "user_id": 1,
            "session_id": session,
            "start_time": datetime(2024, 1, 1) + timedelta(hours=i),
            "artist_id": artist,
        }
        for session, artists in enumerate(sessions)
        for i, artist in enumerate(artists)
    ]
    rows = affinity.detect_artist_communities(
        make_table_df(spark, SONGPLAYS, plays)
    ).collect()
    communities = defaultdict(list)
    for row in rows:
        communities[row.community_id].append(row.artist_id)
    assert all(row.community_size == len(communities[row.community_id]) for row in rows)
    return sorted(sorted(set(members) - {"star"}) for members in communities.values())


def test_communities_recover_planted_genres_despite_hub_artist(spark):
    rng = random.Random(11)
    sessions = [rng.sample([*rng.choice(GENRES), "star"], 6) for _ in range(300)] + [
        ["loner", "loner", None]
    ]
    assert collect_communities(spark, sessions) == [*GENRES, ["loner"]]


def test_artists_cluster_by_session_cooccurrence_without_consecutive_plays(spark):
    rng = random.Random(12)
    artist_samples = [rng.sample(rng.choice(GENRES), 5) for _ in range(200)]
    sessions = [
        [artist_id for artist in artists for artist_id in (artist, "star")]
        for artists in artist_samples
    ]
    assert list(filter(None, collect_communities(spark, sessions))) == GENRES


def test_many_disjoint_artist_groups_form_separate_communities(spark):
    artist_groups = [
        [f"{group:03d}-{artist}" for artist in range(2 + group % 4)]
        for group in range(1_000)
    ]
    actual = collect_communities(spark, artist_groups)
    assert len(actual) == 1_000 and actual == artist_groups


@pytest.mark.usefixtures("as_on_a_cluster")
def test_community_splits_when_bridge_item_is_reassigned(spark):
    memberships = [
        (basket, item) for basket in range(4) for item in (basket, basket + 1)
    ]
    label_rows = [(0, 1, 2), (1, 2, 2), (2, 2, 9), (3, 2, 2), (4, 1, 2)]
    labels_df = literal_rows(spark, label_rows, "item int, degree int, community int")
    split_df = _split_disconnected_communities(
        literal_rows(spark, memberships, "basket int, item int"), labels_df
    )
    assert_same_rows(split_df, [(0, 1, 0), (1, 2, 0), (2, 2, 2), (3, 2, 3), (4, 1, 3)])


def make_planted_memberships(spark, id_bytes):
    rng = random.Random(13)
    groups = [
        [f"{group:02d}-{item}-{rng.randbytes(id_bytes).hex()}" for item in range(10)]
        for group in range(100)
    ]
    memberships = [
        (basket, item) for basket, items in enumerate(groups) for item in items
    ]
    expected = [(item, 1, items[0]) for items in groups for item in items]
    return literal_rows(spark, memberships, "basket int, item string"), expected


def test_long_ids_are_not_shuffled_in_every_iteration(spark):
    (memberships_df, expected), actual = (
        make_planted_memberships(spark, id_bytes=500),
        [],
    )
    shuffle_bytes = count_bytes_shuffled(
        spark, lambda: actual.extend(modularity_communities(memberships_df).collect())
    )
    assert_same_rows(actual, expected)
    assert shuffle_bytes < 5 * sum(len(item) for item, _, _ in expected)


def test_oversized_baskets_produce_same_communities(spark, monkeypatch):
    rng = random.Random(14)
    baskets = [
        {*rng.sample(rng.choice(GENRES), rng.randint(2, 7)), "star"} for _ in range(80)
    ]
    memberships = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    memberships_df = literal_rows(spark, memberships, "basket int, item string")
    expected = sorted_rows(modularity_communities(memberships_df))
    monkeypatch.setattr("playmart.operators.communities.MAX_GATHERED_ITEMS", 5)
    monkeypatch.setattr("playmart.operators.communities.BASKETS_PER_LIST", 7)
    assert_same_rows(modularity_communities(memberships_df), expected)


def test_community_detection_raises_when_not_converged(spark):
    memberships_df = literal_rows(
        spark, [(item // 4, item) for item in range(12)], "basket int, item int"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        modularity_communities(memberships_df, max_iterations=1)

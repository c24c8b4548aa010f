import math
import operator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from playmart.llm import queries
from playmart.llm.sorted_lists import SortedLists, cast_for_exact_arithmetic
from playmart.llm.vector_search import quantize, top_inner_products
from playmart.operators.frames import literal_rows
from tests.llm.support import assert_matches_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows


def make_quantized_vectors_df(spark, rows):
    return quantize(
        with_clashing_columns(
            literal_rows(spark, rows, "vec_id bigint, embedding array<double>")
        ),
        256,
    )


def brute_force_search(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(map(operator.mul, query, candidate))
            for vec_id, candidate in vectors.items()
        }
        top_k_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        )


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 70), st.just(4)), elements=st.integers(-3, 3)
    ),
    st.integers(1, 6),
)
def test_sorted_lists_search_matches_brute_force(vectors, k):
    result = SortedLists(vectors.astype(float)).search(vectors.astype(float), k)
    for products, positions, scores in zip(
        vectors @ vectors.T, result.positions, result.scores, strict=True
    ):
        assert sorted(positions) == sorted(np.argsort(-products, kind="stable")[:k])
        assert list(scores) == list(products[positions])


def test_search_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-9, 10, (1_000, 8)).astype(float)
    vectors[[17, 500]] = [[500] * 7 + [1], [400] * 7 + [-1]]
    result = SortedLists(vectors).search(np.ones((1, 8)), 2)
    assert (result.positions.tolist(), result.scores.tolist()) == (
        [[17, 500]],
        [[3501, 2799]],
    )
    assert result.rounds.tolist() == [1]


def test_candidates_are_pruned_independently_per_query():
    vectors = np.floor(np.random.default_rng(2).normal(scale=32, size=(2_000, 48)))
    query_vectors = np.vstack([vectors[:3], -vectors[:3], np.zeros(48)])
    result = SortedLists(vectors).search(query_vectors, 5)
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :5]
    assert np.sort(result.positions).tolist() == np.sort(expected).tolist()
    assert result.rounds.min() < result.rounds.max()


def test_scores_beyond_float64_precision_are_exact():
    query, vectors = cast_for_exact_arithmetic(
        np.array([[2.0**30, 1]]), np.array([[2.0**30, 0], [2.0**30, 1]])
    )
    result = SortedLists(vectors).search(query, 1)
    assert (result.positions.tolist(), result.scores.tolist()) == ([[1]], [[2**60 + 1]])


@pytest.mark.parametrize("tile_components", [100_000, 90])
def test_handles_ties_duplicates_and_edge_case_vectors_across_tile_sizes(
    spark, tile_components
):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, rng.normal(size=5).tolist() if vec_id % 3 else [0.5] * 5)
        for vec_id in range(-5, 55)
    ]
    valid_rows += [(60, []), (61, [0.0] * 5), (62, [-0.001, 2.0]), (63, [1e12] * 5)]
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [9.0]),
        valid_rows[7],
    ]
    vectors_df = make_quantized_vectors_df(spark, valid_rows + invalid_rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5, tile_components),
        brute_force_search(valid_rows, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, count):
    rows = [(vec_id, [vec_id - 1.5]) for vec_id in range(count)]
    vectors_df = make_quantized_vectors_df(spark, rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5), brute_force_search(rows, 5)
    )


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, data_dir), data_dir, "nearest_embeddings"
    )

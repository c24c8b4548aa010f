"""Exact top-k inner product search within one shard, using no-random-access (NRA) aggregation.

Based on the NRA algorithm from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware"
(2001). Each dimension has a list of all vectors sorted by descending magnitude, so one ordering works for
both positive and negative weights: the next entry bounds the magnitude of all unread entries. Lists are
scanned in rounds, and each round updates the bounds for a batch of queries with one matrix product. Once a
vector cannot reach the top k of any query, it is pruned and its remaining entries are skipped.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Each round scans half of the remaining entries in each list; the last round scans the rest.
ROUNDS = 6
# Doubles represent integers exactly below this limit.
EXACT_DOUBLES = 2.0**53


class SearchRound(NamedTuple):
    """The entries scanned in one round and the resulting bounds. Matrices have shape (vectors, dimensions)."""

    values: np.ndarray
    # Upper bound on the magnitude of each component still unread after this round, or 0 if already read.
    unread_limits: np.ndarray


class TopKResult(NamedTuple):
    """Unordered top-k positions and scores, and the number of rounds used, with one row per query."""

    positions: np.ndarray
    scores: np.ndarray
    rounds: np.ndarray


class SortedLists:
    def __init__(self, vectors: np.ndarray):
        """Index one or more integer-valued row vectors, as returned by `cast_for_exact_arithmetic`."""
        self._count = len(vectors)
        sort_indices = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        entries = np.take_along_axis(vectors, sort_indices, axis=0)

        self._rounds: list[SearchRound] = []
        is_unread = np.ones(vectors.shape, bool)
        depths = sorted(
            {self._count - (self._count >> shift) for shift in range(ROUNDS)}
            | {self._count}
        )
        for start, stop in pairwise(depths):
            values = np.zeros_like(vectors)
            np.put_along_axis(
                values, sort_indices[start:stop], entries[start:stop], axis=0
            )
            np.put_along_axis(is_unread, sort_indices[start:stop], False, axis=0)
            self._rounds.append(
                SearchRound(values, np.abs(entries[stop - 1]) * is_unread)
            )

    def search(self, queries: np.ndarray, k: int) -> TopKResult:
        """Return the top `k` vectors by inner product, or all if there are fewer. Ties are broken by lowest position."""
        k = min(k, self._count)
        top_positions = np.empty((len(queries), k), np.int64)
        rounds = np.zeros(len(queries), np.int64)

        # Scale the scores and add a position-based tiebreaker so that every score is unique.
        weights = queries * self._count
        partial_scores = np.tile(
            np.arange(self._count)[::-1].astype(queries.dtype), (len(queries), 1)
        )
        active = np.arange(len(queries))
        candidates = np.arange(self._count)
        for values, unread_limits in self._rounds:
            partial_scores += weights[active] @ values[candidates].T
            error_bounds = np.abs(weights[active]) @ unread_limits[candidates].T
            kth_lower_bound = np.partition(partial_scores - error_bounds, -k, axis=1)[
                :, -k, None
            ]
            can_qualify = partial_scores + error_bounds >= kth_lower_bound
            is_done = can_qualify.sum(axis=1) == k
            rounds[active] += 1
            top_positions[active[is_done]] = candidates[
                np.nonzero(can_qualify[is_done])[1]
            ].reshape(-1, k)

            keep_mask = can_qualify[~is_done].any(axis=0)
            active = active[~is_done]
            candidates = candidates[keep_mask]
            partial_scores = partial_scores[~is_done].compress(keep_mask, 1)
            if not len(active):
                break

        # Compute exact scores from the full lists for the top k only; no bounds are tracked for other vectors.
        scores = sum(
            (values[top_positions] * queries[:, None]).sum(axis=2)
            for values, _ in self._rounds
        )
        return TopKResult(top_positions, scores, rounds)


def cast_for_exact_arithmetic(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep integer values as doubles if no search bound can lose precision; otherwise cast them to Python ints."""
    magnitude_bounds = [
        float(np.abs(matrix).max(initial=0)) + 1 for matrix in (queries, vectors)
    ]
    if 2 * magnitude_bounds[0] * magnitude_bounds[1] * vectors.size < EXACT_DOUBLES:
        return queries, vectors
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(queries), to_python_int(vectors)

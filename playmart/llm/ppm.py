"""Byte-level prediction by partial matching (PPM) with static counts.

Escapes follow method C of Moffat, "Implementing the PPM Data Compression Scheme" (1990), with
exclusion. An n-gram is a byte and its preceding context, packed into an integer with the last byte least
significant. A context tree node ID is an n-gram prefixed with a sentinel 1 bit that encodes its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    find_run_starts,
    segment_sums,
)

# A node ID must fit in a signed 64-bit integer.
MAX_ORDER = 6


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its `order` preceding bytes, and the text offsets. Left-pads texts with spaces."""
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), ord(" "))
    is_ngram_start = np.insert(
        np.ones(len(data), bool), np.repeat(offsets[1:], order), False
    )
    ngrams = sliding_uint64(padded)[:-1][is_ngram_start]
    ngrams.byteswap(inplace=True)
    ngrams >>= 8 * (7 - order)
    return ngrams.view(np.int64), offsets


def get_node_id(ngrams, length: int):
    """Return node IDs for the last `length` bytes of n-grams or longer nodes. Accepts an array or a Spark column."""
    return ngrams % 256**length + 256**length


class ContextTree:
    """Next-byte counts for each context of up to `order` bytes."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        """Build the tree. `nodes` must be non-empty, unique, and include every node's lower-order suffixes."""
        sort_idx = np.argsort(nodes)
        self._order = order
        self.nodes = nodes[sort_idx]
        self.counts = counts[sort_idx]

        suffix_counts = np.ones(len(nodes), np.int64)
        for length in range(1, order + 1):
            node_idx = np.flatnonzero(self.nodes >> 8 * (length + 1) == 1)
            suffix_counts[node_idx] = self.counts[
                np.searchsorted(self.nodes, get_node_id(self.nodes[node_idx], length))
            ]

        offsets = np.append(find_run_starts(self.nodes >> 8), len(nodes))
        self._contexts = self.nodes[offsets[:-1]] >> 8
        self._escapes = np.diff(offsets)
        self._totals = segment_sums(self.counts, offsets) + self._escapes
        # After an escape, bytes seen in this context are excluded from the lower-order context's total count.
        self._ruled_out = segment_sums(suffix_counts, offsets)

    def extended(self, chunks: list[np.ndarray]) -> ContextTree:
        """Return a tree extended with `chunks`, each a two-row array of node IDs and counts."""
        return (
            ContextTree(*np.hstack([[self.nodes, self.counts], *chunks]), self._order)
            if chunks
            else self
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        is_unmatched = np.ones(len(ngrams), bool)
        for length in range(self._order + 1, 0, -1):
            rows = np.flatnonzero(is_unmatched)
            nodes = get_node_id(ngrams[rows], length)
            context_idx, context_found = lookup_sorted(self._contexts, nodes >> 8)
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            node_idx, node_found = lookup_sorted(self.nodes, nodes[context_found])
            weight = np.where(
                node_found, self.counts[node_idx], self._escapes[context_idx]
            )
            bits[rows] += np.log2(
                (self._totals[context_idx] - excluded_counts[rows]) / weight
            )
            excluded_counts[rows] = self._ruled_out[context_idx]
            is_unmatched[rows[node_found]] = False
        bits[is_unmatched] += np.log2(256 - excluded_counts[is_unmatched])
        return bits


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning their positions and a mask of which were found."""
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys

"""Suffix array (SA-IS) and longest-common-prefix (LCP) construction for one shard of bytes within a task.

Induced sorting follows Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011). LCP computation follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix
Array" (2009). A suffix is S-type if it sorts before the suffix at the next position, and L-type otherwise.
An LMS (leftmost S-type) suffix is an S-type suffix whose predecessor is L-type.
"""

from __future__ import annotations

import numpy as np

from playmart.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

EMPTY = -1
# Long common prefixes are scanned with a growing stride, comparing up to this many words at once.
WORD_COMPARISON_BATCH_SIZE = 16_384


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array `data` in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data + np.uint16(1)
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous suffix in the suffix array `order`.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position, so only
    the remaining (irreducible) positions are compared.
    """
    positions = np.arange(len(data))
    predecessors = np.full(len(data), len(data))
    predecessors[order[1:]] = order[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[: len(data)] != prev_bytes[predecessors])
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of an array of unsigned symbols terminated by a unique zero sentinel."""
    if np.bincount(text).max() == 1:
        return np.argsort(text)
    run_offsets = find_run_starts(text)
    run_lengths = np.diff(run_offsets, append=len(text))
    is_s_type = np.repeat(
        np.append(text[run_offsets[:-1]] < text[run_offsets[1:]], True), run_lengths
    )
    run_start = np.repeat(run_offsets, run_lengths)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, run_start, lms_positions)
    lms_substring_order = (np.cumsum(is_lms) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    lms_suffix_order = _sort_suffixes(
        _rank_lms_substrings(text, lms_positions, lms_substring_order)
    )
    return _induced_sort(text, is_s_type, run_start, lms_positions[lms_suffix_order])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings from each LMS position through the next, given their sorted `order`."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[pairs], lengths[pairs])
    mismatches = (
        text[positions]
        != text[
            positions + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
        ]
    )
    is_new = np.ones(len(order), bool)
    is_new[pairs + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[pairs])[:-1]
    )
    ranks = np.cumsum(is_new) - 1
    reduced_text = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_text[order] = ranks
    return reduced_text


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    run_start: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Given ordered LMS suffixes, induce L-type suffixes in a forward pass, then S-type suffixes in a backward pass."""
    forward_order = _scan(
        text,
        run_start,
        ~is_s_type,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    induce_mask = np.append(is_s_type[:-1], False)
    return _scan(
        text.max() - text,
        run_start,
        induce_mask,
        forward_order[~induce_mask[forward_order]][::-1],
    )[::-1]


def _scan(
    text: np.ndarray, run_start: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan suffixes in order, appending each predecessor selected by `induce_mask` to the bucket of its first symbol.

    Each bucket holds its induced suffixes followed by its `seeds`. All entries up to the next empty
    slot are final, so they are processed as one batch. Modifies `induce_mask` in place.
    """
    alphabet_size = int(text.max()) + 1
    induced_offsets = lengths_to_offsets(
        np.bincount(text[induce_mask], minlength=alphabet_size)
    )
    seed_offsets = lengths_to_offsets(
        np.bincount(text[seeds], minlength=alphabet_size)
    )[:-1]
    next_free = seed_offsets + induced_offsets[:-1]
    free_end = seed_offsets + induced_offsets[1:]
    queue = np.full(induced_offsets[-1] + len(seeds), EMPTY)
    indices = np.arange(len(queue))
    queue[indices[: len(seeds)] + induced_offsets[1:][text[seeds]]] = seeds

    cursor, lookahead = 0, 1
    while cursor < len(queue):
        batch = queue[cursor : cursor + lookahead]
        gap = batch.argmin()
        if batch[gap] == EMPTY:
            batch = batch[:gap]
            bucket_end = free_end[text[batch[0]]]
            if cursor + gap < bucket_end:
                # The rest of this bucket is induced from its own entries, stepping backward through runs of one symbol.
                lengths = batch - run_start[batch]
                steps = concat_ranges(1, lengths)
                run_suffixes = (np.repeat(batch, lengths) - steps)[
                    steps.argsort(kind="stable")
                ]
                queue[cursor + gap : bucket_end] = run_suffixes
                induce_mask[run_suffixes] = False
                continue
        cursor = cursor + len(batch)
        lookahead = 4 * len(batch) + 1024

        predecessors = batch - 1
        predecessors = predecessors.compress(induce_mask.take(predecessors))
        symbols = text.take(predecessors)
        symbol_order = symbols.argsort(kind="stable")
        symbols = symbols.take(symbol_order).astype(np.intp)
        slots = (
            next_free.take(symbols)
            + indices[: len(symbols)]
            - symbols.searchsorted(symbols)
        )
        queue[slots] = predecessors.take(symbol_order)
        next_free[symbols] = slots + 1
    return queue


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each pair of suffixes, comparing 8-byte words."""
    words = sliding_uint64(data).copy()
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lcp = np.zeros(len(left_starts), np.int64)
    active, stride = np.arange(len(left_starts)), 1
    while len(active):
        offsets = lcp[active, None] + 8 * np.arange(stride)
        word_xor = words.take(left_starts[active, None] + offsets, mode="clip")
        word_xor ^= words.take(right_starts[active, None] + offsets, mode="clip")
        byte_mismatches = word_xor.view(np.uint8) != 0
        has_mismatch = word_xor.any(axis=1)
        lcp[active] += np.where(
            has_mismatch, byte_mismatches.argmax(axis=1), 8 * stride
        )
        active = active[~has_mismatch & (lcp[active] < max_lengths[active])]
        stride = min(2 * stride, WORD_COMPARISON_BATCH_SIZE // (len(active) + 1) + 1)
    return np.minimum(lcp, max_lengths)

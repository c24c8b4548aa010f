"""Route all copies of a byte sequence to the same shard, filtering out non-duplicated text.

A window is `width` consecutive bytes of a document, and its anchor is the minimum hash of its shorter
n-grams (a minimizer). Equal windows have equal anchors, and about ten consecutive windows share one. Each
block of documents reports its anchors and receives a routing key for those found in at least two documents.
Routing depends only on the window's bytes, so duplicates are always co-located; hash collisions only add work.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    binary_array,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    splitmix64_hash,
)

# Anchors up to this document frequency are routed by the set of blocks containing them. Adjacent anchors in a
# duplicated passage occur in the same documents, so the passage is not split across shards.
LOW_DOC_FREQUENCY = 16
# Up to this document frequency, the anchor itself is the routing key. Above it, each window is routed separately.
HIGH_DOC_FREQUENCY = 10_000
ROUTE_BY_WINDOW = 0

# Windows are hashed in chunks that fit in the CPU cache.
STRIDE = 32_768

# Anchors are packed into one row per (block, bucket) for the shuffle: a 4-byte hash and a 2-byte document count each.
ANCHOR_REPORT_SCHEMA = "bucket int, block int, hashes binary, holders binary"
ANCHOR_ROUTES_SCHEMA = "block int, anchors binary, routes binary"


class AnchorSpans(NamedTuple):
    """Runs of consecutive windows with the same document and anchor, starting at byte offsets in [`starts`, `stops`)."""

    anchors: np.ndarray
    documents: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def compute_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, width: int, num_buckets: int
) -> AnchorSpans:
    """Group all windows of the documents in `data` into spans. An anchor's upper 32 bits hold its bucket."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    min_hashes = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data), STRIDE):
        min_hashes[start : start + STRIDE] = _min_ngram_hashes(
            padded[start : start + STRIDE + width - 1], width
        )

    is_boundary = np.append(True, min_hashes[1:] != min_hashes[:-1])
    is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] + width <= offsets[doc_indices + 1])
    hashes = splitmix64_hash(min_hashes[boundaries[valid_indices]])
    anchors = (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF
    return AnchorSpans(
        anchors,
        doc_indices[valid_indices],
        boundaries[valid_indices],
        boundaries[valid_indices + 1],
    )


def report(block_id: int, spans: AnchorSpans) -> pa.Table:
    """Return each anchor's document frequency within a block, as one `ANCHOR_REPORT_SCHEMA` row per bucket."""
    order = np.argsort(spans.anchors, kind="stable")
    anchors = spans.anchors[order]
    doc_anchors = anchors[find_run_starts(anchors, spans.documents[order])]
    run_starts = find_run_starts(doc_anchors)
    unique_anchors = doc_anchors[run_starts]
    doc_counts = np.diff(run_starts, append=len(doc_anchors))
    offsets = np.append(find_run_starts(unique_anchors >> 32), len(unique_anchors))
    return pa.table(
        {
            "bucket": (unique_anchors[offsets[:-1]] >> 32).astype(np.int32),
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "hashes": binary_array(unique_anchors.astype(np.uint32), offsets),
            "holders": binary_array(
                np.minimum(doc_counts, np.iinfo(np.uint16).max).astype(np.uint16),
                offsets,
            ),
        }
    )


def answer(reports: pa.Table, high_doc_frequency: int) -> pa.Table:
    """Aggregate one bucket's reports into routing keys for each block's shared anchors, as `ANCHOR_ROUTES_SCHEMA` rows."""
    packed, offsets = flatten_bytes(reports["hashes"])
    hashes = packed.view(np.uint32)
    offsets = offsets // 4
    block_ids = reports["block"].to_numpy()
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_counts = np.bincount(
        codes, flatten_bytes(reports["holders"])[0].view(np.uint16)
    )[codes]
    shared = np.flatnonzero(doc_counts > 1)
    hashes = hashes[shared]
    codes = codes[shared]
    doc_counts = doc_counts[shared]
    rows = offsets_to_segment_ids(offsets)[shared]

    block_set_hashes = np.zeros(offsets[-1], np.uint64)
    np.add.at(block_set_hashes, codes, splitmix64_hash(block_ids + 1)[rows])
    anchors = np.uint64(reports["bucket"][0].as_py() << 32) | hashes
    routes = (
        np.where(doc_counts <= LOW_DOC_FREQUENCY, block_set_hashes[codes], anchors) | 1
    )
    routes[doc_counts > high_doc_frequency] = ROUTE_BY_WINDOW

    unique_rows, counts = np.unique(rows, return_counts=True)
    columns = (
        block_ids[unique_rows],
        binary_array(anchors, lengths_to_offsets(counts)),
        binary_array(routes, lengths_to_offsets(counts)),
    )
    return pa.table(list(columns), ["block", "anchors", "routes"])


def route_spans(
    spans: AnchorSpans, routing_table: pa.Table
) -> tuple[AnchorSpans, np.ndarray]:
    """Return the spans of a block whose anchors are in `routing_table`, along with their routing keys."""
    anchors, routes = (
        flatten_bytes(routing_table[name])[0].view(np.uint64)
        for name in ("anchors", "routes")
    )
    positions = pc.index_in(spans.anchors, pa.array(anchors))
    is_shared = positions.is_valid().to_numpy(zero_copy_only=False)
    return (
        AnchorSpans(*(column[is_shared] for column in spans)),
        routes[positions.drop_null().to_numpy()],
    )


def _min_ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum byte n-gram hash, where n is a power of two up to two thirds of `width`."""
    ngram_bytes = 1 << max(2 * width // 3, 1).bit_length() - 1
    hashed_bytes = min(ngram_bytes, 8)
    hashes = splitmix64_hash(sliding_uint64(data) << 8 * (8 - hashed_bytes))
    while hashed_bytes < ngram_bytes:
        hashes = splitmix64_hash(3 * hashes[:-hashed_bytes] + hashes[hashed_bytes:])
        hashed_bytes *= 2

    covered = 1
    ngrams_per_window = width - ngram_bytes + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes[: len(data) - width + 1]

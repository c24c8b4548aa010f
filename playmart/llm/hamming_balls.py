"""Link 64-bit fingerprints within a Hamming distance using a meet-in-the-middle search.

Two fingerprints are within a radius if and only if they share a bit-flipped variant within half that radius
of each. Variants are partitioned by an XOR-folding hash. The hash is linear, so the buckets of a
fingerprint's variants can be derived from its own bucket, and all its variants for one bucket are sent
as a single row that is expanded after the shuffle: 137 rows for the 2,081 variants at radius 4.

Skew is limited because every bit affects the bucket, which spreads out clusters of similar fingerprints,
and the number of fingerprints sharing a variant cannot exceed the number of variants per fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.arrays import concat_ranges, find_run_starts
from playmart.operators.partitioning import repartition_fully

BITS = 64
MIN_BUCKET_BITS = 16
# Approximate maximum number of variants per bucket. The bucket count scales with the input size.
BUCKET_VARIANTS = 1_000_000
FINGERPRINT_BATCH_SIZE = 1_000


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return unique (`node`, `other`) edges between distinct `fingerprint` values within `radius` bits.

    Any two fingerprints within the radius end up in the same connected component, but may have no direct
    edge: those that share a variant are linked to the smallest of them rather than pairwise.
    """
    balls = HammingBalls(radius, fingerprints.count())
    partitioned_df = repartition_fully(
        fingerprints.select("fingerprint"), "fingerprint"
    )
    bucketed_df = partitioned_df.mapInArrow(
        balls.route, "bucket bigint, fingerprint bigint"
    ).repartition("bucket")
    return bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        balls.meet, "node bigint, other bigint"
    )


class HammingBalls:
    """Bit-flip masks that generate a fingerprint's variants, grouped by the XOR delta they apply to its bucket."""

    def __init__(self, radius: int, fingerprint_count: int):
        self._radius = radius
        bit_sets = (
            bits
            for count in range(math.ceil(radius / 2) + 1)
            for bits in combinations(range(BITS), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        self._bucket_bits = max(
            MIN_BUCKET_BITS,
            (fingerprint_count * len(masks) // BUCKET_VARIANTS).bit_length(),
        )
        self._flips = masks[np.argsort(self._bucket(masks), kind="stable")]
        self._moves, self._first_flip, self._flip_count = np.unique(
            self._bucket(self._flips), return_index=True, return_counts=True
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each fingerprint to every bucket that contains one of its variants."""
        for batch in batches:
            for start in range(0, len(batch), FINGERPRINT_BATCH_SIZE):
                hashes = batch["fingerprint"][
                    start : start + FINGERPRINT_BATCH_SIZE
                ].to_numpy()
                buckets = (
                    self._bucket(hashes.view(np.uint64))[:, None] ^ self._moves
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "bucket": buckets.ravel(),
                        "fingerprint": np.repeat(hashes, len(self._moves)),
                    }
                )

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between fingerprints whose variants collide. Input rows must be sorted by bucket."""
        for batch in _rebatch_by_bucket(batches):
            buckets, hashes = (
                batch[name].to_numpy().view(np.uint64)
                for name in ("bucket", "fingerprint")
            )
            delta_idx = np.searchsorted(self._moves, buckets ^ self._bucket(hashes))
            hashes = np.repeat(hashes, self._flip_count[delta_idx])
            variants = (
                hashes
                ^ self._flips[
                    concat_ranges(
                        self._first_flip[delta_idx], self._flip_count[delta_idx]
                    )
                ]
            )

            sorted_variants = np.sort(variants)
            duplicates = pa.array(
                sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
            )
            has_collision = pc.is_in(variants, duplicates).to_numpy(
                zero_copy_only=False
            )
            if has_collision.any():
                yield self._links(hashes[has_collision], variants[has_collision])

    def _links(self, hashes: np.ndarray, variants: np.ndarray) -> pa.RecordBatch:
        # With an odd radius, one endpoint of an edge must be within radius // 2 bits of the shared variant.
        is_far = np.bitwise_count(hashes ^ variants) > self._radius // 2
        order = np.lexsort((hashes, is_far, variants))
        hashes, variants = hashes[order], variants[order]
        run_starts = find_run_starts(variants)
        hubs = np.repeat(hashes[run_starts], np.diff(run_starts, append=len(hashes)))

        # A pair collides on many variants. To deduplicate, emit it only for the variant that takes its lowest
        # differing bits from the larger endpoint. If an even smaller fingerprint is the hub, both connect to it.
        remaining_bits = hashes ^ hubs
        for _ in range(self._radius // 2):
            remaining_bits &= remaining_bits - np.uint64(1)
        is_within_radius = np.bitwise_count(hashes ^ hubs) <= self._radius
        is_edge = (
            is_within_radius & (hubs < hashes) & (variants == hashes ^ remaining_bits)
        )
        return pa.record_batch(
            {
                "node": hashes[is_edge].view(np.int64),
                "other": hubs[is_edge].view(np.int64),
            }
        )

    def _bucket(self, values: np.ndarray) -> np.ndarray:
        folded = np.bitwise_xor.reduce(
            [values >> shift for shift in range(0, BITS, self._bucket_bits)]
        )
        return folded & np.uint64(2**self._bucket_bits - 1)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)

"""A keyed pseudo-random permutation of 0 to n - 1 that needs no lookup table.

A Feistel network permutes integers of an even bit width. Cycle walking, which reapplies the network until the
value is below n, restricts it to any n (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import splitmix64_hash

ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return splitmix64_hash(
            splitmix64_hash(np.array([self.key % 2**64], np.uint64))
            + np.arange(ROUNDS, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        """Apply the network with cycle walking. Its domain is at most 4 * `size`, so a walk averages under four steps."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        low_mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for round_key in round_keys:
                left, right = (
                    right,
                    left ^ splitmix64_hash(right ^ round_key) & low_mask,
                )
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

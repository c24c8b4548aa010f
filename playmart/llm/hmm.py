"""A discrete hidden Markov model with distributed Baum-Welch training.

Uses the scaled recursions from Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences within a
task are batched so that each time step is a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    MEGABYTE,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    segment_sums,
)

# Sequences are stored as binary values with this element type.
SYMBOL_DTYPE = np.dtype("<u2")
SLICE_BYTES = MEGABYTE // 2


@dataclass(frozen=True)
class BaumWelch:
    states: int = 8
    iterations: int = 5
    # Training splits long sequences into independent segments of this length for parallelism. No symbols are dropped.
    segment_symbols: int = 256
    # Total pseudocount used to smooth each state's emissions toward the global symbol frequencies.
    prior_symbols: float = 2_000.0
    seed: int = 0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition and emission probabilities, with one column per state (the target state for transitions)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(
        cls, sequences: DataFrame, frequencies: np.ndarray, training: BaumWelch
    ) -> HiddenMarkovModel:
        """Train on the `symbols` column. The global symbol `frequencies` must be positive and sum to 1.

        Every iteration scans all sequences, so they should be materialized. Each task emits one matrix of
        expected counts, and the matrices are summed by row in a shuffle.
        """
        model = cls.starting_point(frequencies, training)
        state_cols = [f"state_{state}" for state in range(training.states)]
        schema = ", ".join(["row bigint", *(f"{name} double" for name in state_cols)])
        for _ in range(training.iterations):
            partial_counts_df = sequences.select("symbols").mapInArrow(
                partial(_compute_expected_counts, model, training), schema
            )
            rows, *sums = (
                partial_counts_df.groupBy("row")
                .agg(*map(F.sum, state_cols))
                .toArrow()
                .columns
            )
            counts = np.zeros((1 + training.states + len(frequencies), training.states))
            counts[rows.to_numpy()] = np.column_stack(
                [column.to_numpy() for column in sums]
            )
            model = cls.from_counts(counts, training.prior_symbols * frequencies)
        return model

    @classmethod
    def starting_point(
        cls, frequencies: np.ndarray, training: BaumWelch
    ) -> HiddenMarkovModel:
        """Initialize a model with high self-transition probabilities and randomized emissions to break symmetry."""
        uniform = np.full(training.states, 1 / training.states)
        noise = np.random.default_rng(training.seed).normal(
            size=(len(frequencies), training.states)
        )
        emission = frequencies[:, None] * np.exp(noise / 2)
        return cls(
            uniform,
            0.98 * np.eye(training.states) + 0.02 * uniform,
            emission / emission.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, prior_emissions: np.ndarray
    ) -> HiddenMarkovModel:
        """Build a model by smoothing and normalizing `expected_counts`. All probabilities are nonzero."""
        n_states = counts.shape[1]
        transitions = counts[: 1 + n_states] + 1
        emissions = counts[1 + n_states :] + prior_emissions[:, None]
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood, over all state paths, of each sequence delimited by `offsets`."""
        positions, steps = _time_major_layout(offsets)
        _, scales = self._forward(_reorder_symbols(symbols, positions), steps)
        return segment_sums(np.log10(scales)[positions], offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked in that order."""
        positions, steps = _time_major_layout(offsets)
        symbols = _reorder_symbols(symbols, positions)
        state_probs, _ = self._forward(symbols, steps)

        # Backward pass: convert filtered state probabilities to smoothed posteriors in place.
        transitions = np.zeros_like(self.transition)
        for (start, _), (next_start, next_stop) in reversed(list(pairwise(steps))):
            active_probs = state_probs[start : start + next_stop - next_start]
            posterior_ratio = state_probs[next_start:next_stop] / (
                active_probs @ self.transition
            )
            transitions += active_probs.T @ posterior_ratio
            active_probs *= posterior_ratio @ self.transition.T

        initial_counts = state_probs[: np.count_nonzero(np.diff(offsets))].sum(axis=0)
        emissions = np.column_stack(
            [np.bincount(symbols, probs, len(self.emission)) for probs in state_probs.T]
        )
        return np.vstack([initial_counts, transitions * self.transition, emissions])

    def _forward(
        self, symbols: np.ndarray, steps: list[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and each symbol's probability given the preceding symbols."""
        state_probs = self.emission.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        predicted_probs = self.initial[None]
        ones = np.ones((len(self.initial), 1))
        for start, stop in steps:
            step_probs = state_probs[start:stop]
            step_probs *= predicted_probs[: stop - start]
            step_probs /= np.dot(step_probs, ones, out=scales[start:stop])
            predicted_probs = step_probs.dot(self.transition)
        return state_probs, scales[:, 0]


def _compute_expected_counts(
    model: HiddenMarkovModel, training: BaumWelch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1 + training.states + len(model.emission), training.states))
    for batch in batches:
        for sequences in iter_slices(batch["symbols"], SLICE_BYTES):
            data, offsets = flatten_bytes(sequences)
            time_idx = concat_ranges(0, np.diff(offsets) // SYMBOL_DTYPE.itemsize)
            segment_offsets = np.append(
                np.flatnonzero(time_idx % training.segment_symbols == 0), len(time_idx)
            )
            counts += model.expected_counts(data.view(SYMBOL_DTYPE), segment_offsets)
    rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        {"row": rows}
        | {f"state_{state}": counts[rows, state] for state in range(training.states)}
    )


def _time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return each symbol's position in time-major order (longest sequences first) and each time step's index range."""
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_idx = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_idx))
    return step_offsets[time_idx] + np.repeat(ranks, lengths), list(
        pairwise(step_offsets.tolist())
    )


def _reorder_symbols(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    reordered = np.empty(len(symbols), np.intp)
    reordered[positions] = symbols
    return reordered

"""Vectorized, language-agnostic text statistics for quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    flatten_bytes,
    tokenize_lowercase,
    offsets_to_segment_ids,
    find_run_starts,
    splitmix64_hash,
    segment_sums,
)

# Byte classes whose shares are measured. Any other byte counts as a symbol.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "blank": b" \t\r\v\f",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
NGRAM_SIZES = (1, 2, 5)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line statistics for complete, non-null texts. All statistics are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    class_names = [*BYTE_CLASSES, "symbol"]
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    bin_ids = offsets_to_segment_ids(offsets) * len(class_names) + byte_to_class[data]
    counts = np.bincount(bin_ids, minlength=len(texts) * len(class_names)).reshape(
        len(texts), len(class_names)
    )
    sizes = np.diff(offsets)
    return {"bytes": sizes} | {
        f"{name}_share": _safe_ratio(counts[:, class_id], sizes)
        for class_id, name in enumerate(class_names)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = tokenize_lowercase(texts)
    word_counts = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    lengths = pc.binary_length(words).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy()
    run_counts = np.bincount(
        text_ids[find_run_starts(text_ids, codes)], minlength=len(texts)
    )
    statistics = {
        "words": word_counts,
        "mean_word_bytes": _safe_ratio(segment_sums(lengths, offsets), word_counts),
        "short_word_share": _safe_ratio(
            segment_sums(lengths <= SHORT_WORD_BYTES, offsets), word_counts
        ),
        "long_word_share": _safe_ratio(
            segment_sums(lengths >= LONG_WORD_BYTES, offsets), word_counts
        ),
        "stutter_share": _safe_ratio(word_counts - run_counts, word_counts),
    }
    ngram_hashes = text_ids
    for ngram_size in range(1, max(NGRAM_SIZES) + 1):
        last_word_codes = codes[ngram_size - 1 :].astype(np.uint64)
        ngram_hashes = (
            splitmix64_hash(ngram_hashes[: len(last_word_codes)]) + last_word_codes
        )
        if ngram_size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :]
            )
            duplicate_counts = np.bincount(
                text_ids[valid_starts],
                _is_duplicate(ngram_hashes[valid_starts]),
                len(texts),
            )
            statistics[f"repeated_{ngram_size}_gram_share"] = _safe_ratio(
                duplicate_counts, word_counts
            )
    return statistics


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    lengths = pc.binary_length(lines.values).to_numpy()
    codes = lines.values.dictionary_encode().indices.to_numpy()
    sizes = segment_sums(lengths, offsets)
    repeated_bytes = segment_sums(
        lengths * _is_duplicate(offsets_to_segment_ids(offsets) << 32 | codes), offsets
    )
    return {
        "mean_line_bytes": _safe_ratio(sizes, segment_sums(lengths > 0, offsets)),
        "repeated_line_share": _safe_ratio(repeated_bytes, sizes),
    }


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occurred earlier. Relies on dictionary encoding assigning codes in order of first appearance."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

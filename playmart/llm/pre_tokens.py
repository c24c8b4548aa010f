"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from playmart.llm.arrays import binary_array, flatten_bytes, find_run_starts

# The vocabulary's pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, every whitespace character begins with one of these bytes.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def compile_split_pattern() -> regex.Pattern:
    """Compile `SPLIT_PATTERN` for tiktoken's Unicode version, treating newer letters and numbers as other symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pattern = SPLIT_PATTERN
    for category, ascii_ranges in ((r"\p{L}", "a-zA-Z"), (r"\p{N}", "0-9")):
        if unknown_ranges := _find_tiktoken_unknown_ranges(
            category, "".join(regex.findall(f"{category}+", all_chars))
        ):
            pattern = pattern.replace(
                category, f"[{ascii_ranges}[{category}--[{unknown_ranges}]]]"
            )
    return regex.compile(pattern, regex.VERSION1)


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace, which is always a pre-token boundary.

    Return the flattened words and the per-text offsets into them. Null texts produce no words.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & np.isin(
        np.arange(256), WHITESPACE_LEAD_BYTES, invert=True
    )[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_tiktoken_unknown_ranges(category: str, chars: str) -> str:
    """Return regex character class ranges for the `chars` that tiktoken does not match as `category`."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        category, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unmatched = sorted(
        set(chars) - set(bytes(encoding.encode_ordinary(chars)).decode())
    )
    run_starts = find_run_starts(
        np.array([ord(char) - position for position, char in enumerate(unmatched)])
    )
    run_ends = np.roll(run_starts, -1) - 1
    return "".join(
        f"{unmatched[start]}-{unmatched[end]}"
        for start, end in zip(run_starts, run_ends, strict=True)
    )

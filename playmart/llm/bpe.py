"""Byte-level BPE encoding and decoding, using SentencePiece for the merges.

SentencePiece merges characters, so each byte is mapped to a unique character and the vocabulary is
serialized as a model over those characters. Encoding and decoding are column functions and need no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from playmart.functions.columns import ColumnOrName
from playmart.llm.arrays import (
    KILOBYTE,
    MEGABYTE,
    apply_in_slices,
    binary_array,
    flatten_bytes,
    list_array,
    iter_slices,
    struct_array,
)
from playmart.llm.pre_tokens import compile_split_pattern, split_at_word_boundaries
from playmart.llm.sentencepiece_model import serialize_bpe_model

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Visible ASCII maps to itself; every other byte is offset by 256.
BYTE_TO_CODE_POINT = [
    byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)
]
# No byte maps to this character, so nothing merges across it.
SEPARATOR = 0x200

# Larger slices have a higher share of duplicate words, which are encoded only once.
ENCODE_SLICE_BYTES = 16 * MEGABYTE
DECODE_SLICE_TOKENS = 500_000
# Strings are converted to Python objects in chunks of this size.
CHUNK_BYTES = 256 * KILOBYTE
PRE_TOKENS_PER_CALL = 16


class BytePairCodec:
    """A byte-level BPE tokenizer. Token ids are ranks and match those of tiktoken without special tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        """Build the codec from distinct tokens in rank order."""
        if sum(len(token) == 1 for token in set(tokens)) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pieces = [
            token.decode("latin-1").translate(BYTE_TO_CODE_POINT) for token in tokens
        ]
        self._model = SentencePieceProcessor(
            model_proto=serialize_bpe_model(pieces, chr(SEPARATOR))
        )
        self._pattern = compile_split_pattern()

        code_point_to_byte = {
            code_point: byte for byte, code_point in enumerate(BYTE_TO_CODE_POINT)
        }
        model_pieces = self._model.id_to_piece(list(range(len(tokens))))
        self._tokens = pa.array(
            [
                piece.translate(code_point_to_byte).encode("latin-1")
                for piece in model_pieces
            ],
            pa.binary(),
        )

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> BytePairCodec:
        """Load a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
            raise ValueError("ranks must count up from 0 without gaps")
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each full text as token ids. Null or empty text yields an empty array; invalid UTF-8 becomes U+FFFD."""
        return apply_in_slices(
            self.encode_batch, make_valid_utf8(text), "array<int>", ENCODE_SLICE_BYTES
        )

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Null yields empty bytes; an out-of-vocabulary id raises an error."""
        return apply_in_slices(
            self.decode_batch, token_ids, "binary", DECODE_SLICE_TOKENS
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of a text's `token_ids` and the bytes `decoded` from them.

        Chaining `encode` and `decode` is equivalent, but uses two Python workers per task.
        """
        schema = "token_ids array<int>, decoded binary"
        return apply_in_slices(
            self._round_trip, make_valid_utf8(text), schema, ENCODE_SLICE_BYTES // 4
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode texts within a task. Each distinct word is split once, and each distinct pre-token merged once."""
        words, word_offsets = split_at_word_boundaries(texts)
        words = words.dictionary_encode()
        split_words = self._split(words.dictionary)
        pre_tokens = split_words.values.dictionary_encode()
        word_token_ids = _concat_lists(
            self._merge(pre_tokens.dictionary).take(pre_tokens.indices),
            split_words.offsets.to_numpy(),
        )
        return _concat_lists(word_token_ids.take(words.indices), word_offsets)

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids within a task."""
        token_ids = token_ids.fill_null([])
        data, token_offsets = flatten_bytes(self._tokens.take(token_ids.flatten()))
        list_offsets = token_ids.offsets.to_numpy()
        return binary_array(data, token_offsets[list_offsets - list_offsets[0]])

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode_batch(texts)
        return struct_array(token_ids=token_ids, decoded=self.decode_batch(token_ids))

    def _split(self, words: pa.Array) -> pa.Array:
        list_type, chunks = pa.list_(pa.binary()), []
        for chunk in iter_slices(words.cast(pa.string()), CHUNK_BYTES):
            chunks.append(
                pa.array(
                    list(
                        map(self._pattern.findall, chunk.to_numpy(zero_copy_only=False))
                    ),
                    list_type,
                )
            )
        return pa.chunked_array(chunks, list_type).combine_chunks()

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's token ids. An exact vocabulary match keeps its id, even if no merge sequence produces it."""
        chunks = [
            self._run_model(chunk) for chunk in iter_slices(pre_tokens, CHUNK_BYTES)
        ]
        merged_ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        return pc.if_else(
            vocab_ids.is_valid(),
            list_array(vocab_ids, np.arange(len(vocab_ids) + 1)),
            merged_ids,
        )

    def _run_model(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode several pre-tokens per SentencePiece input, then split the output at the separators."""
        data, offsets = flatten_bytes(pre_tokens)
        code_points = np.insert(
            np.array(BYTE_TO_CODE_POINT, "<u2")[data], offsets[1:], SEPARATOR
        )
        text = code_points.tobytes().decode("utf-16-le")
        batch_starts = (offsets[:-1] + np.arange(len(pre_tokens)))[
            ::PRE_TOKENS_PER_CALL
        ].tolist()
        encoded = self._model.encode(
            [text[start:stop] for start, stop in pairwise([*batch_starts, None])],
            num_threads=1,
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_separator = ids == self._model.unk_id()
        ends = np.flatnonzero(is_separator) - np.arange(len(pre_tokens))
        return list_array(ids[~is_separator], np.append(0, ends))


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive `offsets`."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])

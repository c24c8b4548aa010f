"""Serialize an existing vocabulary as a SentencePiece BPE model in protobuf wire format."""

from __future__ import annotations

import struct
from collections.abc import Sequence

# Field numbers and enum values of SentencePiece's ModelProto and its nested messages.
MODEL_FIELDS = {"piece": 1, "trainer_spec": 2, "normalizer_spec": 3}
PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
TRAINER_SPEC_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
NORMALIZER_SPEC_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
BPE_MODEL_TYPE = 2
UNKNOWN_PIECE_TYPE = 2


def serialize_bpe_model(pieces: Sequence[str], unknown_piece: str) -> bytes:
    """Serialize a BPE model that applies no normalization and uses the order of `pieces` as merge priority.

    A piece's id is its index and its score is the negated index, since SentencePiece merges the highest
    score first. Id `len(pieces)` is the unknown token, used for all out-of-vocabulary characters.
    """
    entries = [
        _encode_message(PIECE_FIELDS, piece=piece, score=-float(rank))
        for rank, piece in enumerate(pieces)
    ]
    entries.append(
        _encode_message(PIECE_FIELDS, piece=unknown_piece, type=UNKNOWN_PIECE_TYPE)
    )
    trainer_spec = _encode_message(
        TRAINER_SPEC_FIELDS,
        model_type=BPE_MODEL_TYPE,
        vocab_size=len(entries),
        unk_id=len(pieces),
    )
    normalizer_spec = _encode_message(
        NORMALIZER_SPEC_FIELDS,
        name="identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    vocabulary = b"".join(
        _encode_message(MODEL_FIELDS, piece=entry) for entry in entries
    )
    return vocabulary + _encode_message(
        MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


def _encode_message(
    field_numbers: dict[str, int], **values: int | float | str | bytes
) -> bytes:
    return b"".join(
        _encode_field(field_numbers[name], value) for name, value in values.items()
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a field as its tag followed by its value. The low three bits of the tag hold the wire type."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

"""Serialise SentencePiece models to the protobuf wire format without the protobuf library."""

from collections.abc import Iterable
from struct import pack

# Enum values from the SentencePiece schema: model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN = 1, 2


def serialise_model(
    pieces: Iterable[tuple[str, float]], model_type: int, unk_piece: str
) -> bytes:
    """Serialise (piece, score) pairs, followed by `unk_piece`, as a model that does not normalise its input."""
    entries = [
        *((piece, score, NORMAL) for piece, score in pieces),
        (unk_piece, 0.0, UNKNOWN),
    ]
    encoded = (
        _field(1, piece.encode()) + _field(2, float(score)) + _field(3, piece_type)
        for piece, score, piece_type in entries
    )
    # No character map, no dummy prefix, and whitespace is neither collapsed nor escaped.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return with_model_type(
        b"".join(_field(1, entry) for entry in encoded) + _field(3, normaliser),
        model_type,
    )


def with_model_type(model: bytes, model_type: int) -> bytes:
    """Override the model type by appending a field, since protobuf uses the last value it parses."""
    return model + _field(2, _field(3, model_type))


def _field(field_number: int, value: int | float | bytes) -> bytes:
    match value:
        case int():
            return _encode_varint(field_number << 3) + _encode_varint(value)
        case float():
            return _encode_varint(field_number << 3 | 5) + pack("<f", value)
        case _:
            return (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

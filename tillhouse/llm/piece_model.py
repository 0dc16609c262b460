"""Parse a SentencePiece model file from its protobuf encoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, and the symbol that represents a space within a piece.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_SIGN = "\u2581"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by token id. Pieces use plain spaces instead of ``SPACE_SIGN``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_text: str
    adds_leading_space: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialized model. Raise ``ValueError`` unless it is BPE with byte fallback and no normalization."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    model = PieceModel(
        pieces=[entry[_TEXT].decode().replace(SPACE_SIGN, " ") for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=[entry.get(_KIND, NORMAL) for entry in entries],
        begin_id=trainer_spec.get(_BEGIN_ID, 1),
        end_id=trainer_spec.get(_END_ID, 2),
        unknown_text=trainer_spec.get(_UNKNOWN_TEXT, " \u2047 ".encode()).decode(),
        adds_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, 1)),
    )
    normal_pieces = {
        piece
        for piece, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == NORMAL
    }
    requirements = {
        "be of type BPE": trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back on bytes": trainer_spec.get(_BYTE_FALLBACK),
        "not normalise its input": not normalizer_spec.get(_CHARACTER_MAP)
        and not normalizer_spec.get(_SQUEEZE_SPACES, 1),
        "have no user-defined or unused pieces": set(model.kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "have a piece for every character in its pieces": set("".join(normal_pieces))
        <= normal_pieces,
        "put spaces before words": not trainer_spec.get(_SPACE_AS_SUFFIX),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}.")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1

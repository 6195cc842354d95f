"""Parse the vocabulary and settings of a SentencePiece BPE model."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Piece types, model type and field numbers from SentencePiece's published protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the text, merge score and type of each token id."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, rejecting settings that cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        texts = tuple(piece[_TEXT].decode() for piece in pieces)
        types = tuple(piece.get(_TYPE, NORMAL) for piece in pieces)
        requirements = {
            "the BPE model type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "no character map": not any(
                s.get(_CHARACTER_MAP) for s in (normalizer, denormalizer)
            ),
            "white space kept as it is": not normalizer.get(_TRIM_SPACES, True),
            "escaped spaces": normalizer.get(_ESCAPE_SPACES, True),
            "spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "pieces within words": not any(
                SPACE_MARK in t.lstrip(SPACE_MARK) for t in texts
            ),
            "no user-defined or unused pieces": set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model must have {', '.join(unmet)}.")
        return cls(
            texts,
            tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            types,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position

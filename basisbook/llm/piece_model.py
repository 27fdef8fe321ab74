"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary indexed by id, with space markers replaced by plain spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model that uses byte fallback and does not normalise its input.

        Raises `ValueError` for any other model, to avoid producing incorrect token ids.
        """
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        model = cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )
        has_character_map = normalizer.get(_CHARACTER_MAP) or denormalizer.get(
            _CHARACTER_MAP
        )
        error_conditions = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "normalises text": has_character_map
            or normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in model.pieces
            ),
            "has user-defined pieces": not {*model.kinds}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if errors := [
            reason for reason, applies in error_conditions.items() if applies
        ]:
            raise ValueError(f"{path} is not supported: it {' and '.join(errors)}")
        return model

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that `piece_id` decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return {UNKNOWN: self.unknown_surface, CONTROL: ""}.get(kind, piece).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end

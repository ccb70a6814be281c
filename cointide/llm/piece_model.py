"""Parser for SentencePiece ``.model`` files: vocabulary, model type and normalisation rules."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with ``SPACE_MARK`` replaced by a plain space."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    kind: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` for unsupported features, such as multi-word pieces."""
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in _iter_proto_fields(content)
            if field_number == 1
        ]
        pieces = [
            Piece(
                e[1].decode().replace(SPACE_MARK, " "),
                struct.unpack("<f", e.get(2, bytes(4)))[0],
                e.get(3, NORMAL),
            )
            for e in entries
        ]
        model_fields = dict(_iter_proto_fields(content))
        trainer, normaliser, denormaliser = (
            dict(_iter_proto_fields(model_fields.get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        unsupported = {
            "a word or character model": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
            "positive log-probabilities": trainer.get(3, UNIGRAM) == UNIGRAM
            and any(p.score > 0 for p in pieces),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
            "pieces that span words": any(
                " " in piece.text.lstrip(" ") for piece in pieces
            ),
            "spaces as suffixes or unescaped": trainer.get(24)
            or not normaliser.get(5, True),
            "rules for decoding": denormaliser.get(2),
        }
        if detected := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"This SentencePiece model has {detected[0]}, which cannot be compiled."
            )
        return cls(
            pieces=pieces,
            kind=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            character_map=normaliser.get(2, b""),
            adds_leading_space=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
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
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset

"""Parse the fields needed for token counting from a SentencePiece ``.model`` protobuf file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Enum values for the piece type and the model type.
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The merge rank of every piece (lowest merges first), and whether to prepend a space to each text."""

    ranks: dict[str, int]
    leading_space: bool


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("Not a SentencePiece model.")
        yield field_number, value


def parse_vocabulary(model: bytes) -> Vocabulary:
    """Parse the vocabulary of a BPE model with byte fallback and no text normalization.

    Any other model raises ``ValueError``, since its counts would silently differ. Pieces of equal score share a rank.
    """
    fields = list(_iter_protobuf_fields(model))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    scores = {
        piece[_TEXT]
        .decode()
        .replace(SPACE_MARK, " "): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    requirements = {
        "byte-pair merging": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "marked spaces in front of words": normalizer.get(_ESCAPE_SPACES, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no normalization": not normalizer.get(_CHARACTER_MAP)
        and not normalizer.get(_SQUEEZE_SPACES, 1),
        "no user-defined or unused pieces": all(
            piece.get(_KIND) not in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
        "a piece for each character of its pieces": set("".join(scores))
        <= scores.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"Token counting needs a SentencePiece model with {', '.join(unmet)}."
        )
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    return Vocabulary(ranks, bool(normalizer.get(_DUMMY_PREFIX, 1)))

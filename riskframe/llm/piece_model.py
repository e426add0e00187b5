"""Parse the vocabulary and options needed for encoding and decoding from a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# The character that represents a space in a piece.
SPACE_MARK = "▁"

# Piece types, the BPE model type, and the field numbers of each message in the model's protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry. Merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A BPE model. A piece's id is its index, and ``serialized`` holds the raw bytes for the SentencePiece library."""

    pieces: tuple[Piece, ...]
    begin_id: int | None
    end_id: int | None
    unknown_surface: str
    adds_leading_space: bool
    squeezes_spaces: bool
    serialized: bytes


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(end for end in range(offset, len(message)) if message[end] < 0x80) + 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset:end])),
        end,
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise raw bytes."""
    values, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        values[field_number].append(value)
    return values


def _parse_options(*parts: bytes) -> dict[int, int | bytes]:
    """Return the last value of each field in a message that may be split into several parts."""
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(parts)).items()
    }


def _parse_piece(message: bytes) -> Piece:
    entry = _parse_options(message)
    return Piece(
        entry[_TEXT].decode(),
        *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
        entry.get(_KIND, NORMAL),
    )


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized model. Raises ``ValueError`` if exact encoding would require more than BPE merges."""
    model = _fields(serialized)
    pieces = tuple(map(_parse_piece, model[_PIECES]))
    trainer, normalizer, denormalizer = (
        _parse_options(*model[field_number])
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    unsupported_features = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "marks spaces in an unusual way": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "has pieces that are switched off": any(
            piece.kind == UNUSED for piece in pieces
        ),
    }
    if reasons := [
        reason for reason, applies in unsupported_features.items() if applies
    ]:
        raise ValueError(f"The SentencePiece model {' and '.join(reasons)}.")
    control_ids = {
        piece.text.encode(): piece_id
        for piece_id, piece in enumerate(pieces)
        if piece.kind == CONTROL
    }
    return PieceModel(
        pieces,
        begin_id=control_ids.get(trainer.get(_BEGIN_PIECE, b"<s>")),
        end_id=control_ids.get(trainer.get(_END_PIECE, b"</s>")),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        adds_leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        serialized=serialized,
    )


def load_model(model_file: str) -> PieceModel:
    """Load a model from a local file. The model is serialized with the tasks, so executors do not need the file."""
    return parse_model(Path(model_file).read_bytes())

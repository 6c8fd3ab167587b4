"""A SentencePiece model wrapper that maps each piece to its offsets in the source text.

`piece_normaliser` normalises the text and records its alignment with the source. The sentencepiece
library then tokenises the result with its own normalisation disabled, and each piece boundary is
mapped back through the alignment.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from bondsieve.llm.batches import lengths_to_offsets
from bondsieve.llm.piece_normaliser import SPACE_MARK, CharacterMap, Normaliser

# Protobuf field numbers of the model, piece, trainer and normaliser messages, in that order.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_SPELLING, _KIND = 1, 3
_ALGORITHM, _SPACE_GOES_LAST = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
# Enum values for the BPE model type and the user-defined piece type.
_BYTE_PAIRS, _USER_DEFINED = 2, 4
# Appending this to a serialised model clears the character map and disables the three space rules.
_NO_NORMALISATION = bytes.fromhex("1a08 1200 1800 2000 2800")

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


class PieceModel:
    """Encodes and decodes individual texts with the serialised model in `model_proto`."""

    def __init__(self, model_proto: bytes) -> None:
        model = _parse_fields(model_proto)
        trainer_spec, normaliser_spec = (
            _parse_settings(model[field]) for field in (_TRAINER, _NORMALISER)
        )
        pieces = [_parse_settings([piece]) for piece in model[_PIECES]]
        piece_texts = [piece[_SPELLING] for piece in pieces]
        self.library = SentencePieceProcessor(model_proto=model_proto)
        self.normalise = Normaliser(
            CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b"")),
            symbols=[
                piece[_SPELLING]
                for piece in pieces
                if piece.get(_KIND) == _USER_DEFINED
            ],
            adds_space=bool(normaliser_spec.get(_ADDS_SPACE, True)),
            space_goes_last=bool(trainer_spec.get(_SPACE_GOES_LAST, False)),
            squeezes_spaces=bool(normaliser_spec.get(_SQUEEZES_SPACES, True)),
            marks_spaces=bool(normaliser_spec.get(_MARKS_SPACES, True)),
        )
        self._cutter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        is_byte = self.library.is_byte(list(range(len(pieces))))
        self._widths = np.where(is_byte, 1, list(map(len, piece_texts)))
        self._words_are_independent = (
            trainer_spec.get(_ALGORITHM) == _BYTE_PAIRS
            and self.normalise.marks_spaces
            and SPACE_MARK in piece_texts
            and all(len(_words(piece_text)) == 1 for piece_text in piece_texts)
        )
        self._recall = lru_cache(_WORD_CACHE_SIZE)(self._cut)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and source offsets: each piece's start, then the last one's end."""
        normalised, source_offsets = self.normalise(text)
        words = _words(normalised) if self._words_are_independent else [normalised]
        packed_ids = [
            (
                self._recall(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._cut(word)
            )
            for word in words
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        byte_lengths = self._widths[ids]
        # Unknown pieces vary in length, so measure the surface text that the library returns.
        if len(unknown_indices := np.flatnonzero(ids == self.library.unk_id())):
            piece_texts = self._cutter.encode_as_pieces(normalised.decode())
            byte_lengths[unknown_indices] = [
                len(piece_texts[i].encode()) for i in unknown_indices
            ]
        return ids, source_offsets[lengths_to_offsets(byte_lengths)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` with sentencepiece, mapping out-of-vocabulary ids to the unknown piece."""
        in_vocabulary = (ids >= 0) & (ids < len(self._widths))
        return self.library.decode(
            np.where(in_vocabulary, ids, self.library.unk_id()).tolist()
        )

    def _cut(self, normalised: bytes) -> bytes:
        return array("i", self._cutter.encode(normalised)).tobytes()


def _words(normalised: bytes) -> list[bytes]:
    """Split before each run of `SPACE_MARK`. All spaces must already be escaped with that marker."""
    delimited = normalised.replace(SPACE_MARK, b" " + SPACE_MARK).replace(
        SPACE_MARK + b" ", SPACE_MARK
    )
    return delimited.removeprefix(b" ").split(b" ")


def _parse_settings(messages: list[bytes]) -> dict[int, bytes | int]:
    """Merge the parts of a protobuf message, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


def _parse_fields(message: bytes) -> dict[int, list[bytes | int]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1

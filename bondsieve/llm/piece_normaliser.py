"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Maps the byte offset where a rule matches to (match length in bytes, replacement).
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled rules: a double-array trie, then the replacements its leaves index."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_leaf = units & 0x100 != 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_size :]

    def longest_prefixes(self, source: np.ndarray, is_char_start: np.ndarray) -> Rules:
        """Find the longest matching rule at each character start in one vectorised trie traversal."""
        if not len(self._labels):
            return {}
        rules: Rules = {}
        starts = np.flatnonzero(is_char_start)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            next_bytes = source[starts + depth]
            nodes ^= next_bytes
            is_match = self._labels[nodes] == next_bytes
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            has_leaf = self._has_leaf[nodes]
            nodes ^= self._offsets[nodes]
            matches = zip(
                starts[has_leaf].tolist(),
                self._values[nodes[has_leaf]].tolist(),
                strict=True,
            )
            for start, offset in matches:
                rules[start] = (
                    depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return rules


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map and whitespace rules. `symbols` are exempt from the map."""

    character_map: CharacterMap
    symbols: Sequence[bytes]
    adds_space: bool
    space_goes_last: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset.

        All bytes produced by one character or rule map to the start of that character or match.
        """
        source = np.frombuffer(text, np.uint8)
        valid_utf8 = text.decode(errors="surrogateescape").encode(errors="replace")
        is_char_start = np.frombuffer(valid_utf8, np.uint8) & 0xC0 != 0x80
        invalid_offsets = np.flatnonzero(
            np.frombuffer(valid_utf8, np.uint8) != source
        ).tolist()
        rules = dict.fromkeys(invalid_offsets, (1, _REPLACEMENT_BYTES))
        rules |= self.character_map.longest_prefixes(
            source, is_char_start
        ) | self._symbol_rules(text)

        source_start = (
            _count_leading_space_bytes(text, rules) if self.squeezes_spaces else 0
        )
        source_end = len(text)
        if source_start == source_end:
            return b"", np.array([source_end])
        normalised, source_offsets = _apply_rules(text, is_char_start, rules)
        if self.squeezes_spaces:
            normalised, source_offsets = _collapse_spaces(normalised, source_offsets)
        if self.adds_space and not self.space_goes_last:
            normalised = b" " + normalised
            source_offsets = np.concatenate([[source_start], source_offsets])
        space = SPACE_MARK if self.marks_spaces else b" "
        source_offsets = source_offsets.repeat(
            np.where(np.frombuffer(normalised, np.uint8) == 0x20, len(space), 1)
        )
        normalised = normalised.replace(b" ", space)
        end = len(normalised)
        while self.squeezes_spaces and normalised.endswith(space, 0, end):
            end -= len(space)
            source_end = source_offsets[end]
        suffix = space if self.adds_space and self.space_goes_last else b""
        return normalised[:end] + suffix, np.concatenate(
            [source_offsets[:end], [source_end] * (len(suffix) + 1)]
        )

    def _symbol_rules(self, text: bytes) -> Rules:
        matches = self._symbol_starts.finditer(text) if self.symbols else ()
        return {match.start(): (len(match[1]), match[1]) for match in matches}

    @cached_property
    def _symbol_starts(self) -> re.Pattern[bytes]:
        longest_first = sorted(self.symbols, key=len, reverse=True)
        return re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))


def _count_leading_space_bytes(text: bytes, rules: Rules) -> int:
    """Count the leading bytes that are spaces or that normalise to single spaces."""
    pos = 0
    while (rule := rules.get(pos, (1, text[pos : pos + 1])))[1] == b" ":
        pos += rule[0]
    return pos


def _apply_rules(
    text: bytes, is_char_start: np.ndarray, rules: Rules
) -> tuple[bytes, np.ndarray]:
    """Apply the rules from left to right, skipping any that overlap one already applied."""
    source_offsets = np.maximum.accumulate(np.arange(len(text)) * is_char_start)
    if not rules:
        return text, source_offsets
    parts = []
    output_lengths = np.ones(len(text), np.int32)
    pos = 0
    for start, (match_length, replacement) in sorted(rules.items()):
        if start >= pos:
            parts += [text[pos:start], replacement]
            pos = start + match_length
            output_lengths[start:pos], output_lengths[start] = 0, len(replacement)
    return b"".join([*parts, text[pos:]]), source_offsets.repeat(output_lengths)


def _collapse_spaces(
    normalised: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and reduce every other run to the spaces from its first source offset."""
    data = np.frombuffer(normalised, np.uint8)
    is_space = data == 0x20
    is_run_start = is_space & ~np.concatenate([[False], is_space[:-1]])
    run_starts = np.maximum.accumulate(np.arange(len(data)) * is_run_start)
    keep_mask = ~is_space | (run_starts > 0) & (
        source_offsets == source_offsets[run_starts]
    )
    return data[keep_mask].tobytes(), source_offsets[keep_mask]

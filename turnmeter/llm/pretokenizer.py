r"""Regex-free pretokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines a
transition function of a small state machine. Function composition is associative, so a vectorized prefix
scan finds the state at every position (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnmeter.llm.ragged import CHUNK_VALUES, RaggedArray

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Contraction suffixes, without the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. _LAST_SPACE and _LAST_BLANK mark a space or other whitespace directly before non-whitespace.
# _BEFORE_ONE and _BEFORE_TWO mark an apostrophe before a one- or two-letter contraction suffix.
_CLASSES = (
    _LETTER,
    _NUMBER,
    _SYMBOL,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _BEFORE_ONE,
    _BEFORE_TWO,
) = range(8)
# States. A run state shares the id of its character class. The others are: after a piece's leading space,
# after the end of a piece, and inside a contraction with one or two letters remaining.
_STATES = *_RUNS, _LED, _CLOSED, _ONE_TO_COME, _TWO_TO_COME = range(8)
_START_STATE_BY_CLASS = {
    _LAST_SPACE: _LED,
    _LAST_BLANK: _CLOSED,
    _BEFORE_ONE: _ONE_TO_COME,
    _BEFORE_TWO: _TWO_TO_COME,
}
# Truncating a text changes at most this many trailing pieces, e.g. when 're becomes ' and r.
_PENDING_PIECES = 2


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of the given class, and whether that code point starts a piece."""
    if char_class == _LETTER and state in (_TWO_TO_COME, _ONE_TO_COME):
        return _ONE_TO_COME if state == _TWO_TO_COME else _CLOSED, False
    if char_class in (_BEFORE_ONE, _BEFORE_TWO) and state in (_SYMBOL, _LED):
        return _SYMBOL, False
    if char_class in _RUNS:
        return char_class, state not in (char_class, _LED)
    return _START_STATE_BY_CLASS[char_class], True


class Pretokenizer:
    """Splits texts using lookup tables of character classes (1.1 MB) and of all composed transition functions."""

    def __init__(self):
        self._classes = _code_point_classes()
        self._starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        # A transition function's id is its index in this list, so class ids double as transition ids.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        self._restart = len(transitions)
        transitions.append((_CLOSED,) * len(_STATES))
        while unseen := {
            _compose_transitions(first, second)
            for first in transitions
            for second in transitions
        } - set(transitions):
            transitions += sorted(unseen)
        table = [
            [
                transitions.index(_compose_transitions(first, second))
                for second in transitions
            ]
            for first in transitions
        ]
        self._compositions = np.array(table, np.uint8)
        self._outcomes = np.array(
            [transition[_CLOSED] for transition in transitions], np.uint8
        )

    def pieces(self, texts: RaggedArray) -> RaggedArray:
        """Split texts, which must be valid UTF-8, into one row per piece. No piece spans two texts."""
        code_points = np.frombuffer(
            str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
        bounds = np.unique(np.searchsorted(byte_offsets, texts.offsets))
        text_starts = bounds[:-1]
        char_classes = self._classify(code_points, bounds[1:])

        transitions = char_classes.copy()
        transitions[text_starts] = self._compositions[
            self._restart, char_classes[text_starts]
        ]
        prev_states = np.roll(self._outcomes.take(self._scan(transitions)), 1)
        prev_states[text_starts] = _CLOSED
        piece_starts = np.flatnonzero(
            _lookup_2d(self._starts_piece, prev_states, char_classes)
        )
        return RaggedArray(
            texts.values, np.append(byte_offsets[piece_starts], len(texts.values))
        )

    def piece_chunks(
        self, texts: RaggedArray, max_bytes: int = CHUNK_VALUES
    ) -> Iterator[RaggedArray]:
        """Yield the output of ``pieces`` in order, ``max_bytes`` at a time. Chunks only grow to fit long pieces.

        The pattern has no lookbehind, so a scan can restart at any piece boundary.
        """
        start, window_size = 0, max_bytes
        while (stop := start + window_size) < len(texts.values):
            while texts.values[stop] & 0xC0 == 0x80:
                stop -= 1
            pieces = self.pieces(texts.stretch(start, stop))
            if len(pieces) > _PENDING_PIECES:
                complete_pieces = pieces.rows(0, len(pieces) - _PENDING_PIECES)
                yield complete_pieces
                start = start + len(complete_pieces.values)
                window_size = max_bytes
            else:
                window_size *= 2
        yield self.pieces(texts.stretch(start, len(texts.values)))

    def _classify(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        next_is_nonblank = np.roll(char_classes != _BLANK, -1)
        next_is_nonblank[text_ends - 1] = False
        last_blanks = np.flatnonzero((char_classes == _BLANK) & next_is_nonblank)
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_ends[np.searchsorted(text_ends, apostrophes, "right")]
            - apostrophes
            - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = _BEFORE_ONE if len(suffix) == 1 else _BEFORE_TWO
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose the transitions with an inclusive prefix scan, using two lookups per position."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(
            _lookup_2d(self._compositions, transitions[:-1:2], transitions[1::2])
        )
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _lookup_2d(
            self._compositions,
            pair_prefixes[: (len(transitions) - 1) // 2],
            transitions[2::2],
        )
        return prefixes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _code_point_classes() -> np.ndarray:
    """Classify all code points using Arrow's Unicode tables, which are newer than Python's. Surrogates are symbols."""
    encoded = "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="replace")
    data = np.frombuffer(encoded, np.uint8)
    characters = (
        RaggedArray(data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)))
        .to_binary()
        .cast(pa.string())
    )
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[WHITE_SPACE] = _BLANK
    return classes

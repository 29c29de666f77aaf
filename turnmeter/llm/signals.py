"""Text statistics used by the quality rules."""

import operator
import string
from collections import Counter
from functools import cached_property

import numpy as np

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# Deleting these bytes leaves one byte per code point in the text's words.
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_ASCII_NON_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_CAPITALS = string.ascii_uppercase.encode()
# A window's 64-bit hash is the dot product of its word hashes and these odd multipliers.
_WINDOW_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=REPEAT_WINDOW_WORDS, dtype=np.uint64
) | np.uint64(1)


class TextSignals:
    """Statistics for one text. Expensive ones are computed lazily and cached for reuse across rules."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return list(filter(bytes.strip, self.utf8.split(b"\n")))

    @cached_property
    def _lead_bytes(self) -> bytes:
        return self.utf8.translate(None, _SPACES_AND_CONTINUATIONS)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def n_lines(self) -> int:
        return len(self.lines)

    @property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return len(self._lead_bytes)

    @property
    def n_letters(self) -> int:
        """Number of ASCII letters and non-ASCII code points."""
        return len(self._lead_bytes.translate(None, _ASCII_NON_LETTERS))

    @property
    def n_capitals(self) -> int:
        return self._count(_CAPITALS)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @property
    def n_stutters(self) -> int:
        """Number of words that repeat the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 8-gram, including its first occurrence."""
        if self.n_words <= REPEAT_WINDOW_WORDS:
            return 0
        word_hashes = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(
            np.uint64
        )
        window_hashes = np.convolve(word_hashes, _WINDOW_HASH_MULTIPLIERS, "valid")
        sorted_hashes = np.sort(window_hashes)
        repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(repeated_hashes):
            return 0
        return int(
            np.convolve(
                np.isin(window_hashes, repeated_hashes),
                np.ones(REPEAT_WINDOW_WORDS, bool),
            ).sum()
        )

    def _count(self, chars: bytes) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, chars))

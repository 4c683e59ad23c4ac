"""Tokenization and feature extraction for the secret tagger: token shape, context words and file type."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

from chequered.llm.batches import to_code_points

# Character class bit flags. A word is a run of flagged characters; any other visible character is its own token.
LOWER = 1
UPPER = 2
DIGIT = 4
NOT_HEX = 8
ACCENTED = 16
ACCENTED_LETTERS = range(0xC0, 0x2000)
ANY_ACCENTED_LETTER = 0x80
ANY_OTHER_CHARACTER = 0x81

SHAPE_OFFSETS = (-1, 0, 1, 2)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
# Lower bin edges for token length, lowercase/uppercase/digit transition count and per-file markup ratio.
LENGTH_BIN_EDGES = (2, 5, 8, 13, 16, 20, 32)
TRANSITION_BIN_EDGES = (2, 4, 8)
MARKUP_RATIO_BIN_EDGES = (0.02, 0.1)
MARKUP_CHARS = np.frombuffer(b"=:{}\"'_/", np.uint8)
N_FILE_KINDS = len(MARKUP_RATIO_BIN_EDGES) + 1
TEMPLATE_BITS = 16
N_FEATURES = (len(SHAPE_OFFSETS) + len(WORD_OFFSETS) + 3) << TEMPLATE_BITS


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping code points to single bytes, and those bytes to character class flags."""
    byte_table = np.full(ACCENTED_LETTERS.stop + 1, ANY_OTHER_CHARACTER, np.uint8)
    byte_table[:0x80], byte_table[ACCENTED_LETTERS] = (
        np.arange(0x80),
        ANY_ACCENTED_LETTER,
    )
    flag_table = np.zeros(256, np.uint8)
    characters_by_flag = {
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
        NOT_HEX: set(string.ascii_letters) - set(string.hexdigits),
        ACCENTED: chr(ANY_ACCENTED_LETTER),
    }
    for flag, characters in characters_by_flag.items():
        flag_table[list(map(ord, characters))] |= flag
    return byte_table, flag_table


FOLDED, TRAITS = _build_character_tables()


def _bucketize(counts: np.ndarray, bin_edges: Sequence[int]) -> np.ndarray:
    return np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).take(
        counts, mode="clip"
    )


class SecretTokens:
    """Tokens for a batch of texts. ``starts`` and ``ends`` are offsets into the newline-joined texts.

    The tagger treats each line as a separate sequence.
    """

    def __init__(self, texts: Sequence[str]):
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._characters = FOLDED.take(
            to_code_points("\n".join(["", *texts, " " * 8])), mode="clip"
        )
        self._traits = TRAITS.take(self._characters)
        is_visible = self._characters > ord(" ")
        is_word_char = self._traits > 0
        continues_word = is_word_char[1:] & is_word_char[:-1]
        self.starts = np.flatnonzero(is_visible[1:] & ~continues_word) + 1
        self.ends = np.flatnonzero(is_visible[:-1] & ~continues_word) + 1
        self.line_lengths = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(self._characters == ord("\n")))
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield per-token feature indices, below ``N_FEATURES``, for each template. Context windows never cross lines."""
        return (
            values + (template_index << TEMPLATE_BITS)
            for template_index, values in enumerate(self._templates())
        )

    def _templates(self) -> Iterator[np.ndarray]:
        token_flags = np.bitwise_or.reduceat(self._traits, self.starts).astype(np.intp)
        length_bins = _bucketize(self.ends - self.starts, LENGTH_BIN_EDGES)
        shapes = (
            (token_flags * (len(LENGTH_BIN_EDGES) + 1) + length_bins)
            * (len(TRANSITION_BIN_EDGES) + 1)
            + self._changes()
            + 1
        )
        word_hashes = self._words()
        yield from (self._neighbors(shapes, offset) for offset in SHAPE_OFFSETS)
        yield from (self._neighbors(word_hashes, offset) for offset in WORD_OFFSETS)
        yield token_flags * N_FILE_KINDS + self._file_kinds()
        yield 2 * length_bins + (token_flags & DIGIT > 0)
        preceding_chars = self._characters[self.starts - 1]
        yield np.where(TRAITS.take(preceding_chars) > 0, 0, preceding_chars).astype(
            np.intp
        )

    def _neighbors(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at ``offset`` relative to each token, or 0 if that position is outside its line."""
        shifted = np.roll(values, -offset)
        line_bounds = np.append(0, np.cumsum(self.line_lengths))
        masked_indices = (
            line_bounds[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
        ).ravel()
        shifted[
            masked_indices[(masked_indices >= 0) & (masked_indices < len(values))]
        ] = 0
        return shifted

    def _changes(self) -> np.ndarray:
        """Bin each token's count of lowercase/uppercase/digit transitions, which are frequent in random strings."""
        char_classes = self._traits & (LOWER | UPPER | DIGIT)
        transitions = np.flatnonzero(
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] > 0)
            & (char_classes[:-1] > 0)
        )
        transition_counts = np.bincount(
            np.searchsorted(self.ends, transitions, "right"), minlength=len(self.starts)
        )
        return _bucketize(transition_counts, TRANSITION_BIN_EDGES)

    def _words(self) -> np.ndarray:
        """Hash the first eight characters of each lowercased token."""
        lowercase_bytes = self._characters.tobytes().lower()
        packed_bytes = np.ndarray(
            len(lowercase_bytes) - 7, "<u8", lowercase_bytes, strides=1
        )[self.starts]
        unused_bits = (8 * np.maximum(8 - (self.ends - self.starts), 0)).astype(
            np.uint64
        )
        prefixes = packed_bytes << unused_bits >> unused_bits
        return (
            prefixes * np.uint64(0x9E3779B97F4A7C15) >> (64 - TEMPLATE_BITS)
        ).astype(np.intp)

    def _file_kinds(self) -> np.ndarray:
        """Return each token's file type (prose, mixed or code/config), based on the markup ratio of its text."""
        token_counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        markup_starts = self.starts[
            np.isin(self._characters[self.starts], MARKUP_CHARS, kind="table")
        ]
        markup_ratios = np.diff(
            np.searchsorted(markup_starts, self.text_starts)
        ) / np.maximum(token_counts, 1)
        return np.repeat(
            np.digitize(markup_ratios, MARKUP_RATIO_BIN_EDGES), token_counts
        )

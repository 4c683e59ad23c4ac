"""Exact full-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chequered.functions.columns import ColumnOrName
from chequered.llm.batches import (
    Tokens,
    to_struct_array,
    apply_text_udf,
    split_lines,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def _count_words_in_repeated_windows(words: Tokens) -> np.ndarray:
    starts = np.flatnonzero(words.left_in_text() >= REPEAT_WINDOW)
    window_ids = words.window_numbers(starts, REPEAT_WINDOW, across_texts=False)
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    in_repeated_window = np.zeros(len(words.ids), bool)
    in_repeated_window[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.counts(in_repeated_window)


def _count_matching_words(words: Tokens, pattern: str) -> np.ndarray:
    return words.totals(pc.match_substring_regex(words.vocabulary, pattern))


# Maps each count name to a function that computes it from a batch's tokenized words and lines.
COUNT_FUNCTIONS = {
    "n_words": lambda words, lines: words.counts(),
    "word_chars": lambda words, lines: words.totals(pc.utf8_length(words.vocabulary)),
    "n_symbols": lambda words, lines: words.totals(
        pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
    ),
    "n_lines": lambda words, lines: lines.counts(),
    "n_dup_lines": lambda words, lines: lines.counts() - lines.distinct_counts(),
    "n_repeat_words": lambda words, lines: _count_words_in_repeated_windows(words),
    "n_reused_words": lambda words, lines: words.counts() - words.distinct_counts(),
    "n_capital_words": lambda words, lines: words.totals(
        pc.utf8_is_upper(words.vocabulary)
    ),
    "n_letterless_words": lambda words, lines: _count_matching_words(words, r"^\PL+$"),
    "n_sentence_ends": lambda words, lines: _count_matching_words(words, r"[.!?]$"),
}


def text_counts(text_col: ColumnOrName, names: Sequence[str]) -> dict[str, Column]:
    """Compute the named ``COUNT_FUNCTIONS`` as columns in a single pass. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` and ``n_reused_words`` count
    duplicate lines and words, excluding the first occurrence. ``n_repeat_words`` counts the words covered by any
    trigram that occurs more than once in the text.
    """

    def compute_counts(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        lines = split_lines(texts)
        return to_struct_array(
            **{name: COUNT_FUNCTIONS[name](words, lines) for name in names}
        )

    counts = apply_text_udf(
        text_col, compute_counts, ", ".join(f"{name} long" for name in names)
    )
    return {name: counts[name] for name in names}

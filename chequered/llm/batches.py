"""Arrow and NumPy helpers for text processing that cannot be written as column expressions.

Tasks process Arrow batches in chunks of about half a megabyte, so memory usage scales with the longest text
rather than the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from chequered.functions.columns import ColumnOrName
from chequered.llm.columns import text_or_empty

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
MAX_CHUNK_TEXTS = 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Every running task holds several off-heap copies of its batch, and Spark's default is suited to short rows.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for a UDF by converting null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(text_or_empty(text))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch at text boundaries into chunks of about ``CHUNK_BYTES`` and at most ``MAX_CHUNK_TEXTS`` texts."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), CHUNK_BYTES // MAX_CHUNK_TEXTS
    ).astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each chunk in an Arrow UDF, producing one value per text. Null is treated as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Tokens:
    """Words or lines from multiple texts, flattened and dictionary-encoded with a shared ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Tokens:
        """Build tokens from one list of strings per text."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            ids,
            pc.list_parent_indices(token_lists).to_numpy(),
            len(token_lists),
        )

    def where(self, vocab_mask: pa.BooleanArray) -> Tokens:
        """Filter tokens using a boolean mask over the vocabulary."""
        token_mask = np.asarray(vocab_mask)[self.ids]
        return Tokens(
            self.vocabulary, self.ids[token_mask], self.owners[token_mask], self.n_texts
        )

    def bounds(self) -> np.ndarray:
        """Return each text's start offset in the token sequence, followed by the final end offset."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    def counts(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the tokens in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct tokens in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        return self.counts(
            np.diff(np.sort(self.owners * vocab_size + self.ids), prepend=-1) > 0
        )

    def totals(self, weights: pa.Array) -> np.ndarray:
        """Sum the token weights in each text, given one integer weight per vocabulary entry."""
        return np.bincount(
            self.owners, np.asarray(weights)[self.ids], self.n_texts
        ).astype(np.int64)

    def left_in_text(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return self.bounds()[1:][self.owners] - np.arange(len(self.ids))

    def window_columns(self, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield token IDs at each offset of the windows at ``starts``, padded with ``len(vocabulary)`` past a text's end."""
        remaining = self.left_in_text()[starts]
        for offset in range(width):
            yield np.where(
                offset < remaining,
                self.ids.take(starts + offset, mode="clip"),
                len(self.vocabulary),
            )

    def window_numbers(
        self, starts: np.ndarray, width: int, across_texts: bool
    ) -> np.ndarray:
        """Assign collision-free IDs to the n-grams at ``starts`` in order of first appearance.

        Identical n-grams from different texts share an ID only if ``across_texts`` is true.
        """
        keys, key_bound = (
            (np.zeros(len(starts), np.int64), 1)
            if across_texts
            else (self.owners[starts], self.n_texts)
        )
        base = len(self.vocabulary) + 1
        for token_ids in self.window_columns(starts, width):
            if key_bound * base >= 1 << 63:
                keys, key_bound = factorize(keys)[1], len(keys)
            keys = keys * base + token_ids
            key_bound = key_bound * base
        return factorize(keys)[1]


def is_non_empty(strings: pa.Array) -> pa.BooleanArray:
    """Return a boolean mask of the non-empty strings."""
    return pc.greater(pc.binary_length(strings), 0)


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    words = Tokens.of(pc.ascii_split_whitespace(texts))
    return words.where(is_non_empty(words.vocabulary))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into untrimmed lines, dropping blank ones."""
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    return lines.where(is_non_empty(pc.ascii_trim_whitespace(lines.vocabulary)))

"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random bipolar (+1/-1) vector. A trigram is encoded as the element-wise product of its
letter vectors, each rotated by its position, and a text as the sum of its trigram vectors. A language's prototype is
the sum of its text vectors, and each document is assigned to the prototype with the highest cosine similarity.
Vectors are derived from code points, so tasks need no shared alphabet and any script is supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from chequered.functions.columns import as_column
from chequered.llm.batches import (
    to_list_array,
    to_struct_array,
    to_code_points,
    factorize,
    apply_text_udf,
    iter_chunk_slices,
    sanitize_text,
    splitmix64,
)

UNDETERMINED = "und"
DIMENSIONS = 1024
NGRAM_SIZE = 3
NGRAMS_PER_BATCH = 1024
MAX_LANGUAGES = 1000
SPACE = ord(" ")


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a deterministic pseudorandom bipolar vector for each code point."""
    counters = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
        -(-dimensions // 64), dtype=np.uint64
    )
    bits = np.unpackbits(
        splitmix64(splitmix64(counters)).view(np.uint8), axis=1, count=dimensions
    )
    return 1 - 2 * bits.view(np.int8)


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the texts as one flat sequence of lowercase letters and single spaces.

    Return the alphabet, the sequence of letter ids, and the text index of each position. The space has id 0 and pads
    both ends of every text.
    """
    code_points = to_code_points("".join(f" {text} " for text in texts))
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else SPACE
        for char in map(chr, unique_points)
    ]
    alphabet, inverse = np.unique(normalized, return_inverse=True)
    lookup = np.zeros(unique_points[-1] + 1, np.int32)
    lookup[unique_points] = inverse
    letter_ids = lookup.take(code_points)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    keep_mask = np.append(
        True, ((letter_ids[1:] | letter_ids[:-1]) > 0) | (text_ids[1:] != text_ids[:-1])
    )
    return alphabet, letter_ids[keep_mask], text_ids[keep_mask]


def bundle(texts: pa.Array, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group. ``group_ids`` are zero-based."""
    alphabet, letter_ids, text_ids = _encode_letters(texts.to_pylist())
    n_ngrams = max(len(letter_ids) - NGRAM_SIZE + 1, 0)
    n_groups = int(group_ids.max()) + 1
    keys = np.zeros(n_ngrams, np.int64)
    for position in range(NGRAM_SIZE):
        keys *= len(alphabet)
        keys += letter_ids[position : position + n_ngrams]
    within_text = text_ids[:n_ngrams] == text_ids[NGRAM_SIZE - 1 :]
    pairs, counts = np.unique(
        keys[within_text] * n_groups + group_ids[text_ids[:n_ngrams][within_text]],
        return_counts=True,
    )
    ngrams, ngram_idx = factorize(pairs // n_groups)
    ngram_letter_ids = np.unravel_index(ngrams, (len(alphabet),) * NGRAM_SIZE)

    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(ngrams), NGRAMS_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(ngram_idx, [start, start + NGRAMS_PER_BATCH])
        )
        ngram_vectors = _bind_ngrams(
            [
                alphabet[ids[start : start + NGRAMS_PER_BATCH]]
                for ids in ngram_letter_ids
            ],
            dimensions,
        )
        batch_groups, group_idx = factorize(pairs[batch_slice] % n_groups)
        count_matrix = np.zeros((len(batch_groups), len(ngram_vectors)), np.float32)
        count_matrix[group_idx, ngram_idx[batch_slice] - start] = counts[batch_slice]
        sums[batch_groups] += count_matrix @ ngram_vectors.astype(np.float32)
    return sums


def _bind_ngrams(letters_by_position: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Encode each n-gram as the element-wise product of its letter vectors, each rotated by its position."""
    ngram_vectors = np.ones((len(letters_by_position[0]), dimensions), np.int8)
    for position, letters in enumerate(letters_by_position):
        unique_letters, inverse = factorize(letters)
        ngram_vectors *= np.roll(
            letter_vectors(unique_letters, dimensions), position, axis=1
        )[inverse]
    return ngram_vectors


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in sorted order, and a unit-length prototype for each."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and its cosine similarity ``score`` (0 to 1), using the full text.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language was learned.
        Ties go to the first language. All rows are preserved, and existing columns with the same names are overwritten.
        """
        prediction = apply_text_udf(
            text_col, self._nearest, "language string, cosine double"
        )
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["cosine"]}
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        vectors = bundle(texts, np.arange(len(texts)), self.prototypes.shape[1])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = np.where(
            norms > 0, vectors @ self.prototypes.T / np.maximum(norms, 1), -np.inf
        )
        cosines = np.hstack([np.full_like(norms, -np.inf), cosines])
        labels = pa.array([UNDETERMINED, *self.languages]).take(cosines.argmax(axis=1))
        return to_struct_array(language=labels, cosine=cosines.max(axis=1).clip(0, 1))


def fit_language_profiles(
    docs: DataFrame,
    language_col: str = "lang",
    text_col: str = "text",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Fit one prototype per language by summing its text vectors. Supports up to ``MAX_LANGUAGES`` languages.

    Rows with a null language or no letters are ignored, and duplicate rows each count. The sums are integers, so the
    result does not depend on partitioning.
    """
    labelled = docs.select(
        as_column(language_col).cast("string").alias("language"),
        sanitize_text(text_col).alias("text"),
    )
    partial_sums = labelled.where(col("language").isNotNull()).mapInArrow(
        partial(_sum_vectors_by_language, dimensions=dimensions),
        "language string, sums array<long>",
    )
    exploded = partial_sums.select(
        "language", posexplode("sums").alias("dimension", "value")
    )
    sums = exploded.groupBy("language", "dimension").agg(F.sum("value").alias("value"))
    table = (
        sums.orderBy("language", "dimension")
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    if len(table) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"Found more than {MAX_LANGUAGES} languages")
    vectors = np.asarray(table["value"], dtype=float).reshape(-1, dimensions)
    languages = table["language"][::dimensions].to_pylist()
    return LanguageProfiles(
        languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def _sum_vectors_by_language(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(partial(np.zeros, dimensions, np.int64))
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            languages = batch["language"][chunk].dictionary_encode()
            vectors = bundle(
                batch["text"][chunk], languages.indices.to_numpy(), dimensions
            )
            for language, vector in zip(languages.dictionary.to_pylist(), vectors):
                if vector.any():
                    sums[language] += vector.astype(np.int64)
    if sums:
        yield pa.record_batch(
            {
                "language": list(sums),
                "sums": to_list_array(np.array(list(sums.values()))),
            }
        )

"""MinHash samples of word shingles, with their LSH buckets and odd sketches.

An odd sketch flips one bit for each sample. Samples that two texts share cancel in the XOR of their sketches, so
its population count measures only the difference. For high similarities that is nearly as precise as comparing the
samples themselves, in a fifteenth of the bytes (Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col

from chequered.functions.columns import ColumnOrName
from chequered.llm.batches import (
    Tokens,
    to_list_array,
    to_matrix,
    to_struct_array,
    apply_text_udf,
    splitmix64,
    split_words,
)
from chequered.llm.group_links import MatchFn

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Skip exact verification when a pair's sketch distance is more than this many standard deviations above the
# distance expected at the similarity threshold.
SKETCH_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text is represented as its set of ``shingle_words``-word shingles, with A-Z lower-cased; a shorter text is a
    single shingle. Near duplicates have a Jaccard similarity of at least ``threshold``. A pair with similarity ``s``
    shares no bucket with probability ``(1 - s ** band_samples) ** bands``: five in a million at 0.8, by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_samples: int = 6

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def max_differing_bits(self) -> float:
        """The maximum plausible Hamming distance between the sketches of near duplicates.

        Each differing sample flips two bits, and ``m`` flips leave ``(1 - exp(-2 m / bits)) / 2`` of the bits odd.
        """
        load = 4 * self.samples * (1 - self.threshold) / SKETCH_BITS
        sampling_variance = (
            4
            * self.samples
            * self.threshold
            * (1 - self.threshold)
            * math.exp(-2 * load)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        )
        return SKETCH_BITS / 2 * (1 - math.exp(-load)) + SKETCH_MARGIN * math.sqrt(
            sampling_variance + collision_variance
        )

    def signature(self, text: ColumnOrName) -> Column:
        """Return a struct column with a text's exact ``n_shingles``, LSH ``buckets`` (one per band) and ``sketch``."""
        return apply_text_udf(
            text,
            self.signatures,
            "n_shingles long, buckets array<long>, sketch array<long>",
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :meth:`signature` values for a batch of texts."""
        words, starts = self._shingles(texts)
        shingle_ids = words.window_numbers(
            starts, self.shingle_words, across_texts=False
        )
        starts = starts[np.diff(np.maximum.accumulate(shingle_ids), prepend=-1) > 0]
        shingle_counts = words.counts(starts)
        samples = self._min_hashes(self._shingle_hashes(words, starts), shingle_counts)
        buckets = samples.reshape(len(texts), self.bands, self.band_samples).sum(axis=2)
        bit_indices = (samples % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(texts))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(texts)) & 1
        )
        sketches = (
            np.packbits(parities).view(np.int64).reshape(len(texts), SKETCH_WORDS)
        )
        return to_struct_array(
            n_shingles=shingle_counts,
            buckets=to_list_array(buckets.view(np.int64)),
            sketch=to_list_array(sketches),
        )

    def sketches_agree(self, left: str, right: str) -> Column:
        """Check whether the Hamming distance between two sketch columns is within :attr:`max_differing_bits`."""
        differences = (
            col(left)[word].bitwiseXOR(col(right)[word]) for word in range(SKETCH_WORDS)
        )
        return sum(map(bit_count, differences)) <= self.max_differing_bits

    def likely_partners(self, members: pa.Table) -> MatchFn:
        """Build a match function that compares members by the Hamming distance of their ``sketch``."""
        sketches = to_matrix(members["sketch"]).view(np.uint64)
        max_distance = self.max_differing_bits
        return (
            lambda query, candidates: np.bitwise_count(
                sketches[candidates] ^ sketches[query]
            ).sum(axis=1)
            <= max_distance
        )

    def confirmed_partners(self, members: pa.Table) -> MatchFn:
        """Build a match function that filters by ``sketch``, then checks Jaccard similarity on unhashed shingles."""
        match_sketches, (numerator, denominator) = (
            self.likely_partners(members),
            Fraction(str(self.threshold)).as_integer_ratio(),
        )
        words, starts = self._shingles(members["text"].combine_chunks())
        shingle_ids = words.window_numbers(
            starts, self.shingle_words, across_texts=True
        )
        sorted_shingles = map(
            np.sort, np.split(shingle_ids, np.cumsum(words.counts(starts))[:-1])
        )
        shingle_sets = [
            shingles[np.diff(shingles, prepend=-1) > 0] for shingles in sorted_shingles
        ]
        query_mask = np.zeros(len(shingle_ids), bool)

        def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            is_match = match_sketches(query, candidates)
            query_mask[shingle_sets[query]] = True
            for pos in np.flatnonzero(is_match):
                candidate_set = shingle_sets[candidates[pos]]
                overlap = np.count_nonzero(query_mask.take(candidate_set))
                is_match[pos] = overlap * denominator >= numerator * (
                    len(shingle_sets[query]) + len(candidate_set) - overlap
                )
            query_mask[shingle_sets[query]] = False
            return is_match

        return match_candidates

    def _shingles(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Tokenise the texts, returning the words and the start offset of each shingle."""
        words = split_words(pc.ascii_lower(texts))
        is_first_word = np.diff(words.owners, prepend=-1) > 0
        return words, np.flatnonzero(
            (words.left_in_text() >= self.shingle_words) | is_first_word
        )

    def _shingle_hashes(self, words: Tokens, starts: np.ndarray) -> np.ndarray:
        word_hashes = pd.util.hash_array(
            np.array([*words.vocabulary.to_numpy(False), ""], object), categorize=False
        )
        hashes = np.zeros(len(starts), np.uint64)
        for column in words.window_columns(starts, self.shingle_words):
            hashes = splitmix64(hashes + word_hashes[column])
        return hashes.astype(np.uint32)

    def _min_hashes(self, hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
        """Compute each text's minimum hash under each permutation, rehashed with the permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        non_empty = np.flatnonzero(shingle_counts)
        offsets = (np.cumsum(shingle_counts) - shingle_counts)[non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(shingle_counts), self.samples), np.uint64)
        for sample, multiplier in enumerate(
            splitmix64(permutation_ids).astype(np.uint32) | 1
        ):
            min_hashes[non_empty, sample] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets
            )
        return splitmix64(min_hashes | permutation_ids << 32)

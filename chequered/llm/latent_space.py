"""Single-pass randomised SVD of TF-IDF passages (Tropp, Yurtsever, Udell and Cevher, 2017).

The passage-by-term matrix A stays distributed. Executors multiply A'A by a thin random projection matrix, and only
that product, with one row per term, is collected to the driver for orthogonalisation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chequered.llm.batches import to_list_array, to_matrix, iter_chunk_slices
from chequered.llm.passages import PASSAGE_TERMS, Passages, split_terms

OVERSAMPLING = 8
DENSE_ROWS = 256
# Multiple vector spaces share a scan as long as a task's term-pair accumulators fit in 128 MB.
PAIRS_PER_SCAN = 1 << 25
# Flush the float32 accumulators after this many passages, before small increments are lost to rounding.
PASSAGES_PER_SUM = 1 << 18
# Eigenvalues below this fraction of the largest are treated as rounding noise.
NOISE_TOLERANCE = 1e-6
# Aggregate the product in this many slices, so that no task receives every partial product in full.
N_SLICES = 8
TASKS_PER_CORE = 3


@dataclass(frozen=True)
class TfIdf:
    """IDF weights for a ``vocabulary``, with a trailing weight of 0 for out-of-vocabulary terms."""

    vocabulary: pa.Array
    idf: np.ndarray

    def rows(self, passages: np.ndarray) -> np.ndarray:
        """Convert passages of term ids to L2-normalised rows of A."""
        rows = np.zeros((len(passages), len(self.idf)), np.float32)
        np.add.at(
            rows, (np.arange(len(passages))[:, None], passages), self.idf[passages]
        )
        return normalize_rows(rows)

    def gram_times(self, passages: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Compute A'A times ``projection``, using only the rows of A for these passages."""
        product = np.zeros_like(projection)
        for start in range(0, len(passages), DENSE_ROWS):
            rows = self.rows(passages[start : start + DENSE_ROWS])
            product += rows.T @ (rows @ projection)
        return product


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(matrix.dtype).tiny
    )


class _SparseGramAccumulator:
    """Accumulates A'A times ``projection`` from sparse term pairs, which is far cheaper at scale than dense rows."""

    def __init__(self, weights: TfIdf, projection: np.ndarray):
        self._idf = weights.idf
        self._thin = weights.idf[:, None] * projection
        self._product = np.zeros(projection.shape)
        self._pairs = np.zeros(len(projection) ** 2, np.float32)
        self._singles = np.zeros(len(projection))
        self._pending = 0

    def add(self, passages: np.ndarray) -> None:
        """Accumulate a batch of passages, given as term ids."""
        n_terms = len(self._idf)
        sorted_terms = np.sort(passages, axis=1)
        in_vocab_counts = (sorted_terms < n_terms - 1).sum(axis=1)
        columns = np.ascontiguousarray(
            sorted_terms[np.argsort(-in_vocab_counts, kind="stable")].T, np.intp
        )
        prior_counts = np.zeros(columns.shape, np.float32)
        for pos in range(1, PASSAGE_TERMS):
            prior_counts[pos] = (prior_counts[pos - 1] + 1) * (
                columns[pos] == columns[pos - 1]
            )
        squared_norms = ((self._idf**2).take(columns) * (2 * prior_counts + 1)).sum(
            axis=0
        )
        scales = (1 / np.where(squared_norms > 0, squared_norms, np.inf)).view(
            np.float32
        )
        for pos in range(in_vocab_counts.max(initial=0)):
            n_active = np.count_nonzero(in_vocab_counts > pos)
            terms = columns[pos, :n_active]
            active_scales = scales[:n_active]
            self._singles += np.bincount(terms, active_scales, n_terms)
            np.add.at(
                self._pairs,
                (terms * n_terms + columns[:pos, :n_active]).ravel(),
                np.tile(active_scales, pos),
            )
        self._pending += len(passages)
        if self._pending >= PASSAGES_PER_SUM:
            self.product()

    def product(self) -> np.ndarray:
        """Flush pending sums and return the product for all passages added so far."""
        if self._pending:
            pairs = self._pairs.reshape(len(self._idf), -1)
            projection = self._thin
            self._product += self._idf[:, None] * (
                pairs @ projection
                + pairs.T @ projection
                + self._singles[:, None] * projection
            )
            self._pairs[:], self._singles[:], self._pending = 0, 0, 0
        return self._product


def compute_latent_basis(
    corpus: DataFrame, queries: np.ndarray, weights: TfIdf, rank: int, seed: int = 0
) -> np.ndarray:
    """Compute up to ``rank`` leading right singular vectors of the ``queries`` and the corpus ``text`` passages.

    The vectors are returned as columns. The queries are upweighted to match the total weight of the corpus, so that
    their rare terms remain distinguishable in the latent space.
    """
    return next(compute_latent_bases(corpus, [(queries, weights)], rank, seed))


def compute_latent_bases(
    corpus: DataFrame,
    spaces: Sequence[tuple[np.ndarray, TfIdf]],
    rank: int,
    seed: int = 0,
) -> Iterator[np.ndarray]:
    """Yield the :func:`compute_latent_basis` result for each (queries, weights) pair, several per corpus scan."""
    spaces_per_scan = max(
        PAIRS_PER_SCAN
        // max((len(weights.idf) for _, weights in spaces), default=1) ** 2,
        1,
    )
    for start in range(0, len(spaces), spaces_per_scan):
        space_batch = spaces[start : start + spaces_per_scan]
        n_passages, products = _distributed_products(
            corpus, [weights for _, weights in space_batch], rank, seed
        )
        for (queries, weights), product in zip(space_batch, products):
            projection = _random_projection(weights, rank, seed)
            sketch = product + max(n_passages / len(queries), 1.0) * weights.gram_times(
                queries, projection
            ).astype(float)
            eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
            eigenvalue_floor = max(
                NOISE_TOLERANCE * eigenvalues[-1], np.finfo(float).tiny
            )
            gram_factor = (
                sketch
                @ eigenvectors
                / np.sqrt(np.maximum(eigenvalues, eigenvalue_floor))
            )
            yield np.linalg.svd(gram_factor, full_matrices=False)[0][:, :rank].astype(
                np.float32, order="C"
            )


def _random_projection(weights: TfIdf, rank: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (len(weights.idf), rank + OVERSAMPLING), np.float32
    )


def _distributed_products(
    corpus: DataFrame, spaces: Sequence[TfIdf], rank: int, seed: int
) -> tuple[float, list[np.ndarray]]:
    """Return the corpus passage count and, for each space, A'A times its random projection matrix."""
    spaces_broadcast = corpus.sparkSession.sparkContext.broadcast(spaces)

    def compute_partial_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spaces, n_passages = spaces_broadcast.value, 0
        vocabulary = pc.unique(pa.concat_arrays([space.vocabulary for space in spaces]))
        padded = pa.concat_arrays([vocabulary, pa.nulls(1, vocabulary.type)])
        term_id_maps = [
            pc.index_in(padded, space.vocabulary)
            .fill_null(len(space.vocabulary))
            .to_numpy()
            for space in spaces
        ]
        accumulators = [
            _SparseGramAccumulator(space, _random_projection(space, rank, seed))
            for space in spaces
        ]
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                passages = Passages(
                    split_terms(batch["text"][chunk]), vocabulary
                ).matrix()
                n_passages += len(passages)
                for acc, term_id_map in zip(accumulators, term_id_maps):
                    acc.add(term_id_map.take(passages))
        if n_passages:
            cells = np.concatenate(
                [[n_passages], *(acc.product().ravel() for acc in accumulators)],
                dtype=np.float32,
            )
            cells = np.pad(cells, (0, -len(cells) % N_SLICES))
            yield pa.record_batch(
                {
                    "slice": np.arange(N_SLICES),
                    "cells": to_list_array(cells.reshape(N_SLICES, -1)),
                }
            )

    # Each task emits a full-size product, so scale the partition count with the cores rather than the corpus size.
    texts = corpus.select("text").coalesce(
        TASKS_PER_CORE * corpus.sparkSession.sparkContext.defaultParallelism
    )
    schema = "slice long, cells array<float>"
    slice_sums = (
        texts.mapInArrow(compute_partial_products, schema)
        .groupBy("slice")
        .applyInArrow(_sum_slices, schema)
        .toArrow()
    )
    spaces_broadcast.unpersist()
    end_offsets = np.cumsum(
        [1, *(len(space.idf) * (rank + OVERSAMPLING) for space in spaces)]
    )
    cells = (
        to_matrix(slice_sums.sort_by("slice")["cells"]).ravel()
        if slice_sums
        else np.zeros(end_offsets[-1])
    )
    return float(cells[0]), [
        product.reshape(-1, rank + OVERSAMPLING)
        for product in np.split(cells, end_offsets)[1:-1]
    ]


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches)
    total = sum(
        to_matrix(batch["cells"]).sum(axis=0, dtype=float)
        for batch in chain([first], batches)
    )
    yield pa.record_batch(
        {
            "slice": first["slice"][:1],
            "cells": to_list_array(total.astype(np.float32)[None]),
        }
    )

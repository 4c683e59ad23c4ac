"""Per-partition dictionary encoding of binned examples, which boosting scans thousands of times.

Correlated features and mutually exclusive flags use few of their possible bin combinations. Encoding only the observed
ones fits more features in a bundle, so each pass reads fewer bytes and updates fewer histograms. This is lossless.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from chequered.ml.binning import Bins, Block

# Above this many codes per bundle, its histograms no longer fit in the CPU cache.
MAX_CODES = 1 << 13
# Only the most recent bundles are candidates for a feature, and only if the table of (code, bin) pairs is small.
TRIED_BUNDLES, MAX_PAIRS = 8, 1 << 21
NODES_PER_WORD = 64


class Codebook(NamedTuple):
    """Each feature's ``bundle`` index, code-to-bin lookup table (``bins``) and number of bins."""

    bundle: list[int]
    bins: list[np.ndarray]
    n_bins: list[int]

    @classmethod
    def of(cls, bins: Bins) -> Codebook:
        """Build the codebook for the bit-packed codes produced by ``bins``."""
        locations = zip(bins.bundle, bins.mask, bins.shift)
        bin_lookups = [
            (np.arange(1 << bins.bundle_bits[bundle]) & mask) >> shift
            for bundle, mask, shift in locations
        ]
        return cls(
            bins.bundle.tolist(), bin_lookups, [len(cuts) + 1 for cuts in bins.cuts]
        )


def recode(bins: Bins, blocks: Sequence[Block]) -> tuple[Codebook, list[Block]]:
    """Return a codebook and the dictionary-encoded blocks. Each feature is added to the bundle that grows least."""
    source_codebook = Codebook.of(bins)
    source_codes = np.hstack([block.codes for block in blocks])
    codebook, codes, sizes = Codebook([], [], source_codebook.n_bins), [], []
    for source_bundle, code_to_bin, n_bins in zip(*source_codebook):
        bin_ids = code_to_bin.take(source_codes[source_bundle])
        candidates = [
            entry
            for entry, size in zip(enumerate(codes), sizes)
            if size * n_bins <= MAX_PAIRS
        ][-TRIED_BUNDLES:]
        pairs = {
            bundle: np.flatnonzero(np.bincount(row.astype(np.intp) * n_bins + bin_ids))
            for bundle, row in candidates
        }
        eligible = [
            bundle for bundle, observed in pairs.items() if len(observed) <= MAX_CODES
        ]
        best_bundle = min(
            eligible,
            key=lambda bundle: len(pairs[bundle]) / sizes[bundle],
            default=len(codes),
        )
        if not eligible:
            codes, sizes, pairs = (
                [*codes, np.zeros_like(bin_ids)],
                [*sizes, 1],
                {best_bundle: np.flatnonzero(np.bincount(bin_ids))},
            )
        observed = pairs[best_bundle]
        pair_to_code = np.zeros(observed[-1] + 1, np.min_scalar_type(len(observed)))
        pair_to_code[observed] = np.arange(len(observed))
        codes[best_bundle], sizes[best_bundle] = pair_to_code.take(
            codes[best_bundle].astype(np.intp) * n_bins + bin_ids
        ), len(observed)
        for feature in np.flatnonzero(np.equal(codebook.bundle, best_bundle)):
            codebook.bins[feature] = codebook.bins[feature][observed // n_bins]
        codebook.bundle.append(best_bundle)
        codebook.bins.append((observed % n_bins).astype(np.min_scalar_type(n_bins)))
    chunks = np.hsplit(
        np.vstack(codes), np.cumsum([len(block.copies) for block in blocks])
    )
    return codebook, [
        block._replace(codes=chunk.copy()) for block, chunk in zip(blocks, chunks)
    ]


class NodeLookup:
    """Bitmasks of the ``wanted`` nodes reachable from each code. No ``wanted`` node may be a descendant of another."""

    def __init__(self, book: Codebook, nodes: np.ndarray, wanted: np.ndarray):
        offsets = range(0, len(wanted), NODES_PER_WORD)
        self.words = {
            offset: self._open(book, nodes, wanted[offset : offset + NODES_PER_WORD])
            for offset in offsets
        }

    @staticmethod
    def _open(
        book: Codebook, nodes: np.ndarray, wanted: np.ndarray
    ) -> dict[int, np.ndarray]:
        subtree_masks = defaultdict(int)
        parents = nodes["parent"]
        full_mask = (1 << len(wanted)) - 1
        for bit, node in enumerate(wanted):
            while node:
                subtree_masks[node] |= 1 << bit
                node = parents[node]
        word_type = np.min_scalar_type(full_mask).type
        tables = {}
        for split in nodes[np.unique(parents[list(subtree_masks)])]:
            feature, left = split["input"], split["left"]
            branch_masks = word_type(full_mask ^ subtree_masks[left]), word_type(
                full_mask ^ subtree_masks[left + 1]
            )
            reachable = np.where(book.bins[feature] > int(split["bin"]), *branch_masks)
            tables[book.bundle[feature]] = (
                tables.get(book.bundle[feature], word_type(full_mask)) & reachable
            )
        return tables

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Return the zero-based index of each example's node in ``wanted``, or an out-of-range index if it has none."""
        node_indices = np.zeros(codes.shape[1], np.uint8)
        for offset, tables in self.words.items():
            if tables:
                reachable, *other_masks = (
                    table.take(codes[bundle], mode="wrap")
                    for bundle, table in tables.items()
                )
                for mask in other_masks:
                    reachable &= mask
                bit_indices = np.bitwise_count(reachable - 1)
                node_indices = (
                    np.where(
                        node_indices < offset,
                        node_indices,
                        bit_indices + np.intp(offset),
                    )
                    if offset
                    else bit_indices
                )
        return node_indices


# A tree's leaf lookup and its weighted leaf values.
BoostingStep = tuple[NodeLookup, np.ndarray]


def compute_residuals(
    codes: np.ndarray, targets: np.ndarray, steps: Sequence[BoostingStep]
) -> np.ndarray:
    """Subtract the predictions of the boosting ``steps`` from the targets."""
    codes = codes.astype(np.intp, copy=False)
    for lookup, leaf_values in steps:
        targets = targets - leaf_values.take(lookup.places(codes), mode="wrap")
    return targets


def compute_histograms(
    book: Codebook,
    blocks: Iterable[Block],
    steps: Sequence[BoostingStep],
    nodes: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Return the concatenated histograms of all features for each ``wanted`` node.

    Each bin is a complex number: its weight (real) and its sum of residuals after applying ``steps`` (imaginary).
    """
    lookup = NodeLookup(book, nodes, wanted)
    sizes = dict(zip(book.bundle, map(len, book.bins)))
    joint_histograms = {
        bundle: np.zeros(size * len(wanted), complex) for bundle, size in sizes.items()
    }
    for _, codes, targets, weights in blocks:
        if len(nodes) > 1:
            node_indices = lookup.places(codes)
            rows = np.flatnonzero((node_indices < len(wanted)) & (weights > 0))
            node_indices, codes, targets, weights = (
                array.take(rows, axis=-1)
                for array in (node_indices, codes, targets, weights)
            )
        cells = codes.astype(np.intp)
        stats = np.empty(len(weights), complex)
        stats.real, stats.imag = weights, np.multiply(
            weights, compute_residuals(cells, targets, steps), dtype=float
        )
        if len(wanted) > 1:
            cells *= len(wanted)
            cells += node_indices.astype(np.intp)
        for bundle, histogram in joint_histograms.items():
            np.add.at(histogram, cells[bundle], stats)
    feature_histograms, nonempty_cells = [], {}
    for bundle, histogram in joint_histograms.items():
        cells = np.flatnonzero(histogram.real > 0)
        nonempty_cells[bundle] = *np.divmod(cells, len(wanted)), histogram[cells]
    for bundle, code_to_bin, n_bins in zip(*book):
        codes, node_indices, stats = nonempty_cells[bundle]
        feature_histograms.append(np.zeros(len(wanted) * n_bins, complex))
        np.add.at(
            feature_histograms[-1],
            node_indices * n_bins + code_to_bin.take(codes),
            stats,
        )
    return np.hstack(
        [histogram.reshape(len(wanted), -1) for histogram in feature_histograms]
    )

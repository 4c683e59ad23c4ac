"""Level-wise tree growth from histograms computed per task and aggregated by Spark.

The statistics (``sums``) of a node or bin are its per-class weights or, for regression, its weight and target sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator

from chequered.ml.binning import BinnedExamples, Bins, Block
from chequered.ml.routing import SplitMaskCache, Route

# Wider levels are processed in several passes to bound the size of a tree's histogram at any depth.
NODES_PER_PASS = 256
# Gains below this fraction of the node's score are treated as floating-point error.
NOISE_TOLERANCE = 1e-13
NODE_DTYPE = np.dtype(
    [(name, int) for name in ("parent", "depth", "left", "input", "bin")]
    + [("gain", float)]
)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index flattened ``values`` with valid ``indices``. Wrap mode skips NumPy's bounds check, the main lookup cost."""
    return values.take(indices, mode="wrap")


class Tree(NamedTuple):
    """A decision tree: its nodes, their statistics, and the queue of nodes ``waiting`` to be split.

    A split routes bins of feature ``input`` up to and including ``bin`` to child ``left``, the rest to ``left + 1``.
    The root is node 0, and leaves have ``left`` set to 0.
    """

    number: int
    nodes: np.ndarray
    sums: np.ndarray
    waiting: np.ndarray

    @property
    def due(self) -> np.ndarray:
        """The active nodes, which the next pass evaluates for splitting."""
        return self.waiting[:NODES_PER_PASS]


@dataclass(frozen=True)
class TreeGrower:
    """Hyperparameters and split-finding logic shared by the trees of an ensemble."""

    bins: Bins
    boosted: bool
    n_classes: int
    seed: int
    inputs_per_node: int
    max_depth: int
    min_leaf_rows: int
    min_leaf_share: float
    min_gain: float

    @classmethod
    def of(cls, estimator: Estimator, examples: BinnedExamples) -> TreeGrower:
        """Build a grower from an MLlib estimator's parameters."""
        n_features = len(examples.bins.cuts)
        strategy = estimator.getFeatureSubsetStrategy().lower()
        is_boosted = not estimator.hasParam("numTrees")
        if strategy == "auto":
            is_multi_tree_forest = not is_boosted and estimator.getNumTrees() > 1
            strategy = (
                ("sqrt" if examples.n_classes else "onethird")
                if is_multi_tree_forest
                else "all"
            )
        subset_size = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": max(math.log2(n_features), 1),
            "onethird": n_features / 3,
        }.get(strategy)
        subset_size = subset_size or (
            int(strategy) if strategy.isdigit() else float(strategy) * n_features
        )
        return cls(
            examples.bins,
            is_boosted,
            examples.n_classes,
            estimator.getSeed() % (1 << 64),
            min(math.ceil(subset_size), n_features),
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
            estimator.getMinWeightFractionPerNode(),
            estimator.getMinInfoGain() / examples.unit**2,
        )

    def plant(self, tree_id: int) -> Tree:
        """Create a tree with only a root node."""
        return Tree(
            tree_id,
            np.zeros(1, NODE_DTYPE),
            np.zeros((1, self.n_classes or 2)),
            np.zeros(1, int),
        )

    def weight(self, sums: np.ndarray) -> np.ndarray:
        """Return the total sample weight represented by ``sums``."""
        return sums @ np.ones(self.n_classes) if self.n_classes else sums[..., 0]

    def means(self, tree: Tree) -> np.ndarray:
        """Return the mean target of each node in a regression tree."""
        return tree.sums[:, 1] / np.maximum(tree.sums[:, 0], 1)

    def _members(
        self,
        tree: Tree,
        node_ids: np.ndarray,
        blocks: Iterable[tuple[Block, SplitMaskCache]],
    ) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
        """Yield each block, its sampled rows that reach ``node_ids``, and each row's index into ``node_ids``."""
        route = Route(self.bins, tree.nodes, node_ids)
        for block, mask_cache in blocks:
            node_positions = route.places(mask_cache)
            rows = np.flatnonzero((node_positions > 0) & (block.copies > 0))
            yield block, rows, (_take_unchecked(node_positions, rows) - 1).astype(
                np.intp
            )

    def _siblings(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return each active node's sibling, and whether that sibling is also active and the smaller of the two."""
        active_nodes = tree.due
        weights = self.weight(tree.sums)
        siblings = np.where(
            active_nodes > 0,
            2 * tree.nodes["left"][tree.nodes["parent"][active_nodes]]
            + 1
            - active_nodes,
            0,
        )
        return siblings, np.isin(siblings, active_nodes) & (
            2 * weights[active_nodes] + (active_nodes > siblings)
            > 2 * weights[siblings]
        )

    def counted(self, tree: Tree) -> np.ndarray:
        """Return a regression tree's active nodes, excluding the larger of each sibling pair; see :meth:`completed`."""
        return tree.due[~self._siblings(tree)[1]]

    def _candidates(self, tree: Tree) -> np.ndarray:
        """Sample the candidate split features for each active node."""
        rng = np.random.default_rng([self.seed, tree.number, 0, tree.due[0]])
        permutations = rng.random((len(tree.due), len(self.bins.cuts))).argsort(axis=1)
        return np.sort(permutations[:, : self.inputs_per_node], axis=1)

    def class_counts(
        self, tree: Tree, blocks: Iterable[tuple[Block, SplitMaskCache]]
    ) -> np.ndarray:
        """Compute class counts by active node, candidate feature and bin."""
        bundles = self.bins.bundle[self._candidates(tree)].T
        cells_per_node = self.bins.width * self.n_classes
        counts = np.zeros((len(bundles), len(tree.due) * cells_per_node), np.int64)
        cell_type = np.min_scalar_type(counts.shape[1])
        for block, rows, node_indices in self._members(tree, tree.due, blocks):
            weights = _take_unchecked(block.copies, rows).astype(np.int64)
            flat_indices = np.empty_like(rows)
            cell_offsets = (
                node_indices.astype(cell_type) * cells_per_node
                + _take_unchecked(block.targets, rows).astype(cell_type)
                * self.bins.width
            )
            for histogram, bundle_offsets in zip(counts, bundles * len(block.copies)):
                bundle_offsets.take(node_indices, mode="wrap", out=flat_indices)
                flat_indices += rows
                flat_indices[:] = cell_offsets + _take_unchecked(
                    block.codes, flat_indices
                )
                np.add.at(histogram, flat_indices, weights)
        return counts.reshape(
            len(bundles), len(tree.due), self.n_classes, -1
        ).transpose(1, 0, 3, 2)

    def target_sums(
        self, tree: Tree, blocks: Iterable[tuple[Block, SplitMaskCache]]
    ) -> np.ndarray:
        """Compute statistics by active node, feature and bin, skipping larger siblings; see :meth:`completed`.

        The weight and target sum are packed into a complex number so both accumulate in one pass.
        """
        bins, node_ids = self.bins, self.counted(tree)
        joint_histograms = [
            np.zeros(len(node_ids) << bits, complex) for bits in bins.bundle_bits
        ]
        for block, rows, node_indices in self._members(tree, node_ids, blocks):
            stats = np.empty(len(rows), complex)
            weights = _take_unchecked(block.copies, rows)
            stats.real, stats.imag = weights, np.multiply(
                weights, _take_unchecked(block.targets, rows), dtype=float
            )
            cell_offsets = {
                bits: node_indices << bits for bits in set(bins.bundle_bits)
            }
            for histogram, codes, bits in zip(
                joint_histograms, block.codes, bins.bundle_bits
            ):
                np.add.at(
                    histogram, cell_offsets[bits] + _take_unchecked(codes, rows), stats
                )
        sums = np.zeros((len(node_ids), len(bins.cuts), bins.width), complex)
        for feature, (bundle, shift, bits) in enumerate(
            zip(bins.bundle, bins.shift, bins.bits)
        ):
            sums[:, feature, : 1 << bits] = (
                joint_histograms[bundle]
                .reshape(len(node_ids), -1, 1 << bits, 1 << shift)
                .sum(axis=(1, 3))
            )
        return np.stack([sums.real, sums.imag], axis=-1)

    def completed(
        self, tree: Tree, computed: np.ndarray, previous: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Return the histogram of each active node, plus any ``previous`` histograms that are still needed.

        Histograms missing from ``computed`` are derived by subtracting the sibling's histogram from the parent's.
        """
        (siblings, is_larger), parents = self._siblings(tree), tree.nodes["parent"]
        histograms = dict(zip(tree.due[~is_larger], computed))
        for node, sibling in zip(tree.due[is_larger], siblings[is_larger]):
            histograms[node] = previous[parents[node]] - histograms[sibling]
        return histograms | {
            parent: previous[parent]
            for parent in parents[tree.waiting[len(tree.due) :]]
        }

    def grown(self, tree: Tree, histograms: np.ndarray | dict[int, np.ndarray]) -> Tree:
        """Return a new tree with each active node split to maximize the reduction in Gini impurity or variance."""
        active_nodes = tree.due
        candidates = self._candidates(tree)
        if not self.n_classes:
            histograms = np.array(
                [
                    histograms[node][features]
                    for node, features in zip(active_nodes, candidates)
                ]
            )
        left = histograms.cumsum(axis=2, dtype=float)
        total = left[:, :1, -1:]
        right = total - left
        nodes, sums = tree.nodes.copy(), tree.sums.copy()
        sums[active_nodes] = total[:, 0, 0]
        min_weight = max(self.min_leaf_rows, self.min_leaf_share * self.weight(sums[0]))
        improvement = self._score(left) + self._score(right) - self._score(total)
        is_valid = (np.minimum(self.weight(left), self.weight(right)) >= min_weight) & (
            improvement > NOISE_TOLERANCE * self._score(total)
        )
        gains = np.where(
            is_valid, improvement / np.maximum(self.weight(total), 1), -np.inf
        ).reshape(len(active_nodes), -1)
        split_indices = np.flatnonzero(gains.max(axis=1) >= self.min_gain)
        best_candidate, best_bin = np.divmod(
            gains.argmax(axis=1)[split_indices], self.bins.width
        )

        parents = active_nodes[split_indices]
        child_ids = len(nodes) + np.arange(2 * len(split_indices))
        nodes["left"][parents], nodes["gain"][parents] = (
            child_ids[::2],
            gains.max(axis=1)[split_indices],
        )
        nodes["input"][parents], nodes["bin"][parents] = (
            candidates[split_indices, best_candidate],
            best_bin,
        )
        children = np.zeros(len(child_ids), NODE_DTYPE)
        children["parent"], children["depth"] = (
            parents.repeat(2),
            nodes["depth"][parents].repeat(2) + 1,
        )
        child_sums = np.hstack(
            [side[split_indices, best_candidate, best_bin] for side in (left, right)]
        ).reshape(-1, sums.shape[1])
        is_splittable = (children["depth"] < self.max_depth) & (
            self.weight(child_sums) >= 2 * min_weight
        )
        pending_nodes = np.append(
            tree.waiting[len(active_nodes) :], child_ids[is_splittable]
        )
        return Tree(
            tree.number,
            np.append(nodes, children),
            np.vstack([sums, child_sums]),
            pending_nodes,
        )

    def _score(self, sums: np.ndarray) -> np.ndarray:
        """Return the proxy score used to compare splits: a constant minus the node's weighted impurity."""
        totals = sums if self.n_classes else sums[..., 1:]
        return np.einsum("...i,...i", totals, totals) / np.maximum(self.weight(sums), 1)

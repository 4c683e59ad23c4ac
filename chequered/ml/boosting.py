"""Gradient boosting with squared error loss on binned examples.

Residuals are cached on the executors. Each tree level is one Spark job that aggregates residual histograms. Only the
smaller of two siblings is computed directly; the other is derived by subtracting it from the parent's histogram. With
few features, deduplication can reduce any number of rows to one small block, in which case training is a single job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator

from chequered.ml.binning import PICKLED_STORAGE_LEVEL, BinnedExamples, Bins, Block
from chequered.ml.codebooks import (
    Codebook,
    NodeLookup,
    BoostingStep,
    compute_histograms,
    recode,
    compute_residuals,
)
from chequered.ml.growth import TreeGrower, Tree
from chequered.ml.workers import prepare_worker, broadcast_function

# Launching a task costs about as much as processing MIN_TASK_ROWS rows, and takes a core from concurrent model fits.
MIN_TASK_ROWS, MAX_TASK_ROWS = 400_000, 4_000_000
# Above this many histograms, merge them on the executors before collecting to the driver.
MAX_COLLECTED_HISTOGRAMS = 64
CHECKPOINT_TREES = 50
# Caching new residuals rewrites every block, which costs more than subtracting a few trees' predictions on each pass.
RESIDUAL_UPDATE_INTERVAL = 3

# A block with residuals as its targets, and the sample weights for the current tree.
RoundState = tuple[Block, np.ndarray]
# A tree's nodes and its weighted leaf values.
TreeContribution = tuple[np.ndarray, np.ndarray]
# One tree's sample of a block: a bitmap of sampled examples, and sample counts for those with duplicates.
PackedSample = tuple[bytes, bytes]
# A partition's codebook, and its blocks with upcoming trees' samples. One record transfers to Python faster than many.
PartitionState = tuple[Codebook, list[tuple[Block, list[PackedSample]]]]


def fit_boosted_trees(
    examples: BinnedExamples, growth: TreeGrower, estimator: Estimator
) -> tuple[list[Tree], list[float]]:
    """Fit boosted trees with the parameters of ``estimator`` and return the trees and their weights.

    As in MLlib, the first tree has weight 1. For later trees, step size and minimum gain apply to twice the residual.
    """
    n_cores = examples.table.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(examples.distinct / (n_cores * MAX_TASK_ROWS))
    blocks = examples.blocks(
        min(n_cores * n_waves, math.ceil(examples.distinct / MIN_TASK_ROWS))
    )
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    if examples.n_blocks == 1:
        [trees] = blocks.map(
            partial(_boost_block, growth, estimator.getSubsamplingRate(), weights)
        ).collect()
        return trees, weights
    update_state = broadcast_function(
        blocks.context,
        partial(_update_partition_state, growth.seed, estimator.getSubsamplingRate()),
    )
    histogram_fn = broadcast_function(blocks.context, _partition_histogram)
    state = blocks.mapPartitions(partial(_init_partition_state, growth.bins))
    trees = []
    recent = []
    while (start := len(trees)) < len(weights):
        next_checkpoint = start + CHECKPOINT_TREES - start % CHECKPOINT_TREES
        tree_ids = range(
            start, min(start + RESIDUAL_UPDATE_INTERVAL, next_checkpoint, len(weights))
        )
        previous_state = state
        state = state.map(partial(update_state, recent, tree_ids)).persist(
            PICKLED_STORAGE_LEVEL
        )
        recent = []
        if start and start % CHECKPOINT_TREES == 0:
            state.checkpoint()
        for tree_id in tree_ids:
            trees.append(_grow(state, partial(histogram_fn, recent), growth, tree_id))
            recent = [*recent, _tree_contribution(growth, trees[-1], weights)]
        previous_state.unpersist()
    state.unpersist()
    return trees, weights


def _boost_block(
    growth: TreeGrower, rate: float, weights: list[float], block: Block
) -> list[Tree]:
    codebook = Codebook.of(growth.bins)
    state = (block, block.copies)
    trees = []
    for tree_id in range(len(weights)):
        state = _next_round(
            growth,
            rate,
            tree_id,
            _build_step(growth, trees[-1], weights) if trees else None,
            state,
        )
        block, sample_counts = state
        trees.append(
            _grow_from_histograms(
                partial(
                    compute_histograms,
                    codebook,
                    [block._replace(copies=sample_counts)],
                    [],
                ),
                growth,
                tree_id,
            )
        )
    return trees


def _init_partition_state(
    bins: Bins, blocks: Iterable[Block]
) -> Iterator[PartitionState]:
    if blocks := list(blocks):
        codebook, blocks = recode(bins, blocks)
        yield codebook, [(block, []) for block in blocks]


def _update_partition_state(
    seed: int,
    rate: float,
    recent: list[TreeContribution],
    numbers: range,
    share: PartitionState,
) -> PartitionState:
    """Update a partition's residuals with the ``recent`` trees and precompute samples for the trees in ``numbers``."""
    prepare_worker()
    codebook, blocks = share
    steps = _build_steps(codebook, recent)
    updated_blocks = []
    for block, _ in blocks:
        duplicate_indices = np.flatnonzero(block.copies > 1)
        samples = (_sample_weights(block, seed, rate, tree_id) for tree_id in numbers)
        packed = [
            (np.packbits(sample > 0).tobytes(), sample[duplicate_indices].tobytes())
            for sample in samples
        ]
        updated_blocks.append(
            (
                block._replace(
                    targets=_downcast_residuals(
                        compute_residuals(block.codes, block.targets, steps)
                    )
                ),
                packed,
            )
        )
    return codebook, updated_blocks


def _tree_contribution(
    growth: TreeGrower, tree: Tree, weights: list[float]
) -> TreeContribution:
    weight = 2 * weights[tree.number] if tree.number else 1.0
    return tree.nodes, np.rint(weight * growth.means(tree))[tree.nodes["left"] == 0]


def _build_steps(
    codebook: Codebook, contributions: list[TreeContribution]
) -> list[BoostingStep]:
    return [
        (NodeLookup(codebook, nodes, np.flatnonzero(nodes["left"] == 0)), leaf_values)
        for nodes, leaf_values in contributions
    ]


def _build_step(growth: TreeGrower, tree: Tree, weights: list[float]) -> BoostingStep:
    return _build_steps(
        Codebook.of(growth.bins), [_tree_contribution(growth, tree, weights)]
    )[0]


def _next_round(
    growth: TreeGrower,
    rate: float,
    number: int,
    previous_step: BoostingStep | None,
    state: RoundState,
) -> RoundState:
    prepare_worker()
    block, _ = state
    if previous_step:
        block = block._replace(
            targets=_downcast_residuals(
                compute_residuals(block.codes, block.targets, [previous_step])
            )
        )
    return block, _sample_weights(block, growth.seed, rate, number)


def _sample_weights(block: Block, seed: int, rate: float, number: int) -> np.ndarray:
    return (
        block.draw((seed, number), rate, bootstrap=False) if rate < 1 else block.copies
    )


def _downcast_residuals(residuals: np.ndarray) -> np.ndarray:
    """Downcast integer-valued residuals to int32 if they fit, which they do with about a million examples or more."""
    return (
        residuals.astype(np.int32)
        if max(-residuals.min(), residuals.max()) < 2**31
        else residuals
    )


def _grow(
    state: RDD[PartitionState],
    histogram: Callable[..., np.ndarray],
    growth: TreeGrower,
    number: int,
) -> Tree:
    reduce_fn = (
        RDD.reduce
        if state.getNumPartitions() <= MAX_COLLECTED_HISTOGRAMS
        else RDD.treeReduce
    )
    return _grow_from_histograms(
        lambda nodes, wanted: reduce_fn(
            state.map(partial(histogram, nodes, wanted)), np.add
        ),
        growth,
        number,
    )


def _grow_from_histograms(
    count: Callable[[np.ndarray, np.ndarray], np.ndarray],
    growth: TreeGrower,
    number: int,
) -> Tree:
    growth = replace(growth, min_gain=growth.min_gain / 4) if number else growth
    valid_bins = np.array(
        [np.arange(growth.bins.width) <= len(cuts) for cuts in growth.bins.cuts]
    )
    tree, histograms = growth.plant(number), {}
    while len(tree.waiting):
        node_ids = growth.counted(tree)
        sums = np.zeros((len(node_ids), *valid_bins.shape), complex)
        sums[:, valid_bins] = count(tree.nodes, node_ids)
        histograms = growth.completed(
            tree, np.stack([sums.real, sums.imag], axis=-1), histograms
        )
        tree = growth.grown(tree, histograms)
    return tree


def _partition_histogram(
    recent: list[TreeContribution],
    nodes: np.ndarray,
    wanted: np.ndarray,
    share: PartitionState,
) -> np.ndarray:
    prepare_worker()
    codebook, blocks = share
    sampled_blocks = (
        _apply_sample(block, *samples[len(recent)]) for block, samples in blocks
    )
    return compute_histograms(
        codebook, sampled_blocks, _build_steps(codebook, recent), nodes, wanted
    )


def _apply_sample(block: Block, bitmap: bytes, duplicate_counts: bytes) -> Block:
    sample_counts = np.unpackbits(
        np.frombuffer(bitmap, np.uint8), count=len(block.copies)
    ).astype(block.copies.dtype)
    sample_counts[np.flatnonzero(block.copies > 1)] = np.frombuffer(
        duplicate_counts, sample_counts.dtype
    )
    return block._replace(copies=sample_counts)

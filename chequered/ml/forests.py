"""Random forests on binned examples. Each tree samples from all rows, and one Spark job grows every tree by a level.

Each task computes histograms for a group of trees over one partition. A shuffle aggregates them by tree and selects the
splits, so only trees are collected to the driver. Samples are regenerated from their seeds and never stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Estimator

from chequered.ml.binning import PICKLED_STORAGE_LEVEL, BinnedExamples, Block
from chequered.ml.growth import TreeGrower, Tree
from chequered.ml.routing import SplitMaskCache
from chequered.ml.workers import prepare_worker

# Each partition shuffles one histogram per tree, so keep partitions large and parallelize across trees instead.
PARTITION_ROWS = 2_000_000
MAX_TASK_TREES = 25
TASKS_PER_CORE = 2


def grow_forest(
    examples: BinnedExamples, growth: TreeGrower, estimator: Estimator
) -> list[Tree]:
    """Fit a random forest with the parameters of ``estimator`` and return its trees."""
    partitions = examples.blocks(math.ceil(examples.distinct / PARTITION_ROWS)).glom()
    partitions.persist(PICKLED_STORAGE_LEVEL).count()
    count_type = np.promote_types(np.min_scalar_type(2 * examples.count), np.uint32)
    sampling = estimator.getSubsamplingRate(), estimator.getBootstrap()
    trees = [growth.plant(tree_id) for tree_id in range(estimator.getNumTrees())]
    min_groups = math.ceil(
        TASKS_PER_CORE
        * partitions.context.defaultParallelism
        / partitions.getNumPartitions()
    )
    histograms_rdd = None
    n_groups = min(max(math.ceil(len(trees) / MAX_TASK_TREES), min_groups), len(trees))
    while active_trees := [tree for tree in trees if len(tree.waiting)]:
        broadcast_trees = partitions.context.broadcast(
            {tree.number: tree for tree in active_trees}
        )
        previous_rdd = histograms_rdd
        histograms_rdd = _histograms(
            partitions, broadcast_trees, n_groups, growth, sampling, count_type
        )
        if not growth.n_classes:
            joined_rdd = (
                histograms_rdd.mapValues(lambda computed: (computed, {}))
                if previous_rdd is None
                else histograms_rdd.join(previous_rdd)
            )
            histograms_rdd = joined_rdd.map(
                partial(_complete_histograms, growth, broadcast_trees),
                preservesPartitioning=True,
            )
            histograms_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        for tree in histograms_rdd.map(
            partial(_grow_tree, growth, broadcast_trees)
        ).collect():
            trees[tree.number] = tree
        broadcast_trees.unpersist()
        if previous_rdd is not None:
            previous_rdd.unpersist()
    histograms_rdd.unpersist()
    partitions.unpersist()
    return trees


def _complete_histograms(
    growth: TreeGrower, shared: Broadcast[dict[int, Tree]], sums: tuple[int, tuple]
) -> tuple[int, dict]:
    tree_id, (computed, previous) = sums
    return tree_id, growth.completed(shared.value[tree_id], computed, previous)


def _grow_tree(
    growth: TreeGrower,
    shared: Broadcast[dict[int, Tree]],
    sums: tuple[int, np.ndarray | dict],
) -> Tree:
    prepare_worker()
    tree_id, histograms = sums
    return growth.grown(shared.value[tree_id], histograms)


def _histograms(
    partitions: RDD[list[Block]],
    shared: Broadcast[dict[int, Tree]],
    n_groups: int,
    growth: TreeGrower,
    sampling: tuple[float, bool],
    count_type: np.dtype,
) -> RDD[tuple[int, np.ndarray]]:
    """Aggregate the histograms of each tree's active nodes across all partitions, keyed by tree ID."""

    def compute_partial_histograms(
        task: tuple[list[Block], int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        prepare_worker()
        blocks, group = task
        mask_caches = [SplitMaskCache(growth.bins, block.codes) for block in blocks]
        for tree in (
            tree
            for tree_id, tree in shared.value.items()
            if tree_id % n_groups == group
        ):
            sampled_blocks = (
                block._replace(copies=block.draw((growth.seed, tree.number), *sampling))
                for block in blocks
            )
            if growth.n_classes:
                yield tree.number, growth.class_counts(
                    tree, zip(sampled_blocks, mask_caches)
                ).astype(count_type, order="C")
            else:
                yield tree.number, growth.target_sums(
                    tree, zip(sampled_blocks, mask_caches)
                )

    groups_rdd = partitions.context.parallelize(list(range(n_groups)), n_groups)
    return (
        partitions.cartesian(groups_rdd)
        .flatMap(compute_partial_histograms)
        .reduceByKey(np.add, n_groups)
    )

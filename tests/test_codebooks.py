"""Tests that boosting on compressed bin codes builds identical trees with less memory. All data is synthetic."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from chequered.ml import boosting
from chequered.ml.binning import BUNDLE_BITS, Bins, Block
from chequered.ml.growth import TreeGrower
from chequered.ml.kinds import ModelSpec
from chequered.ml.routing import SplitMaskCache, Route
from chequered.workspace import get_shared_dir


def make_synthetic_examples(spark, n_rows, n_bins=32, max_copies=3):
    """Build three blocks with correlated and independent numeric features, a constant feature and one-hot flags."""
    thresholds = [np.arange(n - 1) + 0.5 for n in [n_bins] * 12 + [1] + [2] * 15]
    rng = np.random.default_rng(0)
    bins = Bins(thresholds, BUNDLE_BITS)
    blocks = []
    for block_id in range(3):
        latent_factors, team = rng.integers(n_bins - 1, size=(3, n_rows)), rng.integers(
            15, size=n_rows
        )
        numeric_features = latent_factors.repeat(4, axis=0) + rng.integers(
            2, size=(12, n_rows)
        )
        codes = bins.encode(
            [
                *numeric_features,
                np.zeros(n_rows),
                *(team == team_id for team_id in range(15)),
            ]
        ).T.copy()
        targets = np.rint(
            100
            * (
                latent_factors.sum(axis=0) / n_bins * 32
                + team
                + rng.normal(size=n_rows)
            )
        )
        copies = np.where(rng.random(n_rows) < 0.02, max_copies, 1).astype(
            np.min_scalar_type(max_copies)
        )
        blocks.append(Block(block_id, codes, targets, copies))
    metadata = {"distinct": 3 * n_rows, "n_blocks": 3, "n_classes": 0, "unit": 1.0}
    blocks_rdd = spark.sparkContext.parallelize(
        [blocks[:2], [], blocks[2:]], 3
    ).flatMap(list)
    return blocks, SimpleNamespace(
        table=spark.range(0), bins=bins, blocks=lambda _: blocks_rdd, **metadata
    )


def boosted(examples, **params):
    estimator = ModelSpec(overrides=params).estimator()
    grower = TreeGrower.of(estimator, examples)
    return grower, *boosting.fit_boosted_trees(examples, grower, estimator)


def reference_boosting(blocks, grower, weights):
    mask_caches = [SplitMaskCache(grower.bins, block.codes) for block in blocks]
    for tree_index, weight in enumerate(weights):
        sampled_blocks = [
            block._replace(copies=block.draw((grower.seed, tree_index), 0.8, False))
            for block in blocks
        ]
        tree, histograms = grower.plant(tree_index), {}
        while len(tree.waiting):
            histograms = grower.completed(
                tree,
                grower.target_sums(tree, zip(sampled_blocks, mask_caches)),
                histograms,
            )
            tree = grower.grown(tree, histograms)
        yield tree
        leaves = np.flatnonzero(tree.nodes["left"] == 0)
        leaf_values = np.rint((2 * weight if tree_index else 1) * grower.means(tree))[
            leaves
        ]
        leaf_ids = map(Route(grower.bins, tree.nodes, leaves).places, mask_caches)
        blocks = [
            block._replace(targets=block.targets - leaf_values[ids - 1])
            for block, ids in zip(blocks, leaf_ids)
        ]


@pytest.mark.parametrize(
    ("n_trees", "depth", "n_bins", "most_copies"),
    [(9, 3, 32, 3), (2, 11, 32, 300), (2, 4, 256, 3), (2, 2, 3000, 3)],
)
def test_compressed_codes_produce_identical_trees(
    spark, monkeypatch, n_trees, depth, n_bins, most_copies
):
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 7)
    get_shared_dir(spark)
    blocks, examples = make_synthetic_examples(spark, 3001, n_bins, most_copies)
    grower, trees, weights = boosted(examples, n_estimators=n_trees, max_depth=depth)
    for tree, expected in zip(
        trees, reference_boosting(blocks, grower, weights), strict=True
    ):
        assert tree.nodes.tolist() == expected.nodes.tolist()
        assert tree.sums.tolist() == expected.sums.tolist()


def test_boosting_caches_one_compact_record_per_task_and_reuses_it_across_trees(
    spark, monkeypatch
):
    record_sizes_by_rdd = {}
    original_grow = boosting._grow

    def grow_spy(state_rdd, *args):
        record_sizes_by_rdd[state_rdd.id()] = state_rdd.map(
            lambda record: len(cloudpickle.dumps(record))
        ).collect()
        return original_grow(state_rdd, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    _, examples = make_synthetic_examples(spark, 30_000)
    boosted(examples, n_estimators=6, max_depth=1)
    assert [len(sizes) for sizes in record_sizes_by_rdd.values()] == [2, 2]
    assert sum(record_sizes_by_rdd[max(record_sizes_by_rdd)]) < 17 * examples.distinct

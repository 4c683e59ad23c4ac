"""Tests for the optimizations that let tree ensembles scale to large tables. All data is synthetic."""

import gc
from dataclasses import replace

import numpy as np
import pytest

from chequered.ml import binning, boosting, forests, kinds, trees
from chequered.ml.binning import BinnedExamples, Bins, Block
from chequered.ml.growth import TreeGrower
from chequered.ml.kinds import ModelSpec
from chequered.ml.routing import SplitMaskCache, Route
from tests.comparison import values

NUM_ROWS = 5003
FEATURE_COLUMNS = ["a", "b"]


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a training DataFrame and lower the size threshold to force the binned, large-table path."""
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    label_expr = "double(id % 23 + id % 7 * (id % 3)) pos_num"
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id % 23 a", "id % 7 b", label_expr
    )


def train_classifier(depth):
    rng = np.random.default_rng(0)
    columns = [
        rng.integers(cardinality, size=NUM_ROWS)
        for cardinality in (32, 2, 20, 1, 32, 7)
    ]
    bins = Bins([np.arange(column.max()) + 0.5 for column in columns], 0)
    block = Block(
        0,
        bins.encode(columns).T.copy(),
        (columns[0] + columns[4]) % 9.0,
        rng.integers(3, size=NUM_ROWS),
    )
    grower = TreeGrower(bins, False, 9, 1, 3, depth, 1, 0.0, 0.0)
    tree = grower.plant(0)
    while len(tree.waiting):
        tree = grower.grown(
            tree,
            grower.class_counts(tree, [(block, SplitMaskCache(bins, block.codes))]),
        )
    return columns, block, grower, tree


@pytest.mark.parametrize(("depth", "bundle_bits"), [(1, 0), (5, 10), (20, 0), (20, 10)])
def test_routing_matches_tree_traversal(depth, bundle_bits):
    columns, _, grower, tree = train_classifier(depth)
    bins = Bins(grower.bins.cuts, bundle_bits)
    target_leaves = np.flatnonzero(tree.nodes["left"] == 0)[1:]

    def find_leaf_index(row_idx):
        node_id = 0
        while (node := tree.nodes[node_id])["left"]:
            node_id = node["left"] + (columns[node["input"]][row_idx] > node["bin"])
        return (
            target_leaves.searchsorted(node_id) + 1 if node_id in target_leaves else 0
        )

    leaf_indices = Route(bins, tree.nodes, target_leaves).places(
        SplitMaskCache(bins, bins.encode(columns).T)
    )
    assert leaf_indices.tolist() == [
        find_leaf_index(row_idx) for row_idx in range(NUM_ROWS)
    ]


def test_gc_skips_frozen_library_objects_after_boosting_task(spark):
    _, block, grower, _ = train_classifier(1)

    def count_gc_objects(state):
        boosting._next_round(grower, 0.8, 0, None, state)
        return len(gc.get_objects()), gc.get_freeze_count()

    [(tracked, frozen)] = (
        spark.sparkContext.parallelize([(block, block.copies)], 1)
        .map(count_gc_objects)
        .collect()
    )
    assert tracked < frozen


def test_forest_unpacks_blocks_once(spark, rows, monkeypatch):
    unpack_count = spark.sparkContext.accumulator(0)
    original_blocks = BinnedExamples.blocks
    monkeypatch.setattr(
        BinnedExamples,
        "blocks",
        lambda *args: original_blocks(*args).map(
            lambda block: unpack_count.add(1) or block
        ),
    )
    ModelSpec(kinds.FOREST, {"n_estimators": 2, "max_depth": 2}).fit(
        rows, FEATURE_COLUMNS
    )
    assert unpack_count.value == 1


@pytest.fixture
def boosting_layouts(monkeypatch):
    """Record the block RDD's storage level and partition count for each boosted tree grown with Spark jobs."""
    layouts, original_grow = [], boosting._grow

    def spy_grow(state_rdd, *args):
        layouts.append((state_rdd.getStorageLevel(), state_rdd.getNumPartitions()))
        return original_grow(state_rdd, *args)

    monkeypatch.setattr(binning, "MIN_BLOCK_ROWS", 50)
    monkeypatch.setattr(boosting, "_grow", spy_grow)
    return layouts


def test_boosting_does_not_serialize_cached_blocks_twice(rows, boosting_layouts):
    ModelSpec(kinds.LEAF_LIMITED, {"n_estimators": 1}).fit(rows, FEATURE_COLUMNS)
    [(storage_level, _)] = boosting_layouts
    assert storage_level.deserialized and storage_level.useDisk


def test_boosting_task_count_respects_min_rows_per_task(
    spark, rows, boosting_layouts, monkeypatch
):
    spec = ModelSpec(kinds.DEFAULT, {"n_estimators": 2, "max_depth": 3})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    expected = values(
        spec.fit(rows, FEATURE_COLUMNS).predict(rows), "prediction", *FEATURE_COLUMNS
    )
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 10)
    assert (
        values(
            spec.fit(rows, FEATURE_COLUMNS).predict(rows),
            "prediction",
            *FEATURE_COLUMNS,
        )
        == expected
    )
    assert [num_tasks for _, num_tasks in boosting_layouts] == [1, 1, 4, 4]


@pytest.mark.parametrize(
    ("residual", "width"), [(2.0**31 - 1, 4), (2.0**31, 8), (-(2.0**31) - 1, 8)]
)
def test_residuals_are_downcast_only_when_sums_stay_exact(residual, width):
    bins = Bins([np.array([0.5])], 10)
    grower = TreeGrower(bins, True, 0, 1, 1, 1, 1, 0.0, 0.0)
    codes = bins.encode([np.arange(2)]).T
    block = Block(0, codes, np.array([residual, 1.0]), np.array([200, 1], np.uint8))
    block, _ = boosting._next_round(
        grower,
        1.0,
        1,
        boosting._build_step(grower, grower.plant(0), [1.0]),
        (block, None),
    )
    assert block.targets.itemsize == width
    sums = grower.target_sums(grower.plant(1), [(block, SplitMaskCache(bins, codes))])
    assert sums.tolist() == [[[[200, 200 * residual], [1, 1]]]]


def test_class_labels_use_one_byte_and_counts_are_exact(rows):
    examples = binning.bin_examples(
        rows.selectExpr("double(a) a", "pos_num label"), NUM_ROWS, 32, 35
    )
    grower = TreeGrower(examples.bins, False, 35, 1, 1, 1, 1, 0.0, 0.0)
    blocks = examples.blocks(1).collect()
    expected = np.zeros((32, 35))
    for a, _, label in rows.collect():
        expected[a, int(label)] += 1
    counts = grower.class_counts(
        grower.plant(0),
        [(block, SplitMaskCache(grower.bins, block.codes)) for block in blocks],
    )
    assert {block.targets.itemsize for block in blocks} == {1}
    assert (counts == expected).all()


def test_forest_does_not_serialize_cached_blocks_twice(rows, monkeypatch):
    storage_levels = []
    original_histograms = forests._histograms

    def spy_histograms(blocks_rdd, *args):
        storage_levels.append(blocks_rdd.getStorageLevel())
        return original_histograms(blocks_rdd, *args)

    monkeypatch.setattr(forests, "_histograms", spy_histograms)
    ModelSpec(kinds.CLASSIFIER, {"n_estimators": 2, "max_depth": 1}).fit(
        rows, FEATURE_COLUMNS
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ]


def test_single_block_boosting_matches_mllib_without_per_level_jobs(
    spark, rows, monkeypatch
):
    spec = ModelSpec(kinds.BOOSTED, {"n_estimators": 3, "max_depth": 2})
    sc = spark.sparkContext

    def count_training_jobs(n_trees):
        last_job_id = max(sc.statusTracker().getJobIdsForGroup())
        ModelSpec(kinds.DEFAULT, {"n_estimators": n_trees}).fit(rows, FEATURE_COLUMNS)
        return max(sc.statusTracker().getJobIdsForGroup()) - last_job_id

    binned_predictions = values(
        spec.fit(rows, FEATURE_COLUMNS).predict(rows), "prediction", *FEATURE_COLUMNS
    )
    assert count_training_jobs(60) < 60
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", NUM_ROWS)
    assert binned_predictions == pytest.approx(
        values(
            spec.fit(rows, FEATURE_COLUMNS).predict(rows),
            "prediction",
            *FEATURE_COLUMNS,
        ),
        abs=1e-7,
    )


@pytest.mark.parametrize("label", ["pos_num", "3.0D"])
def test_binned_classifier_batch_scoring_matches_mllib_exactly(
    rows, table, monkeypatch, label
):
    spec = ModelSpec(kinds.CLASSIFIER, {"n_estimators": 5, "max_depth": 3})
    model = spec.fit(
        rows.selectExpr(*FEATURE_COLUMNS, f"{label} pos_num"), FEATURE_COLUMNS
    )
    feature_values = [i / 2 for i in range(-1, 47)] + [np.nan, np.inf, -np.inf]
    test_df = table(
        "a double, b double", *((a, b) for a in feature_values for b in feature_values)
    )
    expected = values(
        replace(model, votes=None).predict(test_df), "probabilities", *FEATURE_COLUMNS
    )
    monkeypatch.setattr(
        model.ensemble,
        "transform",
        lambda _: pytest.fail("The rows were scored one by one"),
    )
    assert values(model.predict(test_df), "probabilities", *FEATURE_COLUMNS) == expected

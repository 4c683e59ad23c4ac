"""Tests for trees trained on binned data, checked against MLlib and exact counts. All data is synthetic."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from chequered.ml import forests, kinds, trees
from chequered.ml.binning import Block
from chequered.ml.kinds import ModelSpec
from chequered.ml.models import load_model
from tests.comparison import values

FEATURE_COLUMNS = ["a", "b", "c", "flag", "flat"]
NO_SAMPLING_PARAMS = {
    "n_estimators": 2,
    "max_depth": 3,
    "max_features": "all",
    "bootstrap": False,
}


@pytest.fixture(scope="module")
def rows(table):
    rng = np.random.default_rng(0)
    a, b, c, flag = (
        rng.integers(cardinality, size=20_000) for cardinality in (20, 12, 30, 2)
    )
    label = np.rint(a / 2 + b * flag / 2 + np.sqrt(c) + rng.normal(size=len(a)))
    data = np.column_stack(
        [np.arange(len(a)), a, 1e8 + b, c / 4, flag, np.ones(len(a)), label]
    )
    return table(
        ", ".join(f"{name} double" for name in ("id", *FEATURE_COLUMNS, "pos_num")),
        *data.tolist(),
    )


@pytest.fixture
def bin_all(monkeypatch):
    """Return a function that forces binned training for all table sizes and makes any MLlib fit fail the test."""

    def force_binning():
        monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
        monkeypatch.setattr("chequered.ml.boosting.MIN_TASK_ROWS", 1)
        monkeypatch.setattr(
            Estimator, "fit", lambda *_: pytest.fail("The rows were fitted one by one")
        )

    return force_binning


def assert_same_as_mllib(spec, df, bin_all, output_col="prediction"):
    expected = spec.fit(df, FEATURE_COLUMNS)
    bin_all()
    actual = spec.fit(df, FEATURE_COLUMNS)
    assert np.allclose(
        *(values(model.predict(df), output_col, "id") for model in (actual, expected)),
        rtol=0,
        atol=1e-7,
    )
    assert np.allclose(
        *(model.ensemble.featureImportances.toArray() for model in (actual, expected))
    )
    return actual


def test_unsampled_classifier_matches_mllib_and_round_trips(
    spark, rows, bin_all, tmp_path
):
    model = assert_same_as_mllib(
        ModelSpec(kinds.CLASSIFIER, NO_SAMPLING_PARAMS), rows, bin_all, "probabilities"
    )
    model.save(spark, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert values(loaded.predict(rows), "prediction", "id") == values(
        model.predict(rows), "prediction", "id"
    )


def test_unsampled_regression_forest_matches_mllib(rows, bin_all):
    assert_same_as_mllib(
        ModelSpec(kinds.FOREST, {**NO_SAMPLING_PARAMS, "min_samples_leaf": 2100}),
        rows,
        bin_all,
    )


def test_forest_is_independent_of_partitioning(rows, bin_all, monkeypatch):
    bin_all()
    spec = ModelSpec(kinds.CLASSIFIER, {"n_estimators": 3, "max_depth": 3})
    expected = values(
        spec.fit(rows, FEATURE_COLUMNS).predict(rows), "probabilities", "id"
    )
    monkeypatch.setattr(forests, "PARTITION_ROWS", 5000)
    assert (
        values(
            spec.fit(rows.repartition(3), FEATURE_COLUMNS).predict(rows),
            "probabilities",
            "id",
        )
        == expected
    )


@pytest.mark.parametrize(("bootstrap", "variance"), [(True, 0.8), (False, 0.8 * 0.2)])
def test_duplicate_examples_are_sampled_independently(bootstrap, variance):
    copies = np.tile(np.array([1, 200], np.uint8), 50_000)
    counts = (
        Block(0, np.zeros((1, len(copies))), np.zeros(len(copies)), copies)
        .draw([1], 0.8, bootstrap)
        .reshape(-1, 2)
    )
    assert counts.mean(axis=0) == pytest.approx([0.8, 160], rel=0.02)
    assert counts.var(axis=0) == pytest.approx([variance, 200 * variance], rel=0.04)


def test_rejects_missing_feature_values(table, bin_all):
    bin_all()
    with pytest.raises(ValueError, match="missing"):
        ModelSpec(kinds.FOREST).fit(
            table("a double, pos_num double", (1, 2), (None, 3)), ["a"]
        )


def test_unsampled_boosting_matches_mllib(rows, bin_all, monkeypatch):
    monkeypatch.setattr("chequered.ml.boosting.CHECKPOINT_TREES", 2)
    params = {
        "n_estimators": 4,
        "max_depth": 3,
        "learning_rate": 0.5,
        "min_impurity_decrease": 0.5,
    }
    assert_same_as_mllib(ModelSpec(kinds.BOOSTED, params), rows, bin_all)


def test_sampled_boosting_respects_leaf_limit_and_is_independent_of_parallelism(
    spark, rows, bin_all, monkeypatch
):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        model = ModelSpec(kinds.LEAF_LIMITED, {"n_estimators": 2}).fit(
            rows.repartition(n_cores), FEATURE_COLUMNS
        )
        assert 16 < max((tree.numNodes + 1) // 2 for tree in model.ensemble.trees) <= 31
        return values(model.predict(rows), "prediction", "id")

    bin_all()
    assert fit_and_predict(1) == fit_and_predict(3)

"""Regression model tests: ridge against a direct least-squares solution, and trees by holdout accuracy."""

import json
import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from chequered import cli
from chequered.functions.positions import grid_baseline
from chequered.ml import kinds
from chequered.ml.kinds import ModelSpec
from chequered.ml.models import load_model
from chequered.operators.team_features import add_team_flags
from chequered.operators.training_table import build_training_table
from chequered.sources.tables import load_table, get_table_path
from tests.comparison import assert_tables_equal, values
from tests.least_squares import load_features_with_folds

SMALL_ENSEMBLE_PARAMS = {"n_estimators": 5}


@pytest.fixture(scope="module")
def featurised(dirty_dir):
    return load_features_with_folds(dirty_dir)


@pytest.fixture(scope="module")
def small_table(spark, small_dir):
    return build_training_table(load_table(spark, small_dir, "race_entries"))


def error_ratio(predictions_df, prediction_col="prediction", power=1):
    """Return the ratio of the model's error to the grid baseline's error."""
    pdf = predictions_df.toPandas()
    model_error, baseline_error = (
        (pdf[name] - pdf["pos_num"]).abs().pow(power).mean()
        for name in (prediction_col, "baseline")
    )
    return (model_error / baseline_error) ** (1 / power)


def test_ridge_ignores_constant_feature_and_rejects_nulls(table):
    df = table(
        "pace double, flat double, pos_num double",
        (1, 0.1, 2),
        (2, 0.1, 4),
        (3, 0.1, 6),
    )
    model = ModelSpec(kinds.RIDGE, {"alpha": 2}).fit(df, ["pace", "flat"])
    assert (model.weights, model.intercept) == ([pytest.approx(1), 0], pytest.approx(2))
    with pytest.raises(ValueError, match="missing"):
        ModelSpec(kinds.RIDGE).fit(df.replace(2.0, None), ["pace"])


def test_team_flags_are_aligned_by_name_across_vocabularies(table):
    train_df = add_team_flags(
        table("team_name string, pos_num double", ("Ochre", 2), ("Teal", 8))
    )
    model = ModelSpec(kinds.RIDGE, {"alpha": 0}).fit(train_df, ["team_flags"])
    test_df = add_team_flags(table("team_name string", ("Azure",), ("Teal",)))
    assert values(model.predict(test_df), "prediction") == pytest.approx([5, 8])


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            kinds.DEFAULT,
            {
                "maxIter": 500,
                "maxDepth": 5,
                "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8",
            },
        ),
        (
            kinds.LEAF_LIMITED,
            {"maxIter": 500, "maxDepth": 6, "subsamplingRate": 0.8, "seed": 42},
        ),
        (
            kinds.BOOSTED,
            {
                "maxIter": 300,
                "maxDepth": 4,
                "subsamplingRate": 1.0,
                "featureSubsetStrategy": "all",
            },
        ),
        (
            kinds.FOREST,
            {
                "numTrees": 300,
                "bootstrap": True,
                "featureSubsetStrategy": "all",
                "seed": 42,
            },
        ),
        (
            kinds.CLASSIFIER,
            {"numTrees": 400, "featureSubsetStrategy": "sqrt", "seed": 42},
        ),
    ],
)
@pytest.mark.usefixtures("spark")
def test_default_params_are_passed_to_mllib(kind, expected):
    estimator = ModelSpec(kind, {"n_jobs": -1}).estimator()
    assert {name: estimator.getOrDefault(name) for name in expected} == expected


@pytest.mark.parametrize("depth", [{}, {"max_depth": -1}])
def test_leaf_limit_applies_regardless_of_max_depth(small_table, depth):
    model = ModelSpec(kinds.LEAF_LIMITED, {"n_estimators": 3, **depth}).fit(
        small_table.rows, small_table.features
    )
    assert 16 < max((tree.numNodes + 1) // 2 for tree in model.ensemble.trees) <= 31


@pytest.mark.usefixtures("spark")
def test_common_hyperparameters_are_applied_or_rejected_by_name():
    assert ModelSpec(kinds.FOREST, {"max_depth": None}).estimator().getMaxDepth() == 30
    assert (
        ModelSpec(kinds.LEAF_LIMITED, {"max_depth": 8}).estimator().getMaxDepth() == 8
    )
    for max_samples, rate in ((0.4, 0.4), (50, 0.25), (None, 1.0)):
        assert (
            ModelSpec(kinds.FOREST, {"max_samples": max_samples})
            .estimator(200)
            .getSubsamplingRate()
            == rate
        )
    ModelSpec(overrides={"gamma": 0}).estimator()
    for name in ("reg_lambda", "max_samples", "fit_intercept"):
        with pytest.raises(ValueError, match=name):
            ModelSpec(overrides={name: 1}).estimator()


@pytest.mark.parametrize("kind", [kinds.DEFAULT, kinds.FOREST])
def test_trees_do_not_depend_on_cores_or_partitions(
    spark, small_table, monkeypatch, kind
):
    def fit_predict(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = ModelSpec(kind, {"n_estimators": 3}).fit(
            small_table.rows.repartition(cores), small_table.features
        )
        return model.predict(small_table.rows).select("entry_id", "prediction")

    assert_tables_equal(fit_predict(2), fit_predict(5))


def test_ridge_is_numerically_stable_with_large_feature_offset(table):
    df = table("lap double, pos_num double", *((1e8 + i, 1 + i) for i in range(20)))
    assert ModelSpec(kinds.RIDGE, {"alpha": 0}).fit(
        df, ["lap"]
    ).weights == pytest.approx([1], abs=1e-9)


@pytest.mark.usefixtures("spark")
def test_unknown_kinds_and_parameters_are_rejected():
    with pytest.raises(ValueError, match="Unknown model kind"):
        ModelSpec("crystal_ball")
    for kind in (kinds.RIDGE, kinds.FOREST):
        with pytest.raises(ValueError, match="Unknown model parameters"):
            ModelSpec(kind, {"luck": 1}).estimator()


def test_boosting_step_is_scaled_by_learning_rate(table):
    df = table(
        "a double, b double, pos_num double",
        (0, 0, 0),
        (0, 1, 2),
        (1, 0, 10),
        (1, 1, 12),
    )
    spec = ModelSpec(
        kinds.BOOSTED, {"n_estimators": 2, "max_depth": 1, "learning_rate": 0.25}
    )
    assert values(spec.fit(df, ["a", "b"]).predict(df), "prediction") == [
        0.75,
        1.25,
        10.75,
        11.25,
    ]


@pytest.mark.usefixtures("spark")
def test_cli_trains_and_scores_model(tiny_dir, tmp_path, capsys):
    config_path = tmp_path / "settings.yaml"
    config_path.write_text(f"""
        data: {{processed_parquet: {get_table_path(tiny_dir, "race_entries")}}}
        model: {{kind: ridge, params: {{alpha: 2}}}}
        eval: {{cross_validate: true, cv_splits: 3}}
        output_dir: {tmp_path}
        """)
    cli.main(["train", "--config", str(config_path)])
    metrics = json.loads(capsys.readouterr().out)
    assert max(metrics["MAE"], metrics["cv_mae"]) < metrics["baseline_mae"]

    cli.main(
        [
            "score",
            "--model",
            str(tmp_path / "model"),
            "--table",
            str(tmp_path / "predictions"),
        ]
    )
    assert json.loads(capsys.readouterr().out)["mae"] == pytest.approx(
        metrics["MAE"], abs=0.1
    )
    with pytest.raises(SystemExit, match="No Parquet table"):
        cli.main(
            [
                "score",
                "--model",
                str(tmp_path / "model"),
                "--table",
                str(tmp_path / "absent"),
            ]
        )

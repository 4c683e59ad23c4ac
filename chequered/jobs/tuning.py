"""Tune model hyperparameters by cross-validation on the training seasons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from chequered.functions.positions import round_to_position
from chequered.jobs.settings import TrainingSettings
from chequered.jobs.training import TrainingRun, load_training_table, train_on_table
from chequered.ml.kinds import RIDGE, ModelSpec
from chequered.ml.models import ModelInputs
from chequered.ml.ridge import predict_by_fold, fit_ridge_grid
from chequered.ml.validation import fold_errors
from chequered.operators.folds import FOLD, with_folds
from chequered.operators.splits import get_train_test
from chequered.schemas import LABEL
from chequered.workspace import map_concurrently, materialize_columnar

log = logging.getLogger(__name__)

COMPARISON_DECIMALS = 9


class Trial(NamedTuple):
    """A hyperparameter combination, its cross-validated MAE, and whether it was selected."""

    params: dict[str, object]
    cv_mae: float
    chosen: bool


def tune_model(
    spark: SparkSession, settings: TrainingSettings
) -> tuple[list[Trial], TrainingRun]:
    """Run a grid search over ``settings.grid``, then train, evaluate and save the best model as in a training run.

    All trials share the same features and folds, which contain only training rows. Ties are broken in favour
    of the first combination in the grid.
    """
    combinations = [
        dict(zip(settings.grid, values)) for values in product(*settings.grid.values())
    ]
    specs = [
        ModelSpec(settings.model.kind, {**settings.model.overrides, **params})
        for params in combinations
    ]
    if not specs:
        raise ValueError("Every parameter of the grid needs at least one value")
    table = load_training_table(spark, settings)
    if "meeting_key" not in table.rows.columns:
        raise ValueError(
            "Tuning needs a meeting_key, to keep each race weekend in one fold"
        )
    train_df, _ = get_train_test(table.split(settings.test_year))
    cv_df = materialize_columnar(
        with_folds(train_df, settings.folds).select(FOLD, LABEL, *table.features)
    )

    def compute_cv_mae(spec: ModelSpec) -> float:
        return fold_errors(cv_df, table.features, spec, settings.folds).first()[
            "cv_mae"
        ]

    if settings.model.kind == RIDGE:
        cv_maes = _cross_validate_ridge(cv_df, table.features, specs, settings.folds)
    else:
        cv_maes = map_concurrently(spark, compute_cv_mae, specs)
    best_index = min(
        range(len(specs)), key=lambda index: round(cv_maes[index], COMPARISON_DECIMALS)
    )
    log.info(
        "%s has the lowest cross-validated MAE, %.4f",
        combinations[best_index],
        cv_maes[best_index],
    )
    trials = [
        Trial(params, cv_maes[index], index == best_index)
        for index, params in enumerate(combinations)
    ]
    run = train_on_table(
        table, replace(settings, model=specs[best_index], cross_validate=False)
    )
    return trials, replace(run, cv_mae=cv_maes[best_index])


def _cross_validate_ridge(
    cv_df: DataFrame,
    features: Sequence[str],
    specs: Sequence[ModelSpec],
    num_folds: int,
) -> list[float]:
    """Return the cross-validated MAE of each ridge spec, fitting all in one scan and scoring all in another."""
    train_folds = [set(range(num_folds)) - {fold} for fold in range(num_folds)]
    param_grid = [
        (float(spec.params["alpha"]), bool(spec.params["fit_intercept"]))
        for spec in specs
    ]
    models = fit_ridge_grid(
        cv_df,
        ModelInputs.of(cv_df, features),
        LABEL,
        col(FOLD),
        train_folds,
        param_grid,
    )
    scored_df = cv_df.select(
        FOLD, LABEL, predict_by_fold(cv_df, col(FOLD), models).alias("estimates")
    )
    abs_errors = [
        F.abs(col(LABEL) - round_to_position(col("estimates")[index]))
        for index in range(len(specs))
    ]
    fold_mae_df = scored_df.groupBy(FOLD).agg(
        *(avg(error).alias(f"mae{index}") for index, error in enumerate(abs_errors))
    )
    return list(fold_mae_df.agg(*map(avg, fold_mae_df.columns[1:])).first())

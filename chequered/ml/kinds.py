"""Supported model kinds, selected by name, and their overridable default hyperparameters."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from chequered.ml.models import ModelInputs, PositionModel
from chequered.ml.ridge import fit_ridge
from chequered.ml.trees import (
    Booster,
    Forest,
    TreeEstimator,
    VotingForest,
    fit_trees,
    build_tree_estimator,
)
from chequered.schemas import LABEL
from chequered.workspace import map_concurrently

# Model kind names as used in config files.
DEFAULT = "xgb"
LEAF_LIMITED = "lgbm"
FOREST = "rfr"
BOOSTED = "gbr"
RIDGE = "ridge"
CLASSIFIER = "rfc"

# Default hyperparameters per kind. MLlib requires a maximum depth for forests, and each level doubles their size.
DEFAULT_PARAMS = {
    DEFAULT: {
        "n_estimators": 500,
        "learning_rate": 0.05,
        "max_depth": 5,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "random_state": 42,
    },
    LEAF_LIMITED: {
        "n_estimators": 500,
        "learning_rate": 0.05,
        "num_leaves": 31,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "random_state": 42,
    },
    FOREST: {
        "n_estimators": 300,
        "max_depth": 8,
        "max_features": "all",
        "random_state": 42,
    },
    BOOSTED: {
        "n_estimators": 300,
        "learning_rate": 0.05,
        "max_depth": 4,
        "random_state": 42,
    },
    RIDGE: {"alpha": 1.0, "fit_intercept": True},
    CLASSIFIER: {
        "n_estimators": 400,
        "max_depth": 7,
        "max_features": "sqrt",
        "random_state": 42,
    },
}

ESTIMATORS = {
    DEFAULT: Booster,
    LEAF_LIMITED: Booster,
    FOREST: Forest,
    BOOSTED: Booster,
    CLASSIFIER: VotingForest,
}

# Spark manages parallelism and logging, so these parameters are accepted but ignored.
SINGLE_MACHINE_PARAMETERS = ("n_jobs", "verbose", "verbosity")


@dataclass(frozen=True)
class ModelSpec:
    """A model kind and its hyperparameter overrides."""

    kind: str = DEFAULT
    overrides: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in DEFAULT_PARAMS:
            raise ValueError(
                f"Unknown model kind {self.kind!r}; the kinds are {', '.join(DEFAULT_PARAMS)}"
            )
        unknown = sorted(set(self.params) - {*DEFAULT_PARAMS[RIDGE], "random_state"})
        if self.kind == RIDGE and unknown:
            raise ValueError(f"Unknown model parameters {unknown}")

    @property
    def params(self) -> dict[str, object]:
        """The effective hyperparameters: defaults merged with overrides, excluding ignored parameters."""
        merged = {**DEFAULT_PARAMS[self.kind], **self.overrides}
        return {
            name: value
            for name, value in merged.items()
            if name not in SINGLE_MACHINE_PARAMETERS
        }

    def estimator(self, n_rows: int = 1) -> TreeEstimator:
        """Build the MLlib estimator for a tree model. ``n_rows`` is only used when the sample size is a row count."""
        return build_tree_estimator(ESTIMATORS[self.kind], self.params, n_rows)

    def fit(
        self, df: DataFrame, features: Sequence[str], label: str = LABEL
    ) -> PositionModel:
        """Fit one model on all rows, which must have no missing values."""
        return self.fit_subsets(df, features, label, lit(0), [[0]])[0]

    def fit_subsets(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        split_key: Column,
        subsets: Sequence[Collection[int]],
    ) -> list[PositionModel]:
        """Fit one model per subset, on the rows whose ``split_key`` (a fold or a season) is in that subset."""
        inputs = ModelInputs.of(df, features)
        if self.kind == RIDGE and subsets:
            alpha = float(self.params["alpha"])
            fit_intercept = bool(self.params["fit_intercept"])
            return fit_ridge(
                df, inputs, label, split_key, subsets, alpha, fit_intercept
            )
        return map_concurrently(
            df.sparkSession,
            lambda subset: fit_trees(
                self.kind,
                self.estimator,
                df.where(split_key.isin(list(subset))),
                inputs,
                label,
            ),
            subsets,
        )

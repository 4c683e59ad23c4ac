"""Reference implementations of feature loading and ridge regression without Spark."""

import numpy as np

from chequered.plans import features_sql, sql_parts
from chequered.schemas import FEATURES
from tests.comparison import run_sql


def load_features_with_folds(data_dir, condition="true"):
    """Load the feature rows with positions 1 to 20 that match a SQL condition, with their fold assignments."""
    filtered_sql = f"(FROM ({features_sql.ALL_FEATURES}) WHERE pos_num BETWEEN 1 AND 20 AND {condition})"
    with_folds_sql = f"FROM {filtered_sql} JOIN ({sql_parts.folds(filtered_sql)}) USING (meeting_key) ORDER BY entry_id"
    return run_sql(with_folds_sql, data_dir).to_pandas()


def predict_ridge(
    train, test, alpha=1.0, fit_intercept=True, features=(*FEATURES, "team_flags")
):
    """Predict with ridge regression, solved as least squares augmented with one L2 penalty row per weight."""

    def build_design_matrix(pdf):
        return np.column_stack(
            [
                *(np.stack(pdf[name]) for name in features),
                np.full(len(pdf), float(fit_intercept)),
            ]
        )

    penalty = np.sqrt(alpha) * np.eye(build_design_matrix(train).shape[1])[:-1]
    coefficients = np.linalg.lstsq(
        np.vstack([build_design_matrix(train), penalty]),
        np.r_[train["pos_num"], np.zeros(len(penalty))],
    )[0]
    return build_design_matrix(test) @ coefficients


def compute_rounded_mae(train, test, **params):
    return np.abs(
        predict_ridge(train, test, **params).round().clip(1, 20) - test["pos_num"]
    ).mean()

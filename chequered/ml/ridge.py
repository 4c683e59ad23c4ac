"""Ridge regression from sufficient statistics.

The statistics are additive, so a single scan that aggregates them by fold or season supports every fit in a
cross-validation or backtest. The solution is exact even with constant or collinear features,
which make MLlib's normal-equation solver fall back to an iterative method.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, expr, lit

from chequered.ml.models import ModelInputs, LinearModel

# Each fold's Gram matrix grows quadratically with the feature count: 8 MB at this limit.
MAX_INPUTS = 1024


class _SufficientStats(NamedTuple):
    """The Gram matrix and per-column minimum and maximum of a set of ``[1, *features, label]`` rows."""

    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def plus(self, other: _SufficientStats) -> _SufficientStats:
        bounds = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        return _SufficientStats(self.products + other.products, *bounds)


def fit_ridge(
    df: DataFrame,
    inputs: ModelInputs,
    label: str,
    fold: Column,
    fold_subsets: Sequence[Collection[int]],
    alpha: float,
    fit_intercept: bool = True,
) -> list[LinearModel]:
    """Fit one ridge model for each subset of ``fold`` values.

    Each model minimises the sum of squared errors plus ``alpha`` times the sum of squared weights. Features are not
    scaled, and the intercept is not penalised; it is 0 if ``fit_intercept`` is false.
    """
    return fit_ridge_grid(
        df, inputs, label, fold, fold_subsets, [(alpha, fit_intercept)]
    )[0]


def fit_ridge_grid(
    df: DataFrame,
    inputs: ModelInputs,
    label: str,
    fold: Column,
    fold_subsets: Sequence[Collection[int]],
    param_grid: Sequence[tuple[float, bool]],
) -> list[list[LinearModel]]:
    """Fit the :func:`fit_ridge` models for each ``(alpha, fit_intercept)`` pair, reusing the same statistics."""
    if len(inputs.names) > MAX_INPUTS:
        raise ValueError(f"Ridge regression takes at most {MAX_INPUTS} inputs")
    values = concat(array(lit(1.0)), inputs.array(df), array(col(label).cast("double")))
    train_df = df.where(fold.isin(list(set().union(*fold_subsets)))).select(
        fold.alias("part"), values.alias("values")
    )
    first_row = train_df.first()
    if first_row is None:
        raise ValueError("There are no rows to fit")
    # Shift the data by one of its rows, so that a large offset does not cause catastrophic cancellation.
    origin = np.array([0, *first_row["values"][1:]], float)
    stats_by_fold = _compute_stats_by_fold(train_df, origin)
    subset_stats = [
        [stats_by_fold[key] for key in subset if key in stats_by_fold]
        for subset in fold_subsets
    ]
    if not all(subset_stats):
        raise ValueError("There are no rows to fit")
    merged_stats = [
        reduce(_SufficientStats.plus, fold_stats) for fold_stats in subset_stats
    ]
    return [
        [_solve_ridge(stats, origin[1:], *params, inputs) for stats in merged_stats]
        for params in param_grid
    ]


def predict_by_fold(
    df: DataFrame, fold: Column, models: Sequence[Sequence[LinearModel]]
) -> Column:
    """Return an array with one prediction per list in ``models``, using the model at the row's 0-based ``fold``."""
    weights = np.array(
        [[[*model.weights, model.intercept] for model in group] for group in models]
    ).transpose(1, 2, 0)

    def predict_batch(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        folds, features = np.asarray(folds), np.column_stack(
            [*columns, np.ones(len(folds))]
        )
        preds = np.zeros((len(folds), weights.shape[2]))
        for fold_id in np.unique(folds):
            preds[folds == fold_id] = features[folds == fold_id] @ weights[fold_id]
        return pa.ListArray.from_arrays(
            np.arange(len(folds) + 1, dtype=np.int32) * weights.shape[2], preds.ravel()
        )

    return arrow_udf(predict_batch, "array<double>")(
        fold, *map(expr, models[0][0].inputs.expressions(df))
    )


def _compute_stats_by_fold(
    df: DataFrame, origin: np.ndarray
) -> dict[int, _SufficientStats]:
    n_cols = len(origin)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats_by_fold = {}
        for batch in batches:
            folds = np.asarray(batch["part"])
            values = np.asarray(batch["values"].flatten()).reshape(-1, n_cols)
            for fold in np.unique(folds).tolist():
                shifted = values[folds == fold] - origin
                batch_stats = _SufficientStats(
                    shifted.T @ shifted, shifted.min(axis=0), shifted.max(axis=0)
                )
                stats_by_fold[fold] = (
                    batch_stats.plus(stats_by_fold[fold])
                    if fold in stats_by_fold
                    else batch_stats
                )
        for fold, (gram, mins, maxs) in stats_by_fold.items():
            cells = np.arange(gram.size)
            bounds = {"low": np.tile(mins, n_cols), "high": np.tile(maxs, n_cols)}
            yield pa.record_batch(
                {
                    "part": np.full_like(cells, fold),
                    "cell": cells,
                    "sum": gram.ravel(),
                    **bounds,
                }
            )

    partial_df = df.mapInArrow(
        aggregate_partition, "part long, cell long, sum double, low double, high double"
    )
    agg_exprs = (
        F.sum("sum").alias("sum"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    totals_pdf = (
        partial_df.groupBy("part", "cell").agg(*agg_exprs).toArrow().to_pandas()
    )
    if not np.isfinite(totals_pdf["sum"]).all():
        raise ValueError(
            "The training rows hold missing or infinite values; fill them first"
        )
    return {
        fold: _SufficientStats(
            cells["sum"].to_numpy().reshape(n_cols, n_cols),
            *cells[["low", "high"]].to_numpy()[:n_cols].T,
        )
        for fold, cells in totals_pdf.sort_values("cell").groupby("part")
    }


def _solve_ridge(
    stats: _SufficientStats,
    origin: np.ndarray,
    alpha: float,
    fit_intercept: bool,
    inputs: ModelInputs,
) -> LinearModel:
    count = stats.products[0, 0]
    sums = stats.products[0, 1:]
    means = origin + sums / count
    scatter = stats.products[1:, 1:] - np.outer(sums, sums) / count
    if fit_intercept:
        active = np.flatnonzero((stats.lowest < stats.highest)[1:-1])
    else:
        active = np.arange(len(inputs.names))
        scatter = scatter + count * np.outer(means, means)
    lhs = scatter[np.ix_(active, active)] + alpha * np.eye(len(active))
    rhs = scatter[active, -1]
    weights = np.zeros(len(inputs.names))
    weights[active] = (
        np.linalg.solve(lhs, rhs) if alpha > 0 else np.linalg.lstsq(lhs, rhs)[0]
    )
    intercept = float(means[-1] - means[:-1] @ weights) if fit_intercept else 0.0
    return LinearModel("ridge", inputs, weights.tolist(), intercept)

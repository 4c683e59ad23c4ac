"""Evaluation metrics for predicted finishing positions. Rows without a finite label and prediction are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    lit,
    percentile_approx,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from chequered.functions.columns import ColumnOrName, as_column
from chequered.functions.numbers import clip, is_finite
from chequered.functions.positions import (
    grid_baseline,
    is_valid_position,
    round_to_position,
)
from chequered.operators.medians import unpivot_columns
from chequered.operators.ordered import OrderedGroups, with_bucket_index
from chequered.operators.skew import find_hot_keys, lookup_join
from chequered.workspace import materialize

# The five standard metrics and their display names in reports.
METRIC_DISPLAY_NAMES = {
    "mae": "MAE",
    "rmse": "RMSE",
    "spearman": "Spearman",
    "within1": "Within1",
    "within3": "Within3",
}
TOP_K = 3

QUANTILE_BINS = 256
CORRELATION_EPSILON = 1e-12

_TRUTH = "_truth"
_ESTIMATE = "_estimate"
_COPIES = "_copies"
_WHOLE_TABLE = "_whole_table"


def error_metric_columns(
    label: ColumnOrName, prediction: ColumnOrName, weight: Column | None = None
) -> list[Column]:
    """Return the ``n``, ``mae``, ``rmse``, ``within1`` and ``within3`` aggregates for batch or streaming queries."""
    weight = lit(1) if weight is None else weight
    error = F.abs(as_column(label) - as_column(prediction))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * weight) / F.sum(weight)

    return [
        coalesce(F.sum(weight), lit(0)).alias("n"),
        weighted_mean(error).alias("mae"),
        sqrt(weighted_mean(error * error)).alias("rmse"),
        *(
            weighted_mean(error <= tolerance).alias(f"within{tolerance}")
            for tolerance in (1, 3)
        ),
    ]


def compute_metrics(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the five standard metrics for each group.

    ``spearman`` correlates average ranks over the whole group and is 0 where undefined. The input is scanned
    once and aggregated to distinct (label, prediction) pairs, a few hundred per group for integer positions.
    """
    return _aggregate_metrics(_select_valid_predictions(df, label, prediction, by), by)


def _aggregate_metrics(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = by or [_WHOLE_TABLE]
    pair_groups = predictions_df.withColumn(_WHOLE_TABLE, lit(True)).groupBy(
        *keys, _TRUTH, _ESTIMATE
    )
    pairs_df = materialize(pair_groups.agg(count("*").alias(_COPIES)))
    hot_keys = find_hot_keys(pairs_df, keys)
    weight = col(_COPIES)
    ranked_df = pairs_df
    for column, tie_break in ((_TRUTH, _ESTIMATE), (_ESTIMATE, _TRUTH)):
        groups = OrderedGroups(pairs_df, keys, [column, tie_break], hot_keys)
        ranked_df = groups.attach(
            ranked_df, {f"{column}_rank": groups.balance(weight).cast("double")}
        )
    spearman = _weighted_correlation(
        col(f"{_TRUTH}_rank"), col(f"{_ESTIMATE}_rank"), weight
    ).alias("spearman")
    metrics_df = ranked_df.groupBy(*by).agg(
        *error_metric_columns(_TRUTH, _ESTIMATE, weight), spearman
    )
    return metrics_df.select(*by, "n", *METRIC_DISPLAY_NAMES)


def _select_valid_predictions(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    return df.where(is_finite(label) & is_finite(prediction)).select(
        *by,
        as_column(label).cast("double").alias(_TRUTH),
        as_column(prediction).cast("double").alias(_ESTIMATE),
    )


def _weighted_correlation(left: Column, right: Column, weight: Column) -> Column:
    """Compute the weighted correlation of two centred columns. Spark's ``corr`` is unweighted and fails on constants."""
    denominator = sqrt(F.sum(weight * left * left) * F.sum(weight * right * right))
    correlation = try_divide(F.sum(weight * left * right), denominator)
    return when(
        F.abs(correlation) >= CORRELATION_EPSILON, clip(correlation, -1, 1)
    ).otherwise(0.0)


def approximate_spearman(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and a ``spearman_estimate`` accurate to 0.01 per group, without sorting or shuffling input rows.

    Both columns are discretized into quantile bins, so the table being ranked has a bounded size. A value
    on a bin boundary gets its own bin, which separates heavily tied values from their neighbours.
    """
    predictions_df = _select_valid_predictions(df, label, prediction, by).withColumn(
        "_group", struct(lit(0), *by)
    )
    quantiles = [bin_id / QUANTILE_BINS for bin_id in range(1, QUANTILE_BINS)]
    bounds_df = predictions_df.groupBy("_group").agg(
        *(
            percentile_approx(column, quantiles).alias(f"{column}_cuts")
            for column in (_TRUTH, _ESTIMATE)
        )
    )
    binned_df = lookup_join(
        predictions_df, bounds_df, ["_group"], row_weight=QUANTILE_BINS
    )
    for column in (_TRUTH, _ESTIMATE):
        bounds = col(f"{column}_cuts")
        bucket_index = col("_passed")
        bin_id = 2 * bucket_index - get(bounds, bucket_index - 1).eqNullSafe(
            col(column)
        ).cast("int")
        binned_df = with_bucket_index(
            binned_df, "_passed", col(column), bounds, len(quantiles)
        ).withColumn(column, bin_id)
    metrics_df = _aggregate_metrics(binned_df.select(*by, _TRUTH, _ESTIMATE), by)
    return metrics_df.select(*by, "n", col("spearman").alias("spearman_estimate"))


def compute_feature_correlations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's rank correlation with the label, as rows of ``feature``, ``n`` and ``spearman``."""
    unpivoted_df = unpivot_columns(df, [label], features, "feature")
    return compute_metrics(unpivoted_df, label, "value", ["feature"]).select(
        "feature", "n", "spearman"
    )


def compute_top_k_accuracy(
    df: DataFrame,
    label: str,
    probabilities: str,
    by: Sequence[str] = (),
    k: int = TOP_K,
    classes: Sequence[int] | None = None,
) -> DataFrame:
    """Compute top-k accuracy per group, with counts of valid rows and of rows whose label is in the top ``k``.

    Ties favour the higher-numbered position. The probability array covers positions 1, 2 and so on, and a row
    is valid if all probabilities are finite and the label is one of those positions. If a model's ascending
    ``classes`` are given, the array covers those instead, and a label outside them counts as a miss.
    """
    probs, actual = col(probabilities), col(label)
    all_finite = forall(probs, lambda prob: coalesce(is_finite(prob), lit(False)))
    if classes is None:
        label_position = actual.try_cast("int")
        is_valid = (
            all_finite
            & (label_position == actual)
            & label_position.between(1, size(probs))
        )
    else:
        label_position = array_position(
            lit(list(classes)).cast("array<double>"), actual.cast("double")
        ).cast("int")
        is_valid = all_finite & is_finite(actual)
    label_prob = get(probs, label_position - 1)
    higher_ranked = F.filter(
        probs,
        lambda prob, index: (prob > label_prob)
        | ((prob == label_prob) & (index >= label_position)),
    )
    hit = when(
        is_valid, when(label_position > 0, size(higher_ranked) < k).otherwise(False)
    ).alias("hit")
    counts_df = (
        df.select(*by, hit)
        .groupBy(*by)
        .agg(count("hit").alias("n"), count_if("hit").alias("hits"))
    )
    return counts_df.withColumn(f"top{k}", try_divide("hits", "n"))


def compute_grid_baseline_error(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``mae`` per group, using each classified driver's grid position as the prediction."""
    return (
        df.where(is_valid_position(label))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(F.abs(col(label) - grid_baseline("grid"))).alias("mae"),
        )
    )


def compare_to_grid_baseline(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Compare the per-group MAE of the rounded predictions and the grid baseline on the same rows."""
    model_error = F.abs(col(label) - round_to_position(prediction))
    baseline_error = F.abs(col(label) - grid_baseline("grid"))
    return (
        df.where(is_valid_position(label) & is_finite(prediction))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(model_error).alias("model_mae"),
            avg(baseline_error).alias("baseline_mae"),
            count_if(model_error < baseline_error).alias("rows_better"),
        )
    )


def format_metrics_report(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot metrics into rows of ``metric`` and ``value``. A column such as ``top3`` is reported as ``Top-3``."""
    top_k_titles = {
        name: f"Top-{name[3:]}"
        for name in metrics_df.columns
        if name.startswith("top") and name[3:].isdigit()
    }
    metric_columns = [
        col(name).alias(title)
        for name, title in {**METRIC_DISPLAY_NAMES, **top_k_titles}.items()
    ]
    return metrics_df.unpivot(list(by), metric_columns, "metric", "value")

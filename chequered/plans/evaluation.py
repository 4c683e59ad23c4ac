"""Queries that evaluate forecasts, baselines and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chequered.functions.positions import round_to_position
from chequered.jobs.scoring import report_forecasts
from chequered.operators import metrics
from chequered.operators.splits import get_train_test
from chequered.operators.training_table import build_training_table
from chequered.schemas import FEATURES, LABEL
from chequered.sources.tables import load_table
from chequered.workspace import create_scratch_dir


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "forecast_log")


def forecast_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five standard metrics for each logged model and write them to a CSV report."""
    return report_forecasts(
        _load_forecasts(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def metric_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-3 accuracy for each logged model."""
    return metrics.compute_top_k_accuracy(
        _load_forecasts(spark, data_dir), "y_true", "proba", ["model_name"]
    )


def round_clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and clip each logged prediction to a valid finishing position."""
    return _load_forecasts(spark, data_dir).select(
        "forecast_id", round_to_position("y_pred").alias("predicted_position")
    )


def race_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and Spearman correlation per logged model and race."""
    group_keys = ["model_name", "session_key_race"]
    forecasts = _load_forecasts(spark, data_dir).dropna(subset=["session_key_race"])
    return metrics.compute_metrics(forecasts, "y_true", "y_pred", group_keys).select(
        *group_keys, "n", "mae", "spearman"
    )


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's Spearman correlation without sorting the predictions."""
    return metrics.approximate_spearman(
        _load_forecasts(spark, data_dir), "y_true", "y_pred", ["model_name"]
    )


def forecast_gain_over_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model to the grid baseline, by season and team."""
    return metrics.compare_to_grid_baseline(
        _load_forecasts(spark, data_dir),
        "y_true",
        "y_pred",
        ["model_name", "year", "team_name"],
    )


def baseline_grid_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-season MAE of using grid position as the predicted finishing position."""
    return metrics.compute_grid_baseline_error(
        load_table(spark, data_dir, "race_entries"), "position", ["year"]
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineered feature's Spearman correlation with the label on the training set."""
    train, _ = get_train_test(
        build_training_table(load_table(spark, data_dir, "race_entries")).split()
    )
    return metrics.compute_feature_correlations(train, FEATURES, LABEL)

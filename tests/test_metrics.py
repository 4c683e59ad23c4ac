"""Tests for evaluation metrics on inputs with known results."""

import math

import numpy as np
import pandas as pd
import pytest

from chequered.operators import metrics
from chequered.plans import evaluation, evaluation_sql
from tests.comparison import run_sql

TRUE_POSITIONS = [1, 2, 3, 4]

# Predictions for TRUE_POSITIONS, and their expected MAE, RMSE, Spearman, Within1 and Within3.
CASES = {
    "perfect": ([1, 2, 3, 4], (0, 0, 1, 1, 1)),
    "one off": ([2, 3, 4, 5], (1, 1, 1, 1, 1)),
    "reversed": ([4, 3, 2, 1], (2, math.sqrt(5), -1, 0.5, 1)),
    "tied": ([1, 1, 2, 2], (1, math.sqrt(1.5), math.sqrt(0.8), 0.75, 1)),
    "constant": ([6, 6, 6, 6], (3.5, math.sqrt(13.5), 0, 0, 0.5)),
}


@pytest.mark.usefixtures("either_size")
def test_metrics_match_expected_values(table):
    valid_rows = [
        (name, *pair)
        for name, (predictions, _) in CASES.items()
        for pair in zip(TRUE_POSITIONS, predictions)
    ]
    invalid_rows = [
        ("perfect", None, 1),
        ("perfect", 1, math.nan),
        ("never scored", math.inf, 1),
    ]
    df = table("name string, truth double, estimate double", *valid_rows, *invalid_rows)
    actual = {
        name: rest
        for name, *rest in metrics.compute_metrics(
            df, "truth", "estimate", ["name"]
        ).collect()
    }
    assert actual == {
        name: pytest.approx([4, *expected]) for name, (_, expected) in CASES.items()
    }


def test_empty_input_returns_zero_count(table):
    assert metrics.compute_metrics(
        table("truth int, estimate int"), "truth", "estimate"
    ).first()[:2] == (0, None)


def test_top_k_breaks_ties_by_highest_class_and_skips_invalid_rows(table):
    uniform = [0.25] * 4
    valid_rows = [(1, uniform), (2, uniform), (1, [0.4, 0.3, 0.2, 0.1])]
    invalid_rows = [
        (5, uniform),
        (1.5, uniform),
        (None, uniform),
        (1, None),
        (1, []),
        (1, [0.5, None]),
        (1, [math.nan]),
    ]
    df = table("truth double, chances array<double>", *valid_rows, *invalid_rows)
    assert metrics.compute_top_k_accuracy(df, "truth", "chances").first() == (
        3,
        2,
        2 / 3,
    )


def test_top_k_counts_unseen_class_as_miss(table):
    df = table(
        "truth int, chances array<double>",
        (7, [0.1, 0.9]),
        (3, [0.1, 0.9]),
        (5, [0.1, 0.9]),
    )
    assert metrics.compute_top_k_accuracy(
        df, "truth", "chances", k=1, classes=[3, 7]
    ).first() == (3, 1, 1 / 3)


@pytest.mark.usefixtures("either_size")
def test_approximate_spearman_handles_heavy_ties_and_outliers(table):
    rng = np.random.default_rng(5)
    signal = rng.normal(size=6000)
    groups = {
        "smooth": (signal, signal + rng.normal(size=6000)),
        "outliers": (signal.round(), np.exp(40 * (signal + rng.normal(size=6000)))),
        "rarely different": (
            signal.clip(min=2.8),
            (signal + rng.normal(size=6000) / 9).clip(min=2.8),
        ),
        None: (signal, -signal),
    }
    records = [
        (name, *pair) for name, columns in groups.items() for pair in zip(*columns)
    ]
    df = table("name string, truth double, estimate double", *records)
    estimates = dict(
        metrics.approximate_spearman(df, "truth", "estimate", ["name"])
        .drop("n")
        .collect()
    )
    exact = {
        name: pd.Series(left).rank().corr(pd.Series(right).rank())
        for name, (left, right) in groups.items()
    }
    assert estimates == pytest.approx(exact, abs=0.01)


def test_approximate_spearman_matches_sql_on_forecast_log(spark, dirty_dir):
    exact = {
        row["model_name"]: row
        for row in run_sql(evaluation_sql.MODEL_METRICS, dirty_dir).to_pylist()
    }
    estimates = {
        name: rest
        for name, *rest in evaluation.approx_spearman(spark, dirty_dir).collect()
    }
    assert estimates == {
        name: pytest.approx([row["n"], row["spearman"]], abs=0.01)
        for name, row in exact.items()
    }


def test_csv_report_matches_returned_metrics(spark, tiny_dir, tmp_path):
    rows = evaluation.forecast_metrics(spark, tiny_dir, str(tmp_path)).collect()
    report_df = spark.read.csv(str(tmp_path / "metrics"), header=True)
    assert report_df.columns == ["model_name", "metric", "value"]
    assert {
        (model, metric): float(value) for model, metric, value in report_df.collect()
    } == {
        (row["model_name"], title): row[name]
        for row in rows
        for name, title in metrics.METRIC_DISPLAY_NAMES.items()
    }

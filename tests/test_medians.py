"""Tests for exact medians, median imputation and grouped summary statistics."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from chequered.operators import impute
from chequered.operators.medians import compute_exact_medians, compute_group_stats
from tests.comparison import assert_tables_equal, values


def reference_median(numbers):
    finite_values = [
        number for number in numbers if number is not None and math.isfinite(number)
    ]
    return statistics.median(finite_values) if finite_values else None


def test_medians_match_reference_for_edge_case_distributions(table):
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.normal(80, 2, 4000),
        "adjacent_doubles": 1 + rng.integers(0, 3000, 4000) * 2.0**-52,
        "nested_clusters": 1 + 10.0 ** -rng.uniform(3, 15, 4000),
        "all_magnitudes": rng.choice([-1, 1], 4000)
        * 10.0 ** rng.uniform(-300, 300, 4000),
        "two_values": np.repeat([-2.0, 5.0], 2000),
        "mostly_zero": np.r_[np.zeros(2500), rng.normal(size=1500)],
        "no_value": np.full(4000, np.nan),
    }
    df = table(
        ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    ).repartition(4)
    assert compute_exact_medians(df, list(columns)) == {
        name: reference_median(column) for name, column in columns.items()
    }


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from([None, math.nan, math.inf])
        | strategies.floats(width=32),
        max_size=9,
    )
)
def test_median_matches_reference_for_short_lists(table, numbers):
    df = table("number double", *((number,) for number in numbers))
    assert compute_exact_medians(df, ["number"]) == {
        "number": reference_median(numbers)
    }


@pytest.mark.usefixtures("either_size")
def test_computes_stats_per_group(table):
    groups = {
        "even": [4, 1, 3, 2, None],
        "odd": [5, 5, 1, 9, 7],
        "tied": [2, 2, 2, 8],
        "empty": [None, math.nan],
    }
    df = table(
        "name string, number double",
        *((name, number) for name in groups for number in groups[name]),
    )
    assert sorted(compute_group_stats(df, ["name"], "number").collect()) == [
        ("empty", 0, 2, None, None, None),
        ("even", 4, 1, 1, 2.5, 4),
        ("odd", 5, 0, 1, 5, 9),
        ("tied", 4, 0, 2, 2, 8),
    ]


def test_imputation_skips_key_columns_and_is_idempotent(table):
    df = table(
        "driver_number long, grid int, `lap.time` double",
        (1, 1, None),
        (None, 4, None),
        (3, None, math.nan),
    )
    imputed_df = impute.fill_with_medians(df)
    assert imputed_df.collect() == [(1, 1, None), (None, 4, None), (3, 2.5, None)]
    assert_tables_equal(impute.fill_with_medians(imputed_df), imputed_df)


def test_imputation_can_use_training_set_medians(table):
    train_df = table("pace double", (1,), (3,))
    test_df = table("pace double", (100,), (None,))
    assert values(impute.fill_with_medians(test_df, learn_from=train_df), "pace") == [
        100,
        2,
    ]


def test_feature_matrix_drops_unlabelled_rows_and_all_null_features(table):
    df = table(
        "label string, grid string, name string",
        ("1", "2", "x"),
        ("2", "PL", "y"),
        ("NC", "99", "5"),
    )
    matrix_df, features = impute.build_feature_matrix(df, ["grid", "name"], "label")
    assert (features, matrix_df.collect()) == (["grid"], [(1, 2), (2, 2)])

"""Tests for row filtering, feature selection, train/test splits and cross-validation folds."""

import logging
import random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from chequered.operators import folds, selection, splits
from chequered.operators.training_table import build_training_table
from chequered.plans import preparation, preparation_sql
from chequered.sources.tables import load_table, get_table_path
from tests.comparison import assert_tables_equal, get_physical_plan, run_sql, values


def test_selects_known_features_in_order_and_excludes_team_name(table):
    df = table(
        "team_name string, team_Teal boolean, driver_form3 int, team_strength int, grid int, pos_num int"
    )
    assert selection.select_features(df) == [
        "grid",
        "team_strength",
        "driver_form3",
        "team_Teal",
    ]


def test_feature_selection_falls_back_to_numeric_columns(table):
    assert selection.select_features(
        table("pace double, note string, laps int, pos_num int")
    ) == ["pace", "laps"]


def test_target_is_excluded_from_features(table):
    entries_df = table(
        "entry_id long, position string, pace double", (1, "1", 2.0), (2, "2", None)
    )
    assert build_training_table(entries_df).features == ["pace"]


def test_missing_target_column_raises(table):
    for step in (
        selection.select_features,
        selection.with_label,
        selection.filter_trainable,
    ):
        with pytest.raises(KeyError, match="target column"):
            step(table("grid int"))


def test_filter_trainable_checks_available_features(table):
    df = table(
        "pos_num double, grid double, laps int",
        (1, 0, 5),
        (2, None, 5),
        (21, 1, 5),
        (None, 1, 5),
    )
    assert values(selection.filter_trainable(df), "pos_num") == [1]
    assert values(selection.filter_trainable(df.drop("grid")), "pos_num") == [1, 2]
    with pytest.raises(ValueError, match="no numeric feature"):
        selection.filter_trainable(df.select("pos_num"))


def test_position_filter_is_pushed_down(spark, tiny_dir):
    assert "LessThanOrEqual(position,20.0)" in get_physical_plan(
        preparation.filter_trainable_rows(spark, tiny_dir)
    )


def test_split_by_year(table):
    df = table("season int", (2023,), (2024,), (2025,), (2026,), (None,))
    assert splits.split_by_year(df, "season").collect() == [
        (2023, "train"),
        (2024, "train"),
        (2025, "test"),
    ]
    assert values(splits.split_by_year(df), "side") == ["train"] * 5


def test_chronological_split_requires_at_least_two_rows(spark):
    df = spark.range(2).toDF("entry_id")
    assert values(splits.split_chronologically(df), "side", "entry_id") == [
        "train",
        "test",
    ]
    with pytest.raises(ValueError, match="too few"):
        splits.split_chronologically(df.limit(1))


def test_training_table_falls_back_to_chronological_split_without_test_season(
    spark, dirty_dir, tmp_path, caplog
):
    entries_df = load_table(spark, dirty_dir, "race_entries")
    entries_df.where("year <> 2025").write.parquet(
        get_table_path(str(tmp_path), "race_entries")
    )
    with caplog.at_level(logging.WARNING):
        result_df = preparation.training_table(spark, str(tmp_path))
    assert "ordered split" in caplog.text
    assert_tables_equal(
        result_df, run_sql(preparation_sql.TRAINING_TABLE, str(tmp_path))
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("count", [2, 7])
def test_fold_assignment_matches_greedy_reference(table, count):
    rng = random.Random(count)
    meeting_sizes = {
        key: rng.choice([1, 1, 2, 3, 5, 5, 20, rng.randint(1, 60)])
        for key in range(-50, 150)
    } | {999: 400}
    fold_sizes, expected = [0] * count, {}
    for key in sorted(
        meeting_sizes, key=lambda key: (meeting_sizes[key], key), reverse=True
    ):
        expected[key] = fold_sizes.index(min(fold_sizes))
        fold_sizes[expected[key]] += meeting_sizes[key]
    df = table("meeting_key long, size int", *meeting_sizes.items()).select(
        "*", explode(sequence(lit(1), "size"))
    )
    assert (
        dict(folds.assign_meeting_folds(df, count).drop("row_count").collect())
        == expected
    )


def test_fewer_meetings_than_folds_raises(table):
    with pytest.raises(ValueError, match="2 meetings cannot fill 5 folds"):
        folds.with_folds(table("meeting_key long", (1,), (2,), (2,)))

"""Queries that filter, impute and split data for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chequered.jobs.training import store_sides
from chequered.operators import folds, impute, selection, splits, weekends
from chequered.operators.archive import FINISH, join_archive
from chequered.operators.medians import unpivot_columns
from chequered.operators.training_table import build_training_table
from chequered.plans.tables import ARCHIVE_TABLES, load_tables
from chequered.schemas import ENTRY_NUMERIC_COLUMNS, LABEL
from chequered.sources.tables import load_table
from chequered.workspace import create_scratch_dir

ARCHIVE_CANDIDATES = ("grid", "laps", "round_no", "race_name")


def training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model-ready train and test tables, and return their union with a ``side`` column."""
    table = build_training_table(load_table(spark, data_dir, "race_entries"))
    train, test = store_sides(table, output_dir or create_scratch_dir(spark))
    return train.union(test).select(
        "entry_id", "year", "meeting_key", splits.SIDE, LABEL, *table.features
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric entry columns with each column's exact median."""
    entries = load_table(spark, data_dir, "race_entries").select(
        "entry_id", "driver_number", *ENTRY_NUMERIC_COLUMNS
    )
    return impute.fill_with_medians(entries)


def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the practice and qualifying measures in both splits with the training set's medians."""
    imputed = weekends.split_and_fill(load_table(spark, data_dir, "weekend_rows"))
    return imputed.select(
        "row_id", splits.SIDE, *selection.get_session_measure_columns(imputed)
    )


def filter_trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw entries with a valid finishing position and either a grid position or a qualifying time."""
    trainable = selection.filter_trainable(
        load_table(spark, data_dir, "race_entries"), "position"
    )
    return trainable.select("entry_id", "position", *selection.KEY_PREDICTORS)


def split_by_year(
    spark: SparkSession, data_dir: str, test_year: int = splits.TEST_YEAR
) -> DataFrame:
    """Assign entries to train or test by season, dropping seasons after ``test_year``."""
    split_df = splits.split_by_year(
        load_table(spark, data_dir, "race_entries"), test_year=test_year
    )
    return split_df.select("entry_id", "year", splits.SIDE)


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entries chronologically and assign the first 80% to the training set."""
    return splits.split_chronologically(
        load_table(spark, data_dir, "race_entries")
    ).select("entry_id", "row_no", splits.SIDE)


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole race weekends to five folds of nearly equal size."""
    return folds.assign_meeting_folds(load_table(spark, data_dir, "race_entries"))


def clean_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's imputed numeric matrix in long format: one row per labelled result and usable feature."""
    archive = join_archive(*load_tables(spark, data_dir, *ARCHIVE_TABLES))
    matrix, features = impute.build_feature_matrix(archive, ARCHIVE_CANDIDATES, FINISH)
    unpivoted = unpivot_columns(
        matrix, ["result_id", FINISH], features, "feature", "feature_value"
    )
    return unpivoted.select(
        "result_id", "feature", "feature_value", col(FINISH).alias("label")
    )

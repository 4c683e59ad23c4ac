"""Queries for circuit similarity and driver history at similar circuits."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chequered.operators import circuits, similar_history
from chequered.operators.folds import FOLD, with_folds
from chequered.operators.neighbors import APPROXIMATE_REACH
from chequered.operators.sessions import is_race
from chequered.operators.similar_history import AVERAGE, COUNT, HistorySetting
from chequered.operators.splits import TEST_YEAR, get_train_test, split_by_year
from chequered.operators.weekends import labelled
from chequered.sources.tables import load_table

ANNUAL_DECAY_RATE = math.log(2)
NEIGHBOR_COUNT_GRID = (5, 8, 16)
ALPHA_GRID = (0.0, 0.5, 1.0)


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "circuit_profiles")


def _load_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    weekends = labelled(load_table(spark, data_dir, "weekend_rows"))
    return weekends.select(
        "row_id",
        "driver_key",
        "race_session_key",
        "meeting_key",
        "year",
        "final_position",
    )


def zscore_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise circuit profiles within each season so they are comparable across years."""
    return circuits.standardise_by_year(_load_profiles(spark, data_dir))


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of races whose profiles have high cosine similarity."""
    return circuits.nearly_alike_races(_load_profiles(spark, data_dir))


def top_k_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each race's eight exact nearest neighbours by profile similarity."""
    return circuits.similar_races(_load_profiles(spark, data_dir))


def neighbors_of_chosen_races(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR, k: int = 5
) -> DataFrame:
    """Return details of the ``k`` most similar races from any season for each race in ``year``."""
    races = load_table(spark, data_dir, "track_sessions").where(
        (col("year") == year) & is_race()
    )
    return circuits.describe_neighbors(
        _load_profiles(spark, data_dir), races.select("session_key"), k
    )


def approx_top_k_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eight approximate nearest neighbours per race, probing far fewer cells than the exact search."""
    return circuits.similar_races(
        _load_profiles(spark, data_dir), reach=APPROXIMATE_REACH
    )


def similar_race_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group races into clusters connected by mutual similarity."""
    return circuits.race_families(_load_profiles(spark, data_dir))


def recency_weight(
    spark: SparkSession, data_dir: str, alpha: float = ANNUAL_DECAY_RATE
) -> DataFrame:
    """Compute the age and time-decayed similarity weight of each race's neighbours."""
    weight = similar_history.recency_weight(col("similarity"), col("age"), alpha).alias(
        "weight"
    )
    neighbors = similar_history.dated_neighbors(_load_profiles(spark, data_dir))
    return neighbors.select("target_key", "neighbor_key", "similarity", "age", weight)


def similarity_history(
    spark: SparkSession, data_dir: str, alpha: float = 0.0
) -> DataFrame:
    """Compute the driver's weighted mean finish at similar races in earlier seasons for each test-season row."""
    train, test = get_train_test(split_by_year(_load_finishes(spark, data_dir)))
    history_df = similar_history.add_similar_history(
        test, train, _load_profiles(spark, data_dir), HistorySetting(alpha=alpha)
    )
    return history_df.select("row_id", AVERAGE, COUNT)


def similarity_history_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity history with race weights that decay with a one-year half-life."""
    return similarity_history(spark, data_dir, ANNUAL_DECAY_RATE)


def similarity_history_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold similarity history for each labelled row."""
    finishes_with_folds = with_folds(_load_finishes(spark, data_dir), fill_all=False)
    history_df = similar_history.add_out_of_fold_history(
        finishes_with_folds, _load_profiles(spark, data_dir)
    )
    return history_df.select("row_id", FOLD, AVERAGE, COUNT)


def similarity_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search neighbour counts and decay rates, scoring history-only predictions on the test season."""
    train, test = get_train_test(split_by_year(_load_finishes(spark, data_dir)))
    settings = [
        HistorySetting(k, alpha)
        for k, alpha in product(NEIGHBOR_COUNT_GRID, ALPHA_GRID)
    ]
    return similar_history.compare_settings(
        test, train, _load_profiles(spark, data_dir), settings
    )

"""Queries that derive features from the stored entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chequered.functions.positions import position_points
from chequered.jobs import history
from chequered.operators import driver_features, features, race_features, team_features
from chequered.operators.selection import with_label
from chequered.schemas import LABEL, TEAM_FLAGS
from chequered.sources import files
from chequered.sources.tables import load_table
from chequered.workspace import create_scratch_dir

ENTRY_COLUMNS = ("entry_id", "year", "meeting_key", "driver_number", LABEL)
WEEKEND_COLUMNS = (
    "dnf",
    "grid_fill",
    "grid",
    "grid_norm",
    "best_qual_sec",
    "best_qual_rank",
    "qual_rank_norm",
    "team_strength",
    "team_mean_pos_year",
    "driver_form3",
    "driver_form5",
    TEAM_FLAGS,
)
HISTORY_COLUMNS = (
    "driver_form5",
    "driver_circuit_avg",
    "driver_season_points",
    "driver_season_rank",
    "driver_dnf_rate",
)


def _load_labelled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(load_table(spark, data_dir, "race_entries")).select(
        "entry_id", *features.FEATURE_INPUTS
    )


def weekend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grid, qualifying, team and form features per entry, imputing missing values with medians."""
    return features.add_weekend_features(
        _load_labelled_entries(spark, data_dir)
    ).select(*ENTRY_COLUMNS, *WEEKEND_COLUMNS)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's pre-race form, circuit history, standing and DNF rate for each entry."""
    return features.add_all_features(_load_labelled_entries(spark, data_dir)).select(
        *ENTRY_COLUMNS, *HISTORY_COLUMNS
    )


def grid_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's imputed grid position, both unscaled and normalised by field size."""
    return race_features.add_grid_features(
        _load_labelled_entries(spark, data_dir)
    ).select("entry_id", "grid_fill", "grid_norm")


def qualifying_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries by qualifying time within each race."""
    ranked = race_features.add_qualifying_rank(_load_labelled_entries(spark, data_dir))
    return ranked.select("entry_id", "best_qual_rank", "qual_rank_norm")


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's mean finishing position over the whole season for each entry."""
    features_df = team_features.add_team_strength(
        _load_labelled_entries(spark, data_dir)
    )
    return features_df.select("entry_id", "team_mean_pos_year", "team_strength")


def team_strength_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's season mean finish per entry, using only earlier weekends to avoid label leakage."""
    features_df = team_features.add_team_strength_to_date(
        _load_labelled_entries(spark, data_dir)
    )
    return features_df.select("entry_id", "earlier_finishes", "team_mean_pos_to_date")


def team_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each entry's team."""
    return team_features.add_team_flags(_load_labelled_entries(spark, data_dir)).select(
        "entry_id", "team_name", TEAM_FLAGS
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's rolling mean finish over the previous three and five races for each entry."""
    return driver_features.add_driver_form(
        _load_labelled_entries(spark, data_dir)
    ).select("entry_id", "driver_form3", "driver_form5")


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's mean finish in earlier races at the same circuit for each entry."""
    return driver_features.add_circuit_history(
        _load_labelled_entries(spark, data_dir)
    ).select("entry_id", "driver_circuit_avg")


def dnf_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's DNF rate over earlier races for each entry."""
    features_df = driver_features.add_dnf_rate(_load_labelled_entries(spark, data_dir))
    return features_df.fillna({"dnf": 0}).select("entry_id", "dnf", "driver_dnf_rate")


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's points, and the driver's championship points and rank before that race."""
    return driver_features.add_season_standings(
        _load_labelled_entries(spark, data_dir)
    ).select(
        "entry_id",
        position_points(LABEL).alias("race_points"),
        "driver_season_points",
        "driver_season_rank",
    )


def final_championship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final championship standings for each season."""
    return driver_features.compute_final_standings(
        load_table(spark, data_dir, "race_entries")
    )


def incremental_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_year: int = 2025,
) -> DataFrame:
    """Save driver state for earlier seasons, then compute later seasons' history incrementally from it."""
    output_dir = output_dir or create_scratch_dir(spark)
    entries = load_table(spark, data_dir, "race_entries")
    is_new = col("year") >= first_new_year
    state_path = files.join(output_dir, "saved_state")
    updated_state_path = files.join(output_dir, "advanced_state")
    history.save_state(entries.where(~is_new), state_path)
    return history.extend_history(
        entries.where(is_new), state_path, updated_state_path
    ).select(
        "entry_id",
        "driver_form3",
        "driver_form5",
        "driver_circuit_avg",
        "driver_dnf_rate",
        "driver_season_points",
    )

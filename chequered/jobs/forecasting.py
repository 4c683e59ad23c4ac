"""Forecast races that have a grid but no result yet, using saved state and a saved model.

State size scales with drivers, circuits, teams and seasons, not races. Forecasting never modifies the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, when

from chequered.functions.numbers import finite_or_null
from chequered.functions.positions import round_to_position, position_points
from chequered.ml.models import PREDICTION, load_model
from chequered.operators import race_features as races
from chequered.operators import team_features as teams
from chequered.operators.conform import coerce_numeric
from chequered.operators.driver_features import (
    CIRCUIT,
    DRIVER,
    FORM_WINDOW_SIZES,
    MEETING,
    add_season_rank,
    when_keys_not_null,
)
from chequered.operators.features import BY_RACE, DEFAULT_FILL_VALUE, with_tie_break
from chequered.operators.impute import fill_missing, fill_with_medians
from chequered.operators.medians import compute_exact_medians
from chequered.operators.ordered import top_n_per_group
from chequered.operators.selection import KEY_PREDICTORS, with_label
from chequered.operators.skew import find_hot_keys_per_grouping, lookup_join
from chequered.operators.training_table import TrainingTable, build_training_table
from chequered.schemas import FEATURES, LABEL
from chequered.sources import files
from chequered.sources.tables import read_parquet
from chequered.workspace import map_concurrently, run_concurrently

MANIFEST_FILE = "state.json"
# Join keys for each state table.
STATE_KEYS = {
    "drivers": [DRIVER],
    "circuits": [DRIVER, CIRCUIT],
    "points": [DRIVER, "year"],
    "teams": list(teams.TEAM_SEASON),
}


def _build_state_tables(entries: DataFrame) -> dict[str, DataFrame]:
    """Build the state tables. As in training, form and team means use raw results and the rest use imputed ones."""
    labelled_df, tie_break = with_tie_break(with_label(entries))
    imputed_df = fill_with_medians(labelled_df, [LABEL, "dnf"]).where(
        col(DRIVER).isNotNull()
    )
    latest_first = [desc(name) for name in (*MEETING, *tie_break)]
    recent_df = top_n_per_group(
        labelled_df.where(col(DRIVER).isNotNull()),
        [DRIVER],
        latest_first,
        max(FORM_WINDOW_SIZES),
    )
    form_aggs = [
        avg(when(col("place") <= window_size, col(LABEL))).alias(
            f"driver_form{window_size}"
        )
        for window_size in FORM_WINDOW_SIZES
    ]
    dnf_rates_df = imputed_df.groupBy(DRIVER).agg(
        avg(coalesce("dnf", lit(0.0))).alias("driver_dnf_rate")
    )
    return {
        "drivers": recent_df.groupBy(DRIVER).agg(*form_aggs).join(dnf_rates_df, DRIVER),
        "circuits": imputed_df.groupBy(DRIVER, CIRCUIT).agg(
            avg(LABEL).alias("driver_circuit_avg")
        ),
        "points": imputed_df.groupBy(DRIVER, "year").agg(
            F.sum(position_points(LABEL)).alias("driver_season_points")
        ),
        "teams": teams.compute_team_season_means(labelled_df),
    }


def save_forecast_state(
    entries: DataFrame, state_dir: str, training_table: TrainingTable | None = None
) -> None:
    """Save driver and team history, fill values and team names to a new directory, writing the manifest last.

    Pass the entries' ``training_table``, if available, to avoid rebuilding it.
    """
    spark, training_table = (
        entries.sparkSession,
        training_table or build_training_table(entries),
    )

    def save_tables() -> None:
        tables = _build_state_tables(entries)
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(files.join(state_dir, name)),
            tables,
        )

    fill_values, team_names, _ = run_concurrently(
        spark,
        lambda: compute_exact_medians(training_table.unfiltered, FEATURES),
        lambda: teams.build_team_vocabulary(entries),
        save_tables,
    )
    files.write_json_atomic(
        spark,
        files.join(state_dir, MANIFEST_FILE),
        {"fills": fill_values, "teams": team_names},
    )


def add_upcoming_features(state_dir: str, upcoming_df: DataFrame) -> DataFrame:
    """Add the training features to entries without results, as if each directly followed the saved races.

    Upcoming entries are ranked against each other within races and standings, but do not contribute to each
    other's history. Missing values are imputed with the saved fill values, and unknown teams get no flag.
    """
    spark = upcoming_df.sparkSession
    manifest = files.read_json(
        spark,
        files.require_path(
            spark, files.join(state_dir, MANIFEST_FILE), "saved forecast state"
        ),
    )
    fill_values = {
        name: DEFAULT_FILL_VALUE if value is None else value
        for name, value in manifest["fills"].items()
    }
    source_df, tie_break = with_tie_break(coerce_numeric(upcoming_df, KEY_PREDICTORS))
    hot_keys = find_hot_keys_per_grouping(source_df, [BY_RACE, MEETING])

    df = source_df
    for name, join_keys in STATE_KEYS.items():
        df = lookup_join(
            df, read_parquet(spark, files.join(state_dir, name)), join_keys
        )
    df = df.withColumn(
        "driver_season_points",
        when_keys_not_null(coalesce("driver_season_points", lit(0))),
    )
    race_groups = races.group_by_race(source_df, tie_break, hot_keys[BY_RACE])
    df = race_groups.attach(
        df,
        races.grid_columns(source_df, race_groups, fill_values["grid"])
        | races.qualifying_columns(race_groups),
    )
    df = add_season_rank(df, tie_break, hot_keys[MEETING]).withColumn(
        "team_strength", -col("team_mean_pos_year")
    )
    imputed_circuit_avg = coalesce(
        finite_or_null("driver_circuit_avg"),
        "driver_form5",
        lit(fill_values["driver_form5"]),
    )
    df = fill_missing(
        df.withColumn("driver_circuit_avg", imputed_circuit_avg), fill_values
    )
    return teams.add_team_flags(
        df.select(*dict.fromkeys([*upcoming_df.columns, *FEATURES])), manifest["teams"]
    )


def forecast_races(
    state_dir: str, model_path: str, upcoming_df: DataFrame
) -> DataFrame:
    """Apply :func:`add_upcoming_features`, then add a saved model's ``prediction`` and a valid ``predicted_position``."""
    scored_df = load_model(upcoming_df.sparkSession, model_path).predict(
        add_upcoming_features(state_dir, upcoming_df)
    )
    return scored_df.withColumn("predicted_position", round_to_position(PREDICTION))

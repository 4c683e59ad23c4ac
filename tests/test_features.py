"""Tests for feature engineering, covering hand-computed values and invariants."""

import pytest
from pyspark.sql.functions import lit

from chequered.jobs import history
from chequered.operators import driver_features, features, race_features, team_features
from chequered.operators.selection import with_label
from chequered.plans import features as queries
from chequered.sources.tables import load_table, write_parquet
from tests.comparison import assert_tables_equal, get_physical_plan, values

HISTORY_COLUMNS = (
    "driver_form3",
    "driver_form5",
    "driver_circuit_avg",
    "driver_dnf_rate",
    "driver_season_points",
)

# Two drivers' careers. Maps (entry, driver, year, meeting, circuit, position, DNF) to HISTORY_COLUMNS and season rank.
CAREERS = {
    (1, 1, 2024, 1, "A", 1, 0): (None, None, None, None, 0, 1),
    (2, 1, 2024, 2, "B", 3, 0): (1, 1, None, 0, 25, 1),
    (3, 1, 2024, 3, "A", None, 1): (2, 2, 1, 0, 40, 1),
    (4, 1, 2024, 4, "B", 11, 0): (2, 2, 3, 1 / 3, 40, 2),
    (5, 1, 2024, 5, "A", 2, 0): (7, 5, 1, 1 / 4, 40, 2),
    (6, 1, 2025, 6, "A", 4, 0): (6.5, 4.25, 1.5, 1 / 5, 0, 1),
    (7, 2, 2024, 1, "A", 3, 0): (None, None, None, None, 0, 1),
    (8, 2, 2024, 2, "B", 1, 0): (3, 3, None, 0, 15, 2),
    (9, 2, 2024, 3, "A", 2, 0): (2, 2, 3, 0, 40, 1),
    (10, 2, 2024, 4, "B", 10, 0): (2, 2, 1, 0, 58, 1),
    (11, 2, 2024, 5, "A", 1, 0): (13 / 3, 4, 2.5, 0, 59, 1),
    (12, 2, 2025, 6, "A", 5, 0): (13 / 3, 3.4, 2, 0, 0, 1),
}


@pytest.fixture(scope="module")
def careers(table):
    schema = """entry_id long, driver_number long, year int, meeting_key long, circuit_short_name string,
        position double, dnf int"""
    return with_label(table(schema, *reversed(CAREERS)))


@pytest.fixture(scope="module")
def two_races(table):
    """Return race entries without row IDs, so that ordering ties are broken by column values."""
    return table(
        """meeting_key long, driver_number long, year int, session_key_race long, pos_num double, grid double,
        best_qual_sec double, team_name string, circuit_short_name string, dnf int""",
        (1, 4, 2023, 100, 1, 3, 71.0, "Teal", "Harbour", 0),
        (1, 5, 2023, 100, 2, None, 71.0, "Ochre", "Harbour", 0),
        (1, 6, 2023, 100, None, 1, None, "Ochre", "Harbour", 1),
        (2, 4, 2023, 200, 3, 1, 64.5, "Teal", "Quarry", 0),
        (2, 5, 2023, 200, 1, 2, 64.0, "Ochre", "Quarry", None),
        (2, 6, 2023, 200, 6, 4, 66.0, None, "Quarry", 0),
    )


@pytest.mark.usefixtures("either_size")
def test_history_features_match_expected_values(careers):
    df = (
        careers.transform(driver_features.add_driver_form)
        .join(
            driver_features.add_circuit_history(careers).select(
                "entry_id", "driver_circuit_avg"
            ),
            "entry_id",
        )
        .join(
            driver_features.add_dnf_rate(careers).select("entry_id", "driver_dnf_rate"),
            "entry_id",
        )
        .join(
            driver_features.add_season_standings(careers).drop(*careers.columns[1:]),
            "entry_id",
        )
    )
    assert df.orderBy("entry_id").select(
        *HISTORY_COLUMNS, "driver_season_rank"
    ).collect() == list(CAREERS.values())


def test_incremental_history_resumes_from_saved_state(careers, tmp_path):
    first_path, second_path, third_path = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    history.save_state(careers.where("meeting_key <= 2"), first_path)
    second_batch_df = history.extend_history(
        careers.where("meeting_key = 3"), first_path, second_path
    )
    third_batch_df = history.extend_history(
        careers.where("meeting_key > 3"), second_path, third_path
    )
    expected = [
        feature_values[:-1] for entry, feature_values in CAREERS.items() if entry[3] > 2
    ]
    assert (
        second_batch_df.union(third_batch_df)
        .orderBy("entry_id")
        .select(*HISTORY_COLUMNS)
        .collect()
        == expected
    )
    assert [
        state_df.count()
        for state_df in history.load_state(careers.sparkSession, third_path)
    ] == [2, 4]


def test_all_features_match_expected_values(two_races):
    actual = (
        features.add_all_features(two_races)
        .orderBy("meeting_key", "driver_number")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "pos_num": [1, 2, 2, 3, 1, 6],
        "grid_fill": [3, 2, 1, 1, 2, 4],
        "grid_norm": [1, 2 / 3, 1 / 3, 1 / 3, 2 / 3, 4 / 3],
        "best_qual_sec": [71, 71, 66, 64.5, 64, 66],
        "best_qual_rank": [1, 1, 1, 2, 1, 3],
        "team_strength": [-2, -1.5, -1.5, -2, -1.5, -1.5],
        "team_flags": [[0, 1], [1, 0], [1, 0], [0, 1], [1, 0], [0, 0]],
        "driver_form3": [1.5, 1.5, 1.5, 1, 2, 1.5],
        "driver_circuit_avg": [1.5, 1.5, 1.5, 1, 2, 1.5],
        "driver_season_points": [0, 0, 0, 25, 18, 18],
        "driver_season_rank": [1, 1, 1, 1, 2, 2],
        "driver_dnf_rate": [0, 0, 0, 0, 0, 1],
    }
    assert {name: actual[name] for name in expected} == expected
    assert not [name for name in actual if name.startswith("_")]


@pytest.mark.parametrize("unfilled", [(), ("pos_num", "driver_form5")])
def test_single_pass_matches_weekend_then_history_features(spark, dirty_dir, unfilled):
    entries_df = with_label(load_table(spark, dirty_dir, "race_entries"))
    sequential_df = features.add_history_features(
        features.add_weekend_features(entries_df, unfilled), unfilled
    )
    assert_tables_equal(
        features.add_all_features(entries_df, unfilled).select(*sequential_df.columns),
        sequential_df,
    )
    assert sequential_df.where("pos_num IS NULL").isEmpty() == (not unfilled)


@pytest.mark.parametrize(
    ("columns", "added"),
    [
        (["grid"], ["grid_fill", "grid_norm"]),
        (["best_qual_sec", "pos_num"], []),
        (["driver_number", "dnf"], ["driver_dnf_rate"]),
        (
            ["team_name", "year", "pos_num"],
            ["team_mean_pos_year", "team_strength", "team_flags"],
        ),
    ],
)
def test_skips_features_with_missing_input_columns(two_races, columns, added):
    assert sorted(
        features.add_all_features(two_races.select(*columns)).columns
    ) == sorted(columns + added)


def test_all_null_column_is_imputed_only_by_full_pipeline(two_races):
    null_grid_df = two_races.select(
        "driver_number", lit(None).cast("double").alias("grid")
    )
    assert set(values(features.add_weekend_features(null_grid_df), "grid_norm")) == {
        None
    }
    assert set(values(features.add_all_features(null_grid_df), "grid_norm")) == {10.0}


def test_table_without_race_key_is_treated_as_single_race(table):
    grid_df = race_features.add_grid_features(
        table("grid string", ("1",), ("PL",), (" 3 ",), ("2.0",))
    )
    assert values(grid_df, "grid_norm") == [0.25, 0.5, 0.75, 0.5]


def test_encoded_team_names_survive_parquet_round_trip(spark, two_races, tmp_path):
    write_parquet(team_features.add_team_flags(two_races), str(tmp_path / "flags"))
    assert team_features.get_encoded_teams(
        spark.read.parquet(str(tmp_path / "flags"))
    ) == ["Ochre", "Teal"]


def test_driver_form_prunes_columns_and_shuffles_once(spark, tiny_dir):
    plan = get_physical_plan(queries.driver_form(spark, tiny_dir))
    assert (
        "struct<entry_id:bigint,year:int,meeting_key:bigint,driver_number:bigint,position:double>"
        in plan
    )
    assert plan.count(") Exchange") == 1


def test_team_strength_does_not_shuffle_entries(spark, tiny_dir):
    assert ") Exchange" not in get_physical_plan(queries.team_strength(spark, tiny_dir))

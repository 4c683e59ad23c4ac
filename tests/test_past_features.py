"""Tests for point-in-time features, which use only data available before each race. All seasons are synthetic."""

from itertools import product
from unittest.mock import Mock

from chequered.operators import driver_features
from chequered.operators.past_features import PointInTimeFeatures
from tests.comparison import values

ENTRY_SCHEMA = """entry_id long, year int, meeting_key long, session_key_race long, driver_number long, team_name string,
    circuit_short_name string, pos_num double, grid double, best_qual_sec double, dnf double"""


def test_season_rank_is_computed_once_for_seasons_with_same_median_position(
    table, monkeypatch
):
    entries = enumerate(product(range(6), (1, 2, 3)))
    rows = [
        (i, 2022 + race // 2, race, race, car, "Teal", "Ring", car, car, 80 + car, 0)
        for i, (race, car) in entries
    ]
    monkeypatch.setattr(
        driver_features, "add_season_rank", Mock(wraps=driver_features.add_season_rank)
    )
    features = PointInTimeFeatures(table(ENTRY_SCHEMA, *rows))
    for year, n_seasons in ((2023, 2), (2024, 3)):
        assert (
            values(features.for_season(year), "driver_season_rank", "entry_id")
            == [1, 1, 1, 1, 2, 3] * n_seasons
        )
    assert driver_features.add_season_rank.call_count == 1

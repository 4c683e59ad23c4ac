"""Point-in-time features for backtests, which avoid leakage from a race's own weekend or later.

They differ from the standard features in three ways: team strength is the mean over the season's earlier weekends,
driver history excludes other races in the same weekend, and nulls are imputed from the seasons before the test season.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from chequered.functions.positions import position_points
from chequered.operators import driver_features as drivers
from chequered.operators import race_features as races
from chequered.operators import team_features as teams
from chequered.operators.conform import coerce_numeric
from chequered.operators.driver_features import (
    CIRCUIT,
    DRIVER,
    MEETING,
    when_keys_not_null,
)
from chequered.operators.features import (
    BY_DRIVER,
    BY_RACE,
    FEATURE_INPUTS,
    NUMERIC_INPUTS,
    WINDOW_KEYS,
    impute_with_fallbacks,
    with_tie_break,
)
from chequered.operators.medians import compute_exact_medians
from chequered.operators.ordered import OrderedGroups
from chequered.operators.skew import find_hot_keys_per_grouping, salted_join
from chequered.schemas import FEATURES, KEY_COLUMNS, LABEL
from chequered.workspace import materialize_columnar


class PointInTimeFeatures:
    """Point-in-time features of labelled entries, reusable across test seasons.

    The driver and race windows run once. They track sums of non-null results and null counts separately, so each
    season's imputed values can be applied afterwards. Championship ranks are cached and shared by seasons with
    the same median finish.
    """

    def __init__(self, entries: DataFrame):
        source, self._tie_break = with_tie_break(
            coerce_numeric(entries, NUMERIC_INPUTS)
        )
        source = source.select(*FEATURE_INPUTS, *self._tie_break)
        self._hot = find_hot_keys_per_grouping(source, WINDOW_KEYS)
        self._teams = teams.build_team_vocabulary(source)
        race_groups = races.group_by_race(source, self._tie_break, self._hot[BY_RACE])
        careers = drivers.group_by_driver(source, self._tie_break, self._hot[BY_DRIVER])
        form_cols = drivers.form_columns(careers, col(LABEL))

        df = teams.add_team_strength_to_date(source).withColumnRenamed(
            "team_mean_pos_to_date", "team_mean_pos_year"
        )
        df = df.drop("earlier_finishes")
        df = race_groups.attach(
            df,
            {
                "field_size": races.field_size(race_groups),
                **races.qualifying_columns(race_groups),
            },
        )
        is_first_race = careers.sum_before(lit(1), MEETING) == 0
        df = materialize_columnar(
            careers.attach(
                df, {**form_cols, **_prior_sum_columns(careers), "opens": is_first_race}
            )
        )
        join_keys = [DRIVER, *MEETING]
        pre_weekend_form_df = df.where("opens").select(*join_keys, *form_cols)
        is_valid_first_race = (
            col("opens") & when_keys_not_null(lit(True), *MEETING).isNotNull()
        )
        later_races_df = salted_join(
            df.where(~is_valid_first_race).drop(*form_cols),
            pre_weekend_form_df,
            join_keys,
        )
        self._stored = df
        self._rows = df.where(is_valid_first_race).unionByName(later_races_df)
        self._standings: dict[float | None, DataFrame] = {}
        self._standings_lock = Lock()

    def _with_standings(self, median_finish: float | None) -> DataFrame:
        """Return all rows with season points and rank, imputing ``median_finish`` for unclassified drivers."""
        with self._standings_lock:
            if median_finish not in self._standings:
                imputed_points = col("season_gaps") * position_points(
                    lit(median_finish).cast("double")
                )
                points_df = self._rows.withColumn(
                    "driver_season_points",
                    when_keys_not_null(col("points") + imputed_points),
                )
                points_df = points_df.drop("points", "season_gaps", "opens")
                ranked_df = drivers.add_season_rank(
                    points_df, self._tie_break, self._hot[MEETING]
                )
                self._standings[median_finish] = materialize_columnar(ranked_df)
            return self._standings[median_finish]

    def for_season(self, test_year: int) -> DataFrame:
        """Return labels and features through ``test_year``, imputing nulls with medians from earlier years."""
        is_train = col("year") < test_year
        medians = compute_exact_medians(
            self._stored.where(is_train), ["grid", LABEL, "dnf"]
        )
        df = self._with_standings(medians[LABEL]).where(col("year") <= test_year)
        median_finish = lit(medians[LABEL]).cast("double")
        imputed_grid = coalesce("grid", lit(medians["grid"]))
        imputed_visits = when(median_finish.isNotNull(), col("circuit_gaps")).otherwise(
            0
        )
        circuit_sum = col("circuit_sum") + imputed_visits * coalesce(
            median_finish, lit(0)
        )
        retirements = col("retirements") + col("dnf_gaps") * (medians["dnf"] or 0.0)
        feature_cols = {
            "grid_fill": imputed_grid,
            "grid_norm": try_divide(imputed_grid, "field_size"),
            "team_strength": -col("team_mean_pos_year"),
            "driver_circuit_avg": when_keys_not_null(
                try_divide(circuit_sum, col("visits") + imputed_visits), CIRCUIT
            ),
            "driver_dnf_rate": when_keys_not_null(try_divide(retirements, "starts")),
        }
        keys = [name for name in df.columns if name in KEY_COLUMNS]
        features_df = df.withColumns(feature_cols).select(
            *keys, teams.TEAM, LABEL, *FEATURES
        )
        return teams.add_team_flags(
            impute_with_fallbacks(
                features_df, fill_form_first=True, learn_where=is_train
            ),
            self._teams,
        )


def _prior_sum_columns(careers: OrderedGroups) -> dict[str, Column]:
    """Return running sums and null counts over each driver's earlier weekends."""

    def sum_before_weekend(value: Column, within: Sequence[str] = ()) -> Column:
        weekend_keys = list(dict.fromkeys([*within, *MEETING]))
        return careers.sum_before(value, within) - careers.sum_before(
            value, weekend_keys
        )

    unclassified = col(LABEL).isNull().cast("int")
    return {
        "circuit_sum": sum_before_weekend(col(LABEL), [CIRCUIT]),
        "visits": sum_before_weekend(1 - unclassified, [CIRCUIT]),
        "circuit_gaps": sum_before_weekend(unclassified, [CIRCUIT]),
        "starts": sum_before_weekend(lit(1)),
        "retirements": sum_before_weekend(col("dnf")),
        "dnf_gaps": sum_before_weekend(col("dnf").isNull().cast("int")),
        "points": sum_before_weekend(position_points(col(LABEL)), ["year"]),
        "season_gaps": sum_before_weekend(unclassified, ["year"]),
    }

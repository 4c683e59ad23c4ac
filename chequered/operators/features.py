"""Feature pipelines that compute every feature whose input columns exist, then impute missing values.

Imputation covers all numeric non-key columns, including the label: an unclassified driver is assigned the
median finishing position and may earn points from it. List a column in ``unfilled`` to exclude it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from chequered.functions.columns import as_column, composite_sort_key
from chequered.functions.numbers import finite_or_null
from chequered.operators import driver_features as drivers
from chequered.operators import race_features as races
from chequered.operators import team_features as teams
from chequered.operators.conform import coerce_numeric, has_columns, get_measure_columns
from chequered.operators.driver_features import CIRCUIT, DRIVER, MEETING
from chequered.operators.impute import fill_missing, fill_with_medians
from chequered.operators.medians import compute_exact_medians
from chequered.operators.skew import find_hot_keys_per_grouping
from chequered.schemas import ENTRIES, LABEL
from chequered.workspace import materialize_columnar, run_concurrently

# Fallback for features with no valid values; corresponds to a midfield position.
DEFAULT_FILL_VALUE = 10.0

NUMERIC_INPUTS = (LABEL, "grid", "best_qual_sec", "dnf")
FEATURE_INPUTS = (*MEETING, races.RACE, DRIVER, teams.TEAM, CIRCUIT, *NUMERIC_INPUTS)
BY_DRIVER, BY_RACE = (DRIVER,), (races.RACE,)
WINDOW_KEYS = (BY_DRIVER, BY_RACE, MEETING)

# Row ID columns that define insertion order for each source type.
ROW_ID_CANDIDATES = (
    ("entry_id",),
    ("race_line_id", "quali_line_id"),
    ("result_id",),
    ("row_id",),
    ("upcoming_id",),
)
CONTENT_ORDER = "_content_order"


def with_tie_break(entries: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the entries and the tie-break columns that order a driver's rows within a meeting.

    A table without row IDs is sorted by its values, entry schema columns first. Exact duplicates get distinct
    IDs so that all features order them consistently. The table is sorted once and only a compact sort key is
    kept, because the tie-break columns are included in every downstream shuffle and sort.
    """
    for columns in (*ROW_ID_CANDIDATES, (CONTENT_ORDER,)):
        if has_columns(entries, *columns):
            return entries, columns
    schema_columns = [name for name in ENTRIES.names if name in entries.columns]
    extra_columns = [
        name
        for name, dtype in entries.dtypes
        if name not in schema_columns and "map<" not in dtype
    ]
    sort_columns = [
        as_column(name).asc_nulls_last() for name in (*schema_columns, *extra_columns)
    ]
    sorted_df = entries.withColumn(
        CONTENT_ORDER, monotonically_increasing_id()
    ).orderBy(*sort_columns, CONTENT_ORDER)
    # Wrap the ID, since a plain numeric column would be treated as a measure and imputed.
    sort_key = composite_sort_key(monotonically_increasing_id())
    return materialize_columnar(sorted_df.withColumn(CONTENT_ORDER, sort_key)), (
        CONTENT_ORDER,
    )


def add_weekend_features(
    entries: DataFrame, unfilled: Collection[str] = ()
) -> DataFrame:
    """Add the grid, qualifying, team and form features, then impute missing values with medians.

    Columns with no valid values stay null.
    """
    builder = _FeatureBuilder(entries)
    builder.add_weekend()
    features_df = builder.build()
    return fill_with_medians(features_df, get_measure_columns(features_df, unfilled))


def add_history_features(
    entries: DataFrame, unfilled: Collection[str] = ()
) -> DataFrame:
    """Add circuit history, reliability and championship standing, then apply :func:`impute_with_fallbacks`."""
    builder = _FeatureBuilder(entries)
    builder.add_history({})
    return impute_with_fallbacks(builder.build(), unfilled)


def add_all_features(entries: DataFrame, unfilled: Collection[str] = ()) -> DataFrame:
    """Add weekend features and then history features, sharing one shuffle by driver and one checkpoint."""
    builder = _FeatureBuilder(entries)
    medians = builder.add_weekend()
    builder.add_history(
        {name: median for name, median in medians.items() if name not in unfilled}
    )
    return impute_with_fallbacks(builder.build(), unfilled, fill_form_first=True)


def impute_with_fallbacks(
    df: DataFrame,
    unfilled: Collection[str] = (),
    fill_form_first: bool = False,
    learn_where: Column | None = None,
) -> DataFrame:
    """Impute missing circuit averages with recent form, and other missing values with medians.

    Medians are computed from the rows matching ``learn_where`` (all rows by default). Columns without a
    median fall back to ``DEFAULT_FILL_VALUE``.
    """
    form_column = next(
        (name for name in ("driver_form5", "driver_form3") if name in df.columns), None
    )
    fallbacks = {}
    if form_column and has_columns(df, "driver_circuit_avg"):
        fallbacks["driver_circuit_avg"] = coalesce(
            finite_or_null("driver_circuit_avg"), form_column
        )
    train_df = df if learn_where is None else df.where(learn_where)
    medians = compute_exact_medians(
        train_df.withColumns(fallbacks), get_measure_columns(df, unfilled)
    )
    if fill_form_first and form_column in medians:
        df = fill_missing(df, {form_column: medians[form_column]})
    return fill_missing(df.withColumns(fallbacks), medians, DEFAULT_FILL_VALUE)


class _FeatureBuilder:
    """Collects the features supported by the input schema and computes them together, without imputing the output."""

    def __init__(self, entries: DataFrame):
        self._helpers = [] if has_columns(entries, CONTENT_ORDER) else [CONTENT_ORDER]
        self._source, self._tie_break = with_tie_break(
            coerce_numeric(entries, NUMERIC_INPUTS)
        )
        self._rows = self._source
        self._hot = find_hot_keys_per_grouping(
            self._source, [keys for keys in WINDOW_KEYS if self._has(*keys)]
        )
        self._careers = None
        if self._has(DRIVER):
            self._careers = drivers.group_by_driver(
                self._source, self._tie_break, self._hot[BY_DRIVER]
            )
        self._career_columns: dict[str, Column] = {}
        self._teams: list[str] | None = None

    def _has(self, *columns: str) -> bool:
        return has_columns(self._source, *columns)

    def add_weekend(self) -> dict[str, float | None]:
        """Register the weekend features and return the medians used to impute feature inputs."""
        source_df = self._source
        medians, race_groups, self._teams, df = run_concurrently(
            source_df.sparkSession,
            lambda: compute_exact_medians(
                source_df, [name for name in ("grid", LABEL, "dnf") if self._has(name)]
            ),
            lambda: races.group_by_race(
                source_df, self._tie_break, self._hot.get(BY_RACE)
            ),
            lambda: (
                teams.build_team_vocabulary(source_df)
                if self._has(teams.TEAM)
                else None
            ),
            lambda: (
                teams.add_team_strength(source_df)
                if self._has(*teams.TEAM_SEASON, LABEL)
                else source_df
            ),
        )
        columns = (
            races.grid_columns(source_df, race_groups, medians["grid"])
            if self._has("grid")
            else {}
        )
        if race_groups and self._has("best_qual_sec"):
            columns |= races.qualifying_columns(race_groups)
        self._rows = (
            race_groups.attach(df, columns)
            if race_groups and columns
            else df.withColumns(columns)
        )
        if self._has(DRIVER, LABEL, *MEETING):
            self._career_columns |= drivers.form_columns(self._careers, col(LABEL))
        return medians

    def add_history(self, fill_values: Mapping[str, float | None]) -> None:
        """Register the history features, using ``fill_values`` for missing finishing positions and DNF flags."""
        finish_position = coalesce(LABEL, lit(fill_values.get(LABEL)))
        if self._has(DRIVER, "dnf"):
            dnf_flag = coalesce("dnf", lit(fill_values.get("dnf")), lit(0.0))
            self._career_columns |= {
                "dnf": dnf_flag,
                **drivers.reliability_columns(self._careers, dnf_flag),
            }
        if self._has(DRIVER, LABEL, *MEETING):
            self._career_columns |= drivers.points_columns(
                self._careers, finish_position
            )
        if self._has(DRIVER, CIRCUIT, LABEL):
            self._career_columns |= drivers.circuit_columns(
                self._careers, finish_position
            )

    def build(self) -> DataFrame:
        """Compute and materialize the registered features, since median computation scans them several times."""
        df = (
            self._careers.attach(self._rows, self._career_columns)
            if self._career_columns
            else self._rows
        )
        if "driver_season_points" in self._career_columns:
            df = drivers.add_season_rank(df, self._tie_break, self._hot[MEETING])
        df = materialize_columnar(df.drop(*self._helpers))
        return df if self._teams is None else teams.add_team_flags(df, self._teams)

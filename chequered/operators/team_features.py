"""Team strength features and one-hot encoding. Team names match exactly, and an empty string is a valid name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    avg,
    col,
    concat,
    count,
    lit,
    try_divide,
    when,
)

from chequered.functions.columns import array_literal
from chequered.functions.numbers import finite_or_null
from chequered.operators.ordered import OrderedGroups
from chequered.operators.skew import collect_bounded, lookup_join, salted_join
from chequered.schemas import LABEL, TEAM_FLAGS
from chequered.workspace import materialize

TEAM = "team_name"
TEAM_SEASON = ("year", TEAM)

# Cap the vocabulary because every row stores one flag per team. Higher cardinality means the values are not team names.
MAX_TEAMS = 100_000


def compute_team_season_means(entries: DataFrame, finish_col: str = LABEL) -> DataFrame:
    """Compute ``team_mean_pos_year``, the mean finish per team and season, excluding null team names."""
    team_entries = entries.where(col(TEAM).isNotNull())
    return team_entries.groupBy(*TEAM_SEASON).agg(
        avg(finite_or_null(finish_col)).alias("team_mean_pos_year")
    )


def add_team_strength(entries: DataFrame, finish_col: str = LABEL) -> DataFrame:
    """Add ``team_mean_pos_year``, the team's mean finish that season, and its negation ``team_strength``.

    The mean covers the whole season, including the current and later races, so it leaks the label.
    Use :func:`add_team_strength_to_date` to avoid leakage.
    """
    joined_df = lookup_join(
        entries.drop("team_mean_pos_year"),
        compute_team_season_means(entries, finish_col),
        TEAM_SEASON,
    )
    return joined_df.withColumn("team_strength", -col("team_mean_pos_year"))


def add_team_strength_to_date(entries: DataFrame, finish_col: str = LABEL) -> DataFrame:
    """Add the count and mean of the team's finishes over the season's earlier weekends."""
    keys = [*TEAM_SEASON, "meeting_key"]
    weekend_totals = materialize(
        entries.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.sum(finite_or_null(finish_col)).alias("finish_sum"),
            count(finite_or_null(finish_col)).alias("finishes"),
        )
    )
    season_groups = OrderedGroups(weekend_totals, TEAM_SEASON, ["meeting_key"])
    finish_count = season_groups.sum_before("finishes")
    mean = try_divide(season_groups.sum_before("finish_sum"), finish_count)
    to_date_df = season_groups.attach(
        weekend_totals,
        {"earlier_finishes": finish_count, "team_mean_pos_to_date": mean},
    )
    return salted_join(entries, to_date_df.drop("finish_sum", "finishes"), keys).fillna(
        {"earlier_finishes": 0}
    )


def build_team_vocabulary(entries: DataFrame) -> list[str]:
    """Return the distinct non-null team names, sorted by code point."""
    names_df = entries.select(TEAM).dropna().distinct()
    return sorted(
        name for (name,) in collect_bounded(names_df, MAX_TEAMS, "team names")
    )


def add_team_flags(entries: DataFrame, teams: Sequence[str] | None = None) -> DataFrame:
    """One-hot encode the team name as the ``team_flags`` array, which is all zeros for a null or unknown team.

    The vocabulary is stored in the column metadata, which is preserved in Parquet; see :func:`get_encoded_teams`.
    """
    teams = build_team_vocabulary(entries) if teams is None else list(teams)
    position = array_position(array_literal(teams, "string"), col(TEAM)).cast("int")
    zero = lit(0)
    one_hot = concat(
        array_repeat(zero, position - 1),
        lit([1]),
        array_repeat(zero, len(teams) - position),
    )
    flags = when(position > 0, one_hot).otherwise(array_repeat(zero, len(teams)))
    return entries.drop(TEAM_FLAGS).select(
        "*", flags.alias(TEAM_FLAGS, metadata={"teams": teams})
    )


def get_encoded_teams(df: DataFrame) -> list[str] | None:
    """Return the team name for each element of ``team_flags``, or None if the column or its metadata is missing."""
    return (
        df.schema[TEAM_FLAGS].metadata.get("teams")
        if TEAM_FLAGS in df.columns
        else None
    )

"""Features that compare a driver with the other drivers in the same race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from chequered.operators.conform import coerce_numeric, has_columns
from chequered.operators.medians import compute_exact_medians
from chequered.operators.ordered import OrderedGroups
from chequered.operators.skew import HotKeys

RACE = "session_key_race"


def group_by_race(
    entries: DataFrame, tie_break: Sequence[str], hot: HotKeys | None = None
) -> OrderedGroups | None:
    """Group entries by race, fastest qualifier first. Return None if the race or driver column is missing."""
    if not has_columns(entries, RACE, "driver_number"):
        return None
    sort_cols = ["best_qual_sec"] if has_columns(entries, "best_qual_sec") else []
    return OrderedGroups(entries, [RACE], [*sort_cols, *tie_break], hot)


def field_size(race_groups: OrderedGroups) -> Column:
    """Count the entries in each race that have a non-null driver number."""
    return when(
        col(RACE).isNotNull(),
        race_groups.total(col("driver_number").isNotNull().cast("int")),
    )


def grid_columns(
    entries: DataFrame, race_groups: OrderedGroups | None, median_grid: float | None
) -> dict[str, Column]:
    """Return the imputed and normalized grid positions. Without race groups, the field size is the row count."""
    imputed_grid = coalesce("grid", lit(median_grid))
    size = lit(entries.count()) if race_groups is None else field_size(race_groups)
    return {"grid_fill": imputed_grid, "grid_norm": try_divide(imputed_grid, size)}


def qualifying_columns(race_groups: OrderedGroups) -> dict[str, Column]:
    """Return the qualifying time rank within each race, both raw and normalized by field size."""
    rank = when(col(RACE).isNotNull(), race_groups.rank())
    return {
        "best_qual_rank": rank,
        "qual_rank_norm": try_divide(rank, field_size(race_groups)),
    }


def add_grid_features(
    entries: DataFrame, tie_break: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Add ``grid_fill`` (grid position imputed with the global median) and ``grid_norm`` (divided by field size).

    The field size counts the race's rows with a non-null driver number. Values are not clipped.
    """
    entries = coerce_numeric(entries, ["grid"])
    race_groups = group_by_race(entries.drop("best_qual_sec"), tie_break)
    columns = grid_columns(
        entries, race_groups, compute_exact_medians(entries, ["grid"])["grid"]
    )
    return (
        entries.withColumns(columns)
        if race_groups is None
        else race_groups.attach(entries, columns)
    )


def add_qualifying_rank(
    entries: DataFrame, tie_break: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Add ``best_qual_rank`` and ``qual_rank_norm``. Ties share the lowest rank; null times get a null rank."""
    entries = coerce_numeric(entries, ["best_qual_sec"])
    race_groups = group_by_race(entries, tie_break)
    return (
        entries
        if race_groups is None
        else race_groups.attach(entries, qualifying_columns(race_groups))
    )

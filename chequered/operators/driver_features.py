"""Features computed from a driver's previous races. A row's own result is excluded to prevent target leakage.

Rows are ordered by year, then meeting, then the ``tie_break`` columns. Rows with a null driver get null features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from chequered.functions.numbers import finite_or_null, mean_ignoring_nulls
from chequered.functions.positions import POINTS, position_points
from chequered.operators.conform import as_number
from chequered.operators.ordered import OrderedGroups
from chequered.operators.skew import HotKeys, find_hot_keys
from chequered.schemas import LABEL
from chequered.workspace import materialize, materialize_columnar

DRIVER = "driver_number"
CIRCUIT = "circuit_short_name"
MEETING = ("year", "meeting_key")
FORM_WINDOW_SIZES = (3, 5)


def group_by_driver(
    entries: DataFrame, tie_break: Sequence[str], hot: HotKeys | None = None
) -> OrderedGroups:
    """Group entries by driver in chronological order."""
    time_columns = [name for name in MEETING if name in entries.columns]
    return OrderedGroups(entries, [DRIVER], [*time_columns, *tie_break], hot)


def when_keys_not_null(value: Column, *keys: str) -> Column:
    """Return ``value`` when the driver and all ``keys`` are non-null, otherwise null."""
    keys_not_null = col(DRIVER).isNotNull()
    for key in keys:
        keys_not_null &= col(key).isNotNull()
    return when(keys_not_null, value)


def form_columns(
    by_driver: OrderedGroups, finish: Column, spans: Sequence[int] = FORM_WINDOW_SIZES
) -> dict[str, Column]:
    """Return the mean finish over each window of previous rows. Nulls count towards the window but not the mean."""
    lags = by_driver.previous(finish, max(spans))
    return {
        f"driver_form{span}": when_keys_not_null(mean_ignoring_nulls(*lags[:span]))
        for span in spans
    }


def circuit_columns(by_driver: OrderedGroups, finish: Column) -> dict[str, Column]:
    """Return the mean of the driver's previous finishes at the row's circuit."""
    return {
        "driver_circuit_avg": when_keys_not_null(
            by_driver.mean_before(finish, [CIRCUIT]), CIRCUIT
        )
    }


def reliability_columns(
    by_driver: OrderedGroups, dnf_flag: Column
) -> dict[str, Column]:
    """Return the driver's DNF rate over previous rows. A null outcome counts as a finish."""
    return {
        "driver_dnf_rate": when_keys_not_null(
            by_driver.mean_before(coalesce(dnf_flag, lit(0)))
        )
    }


def points_columns(
    by_driver: OrderedGroups, finish: Column, points: Sequence[int] = POINTS
) -> dict[str, Column]:
    """Return the driver's cumulative season points before the current row."""
    return {
        "driver_season_points": when_keys_not_null(
            by_driver.sum_before(position_points(finish, points), ["year"]), "year"
        )
    }


def add_driver_form(
    entries: DataFrame,
    finish: str = LABEL,
    spans: Sequence[int] = FORM_WINDOW_SIZES,
    tie_break: Sequence[str] = ("entry_id",),
) -> DataFrame:
    """Add the rolling means ``driver_form3`` and ``driver_form5``, which do not reset between seasons."""
    by_driver = group_by_driver(entries, tie_break)
    return by_driver.attach(
        entries, form_columns(by_driver, finite_or_null(finish), spans)
    )


def add_circuit_history(
    entries: DataFrame, finish: str = LABEL, tie_break: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Add ``driver_circuit_avg``, which is null in a driver's first race at a circuit."""
    by_driver = group_by_driver(entries, tie_break)
    return by_driver.attach(entries, circuit_columns(by_driver, finite_or_null(finish)))


def add_dnf_rate(
    entries: DataFrame, tie_break: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Add ``driver_dnf_rate``, which is null in a driver's first race."""
    by_driver = group_by_driver(entries, tie_break)
    return by_driver.attach(
        entries, reliability_columns(by_driver, as_number(entries, "dnf"))
    )


def add_season_rank(
    entries: DataFrame, tie_break: Sequence[str], hot_meetings: HotKeys
) -> DataFrame:
    """Add ``driver_season_rank``: the rank by ``driver_season_points`` within each meeting."""
    entries = materialize_columnar(entries) if hot_meetings else entries
    by_meeting = OrderedGroups(
        entries, MEETING, [-col("driver_season_points"), *tie_break], hot_meetings
    )
    return by_meeting.attach(
        entries, {"driver_season_rank": when_keys_not_null(by_meeting.rank(), *MEETING)}
    )


def add_season_standings(
    entries: DataFrame,
    finish: str = LABEL,
    points: Sequence[int] = POINTS,
    tie_break: Sequence[str] = ("entry_id",),
) -> DataFrame:
    """Add each driver's championship points and rank going into the race."""
    by_driver = group_by_driver(entries, tie_break)
    points_df = by_driver.attach(
        entries, points_columns(by_driver, col(finish), points)
    )
    return add_season_rank(points_df, tie_break, find_hot_keys(entries, MEETING))


def compute_final_standings(
    entries: DataFrame, finish: str = "position", points: Sequence[int] = POINTS
) -> DataFrame:
    """Compute the final standings for each season. Drivers tied on points share the minimum rank."""
    totals_df = materialize(
        entries.where(col(DRIVER).isNotNull())
        .groupBy("year", DRIVER)
        .agg(
            F.sum(position_points(finish, points)).alias("points"),
            count("*").alias("starts"),
            count_if((col(finish) >= 1) & (col(finish) < 2)).alias("wins"),
        )
    )
    by_season = OrderedGroups(totals_df, ["year"], [-col("points"), DRIVER])
    return by_season.attach(totals_df, {"final_rank": by_season.rank()})

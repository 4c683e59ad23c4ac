"""Finishing-position expressions: validation, points, DNF flags and prediction rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, rint, when

from chequered.functions.columns import ColumnOrName, array_literal, as_column
from chequered.functions.numbers import clip, finite_or_null

LAST_POSITION = 20

# Championship points for first to tenth place.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def is_valid_position(position: ColumnOrName, last: int = LAST_POSITION) -> Column:
    """Check that a position is between 1 and ``last``. Fractional values are valid; null and NaN are not."""
    return as_column(position).between(1, last)


def position_points(position: ColumnOrName, points: Sequence[int] = POINTS) -> Column:
    """Return the points for a position truncated toward zero, or 0 for null and non-scoring positions."""
    position = as_column(position)
    is_scoring = (position >= 1) & (position < len(points) + 1)
    return when(
        is_scoring, get(array_literal(points, "int"), position.try_cast("int") - 1)
    ).otherwise(0)


def dnf_flag(time_or_reason: ColumnOrName) -> Column:
    """Return 0 if the result starts with a digit or ``+`` (a time or gap), otherwise 1 (did not finish)."""
    return when(as_column(time_or_reason).rlike(r"\A[+0-9]"), 0).otherwise(1)


def round_to_position(estimate: ColumnOrName, last: int = LAST_POSITION) -> Column:
    """Convert a regression output to a position from 1 to ``last``, rounding half to even."""
    return rint(clip(finite_or_null(estimate), 1, last)).cast("int")


def grid_baseline(grid: ColumnOrName, last: int = LAST_POSITION) -> Column:
    """Predict that a driver finishes in their grid position, defaulting to ``last`` if it is missing."""
    return coalesce(clip(finite_or_null(grid), 1, last).cast("int"), lit(last))

"""Row filtering and feature selection for model training."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from chequered.functions.positions import is_valid_position
from chequered.operators.conform import (
    as_number,
    coerce_numeric,
    get_measure_columns,
    get_numeric_columns,
)
from chequered.schemas import FEATURES, LABEL, SESSION_PREFIXES, TEAM_FLAGS

KEY_PREDICTORS = ("grid", "best_qual_sec")


def require_target(rows: DataFrame, target: str) -> None:
    """Raise ``KeyError`` if the target column is missing."""
    if target not in rows.columns:
        raise KeyError(f"The table has no target column {target!r}")


def with_label(rows: DataFrame, target: str = "position") -> DataFrame:
    """Add the label ``pos_num``: the target column read as a number."""
    require_target(rows, target)
    return rows.withColumn(LABEL, as_number(rows, target))


def drop_missing(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows without a numeric value in ``column``. Return the input unchanged if the column is missing."""
    return (
        rows.where(as_number(rows, column).isNotNull())
        if column in rows.columns
        else rows
    )


def filter_trainable(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows with a finishing position from 1 to 20 and either a grid position or a qualifying time.

    If both predictor columns are missing, the table must have at least one other numeric measure.
    """
    require_target(rows, label)
    predictors = [name for name in KEY_PREDICTORS if name in rows.columns]
    if not predictors and not get_measure_columns(rows, [label]):
        raise ValueError("The table has no numeric feature to train on")
    finishers = coerce_numeric(rows.where(is_valid_position(label)), predictors)
    return finishers.dropna(how="all", subset=predictors) if predictors else finishers


def select_features(
    rows: DataFrame, label: str = LABEL, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the available engineered features, followed by the team indicators.

    Indicators are the ``team_flags`` array and any numeric or boolean ``team_*`` column. If there are no
    features or indicators, fall back to all numeric columns except the label and ``exclude``.
    """
    require_target(rows, label)
    indicator_cols = [
        field.name
        for field in rows.schema
        if field.name.startswith("team_")
        and (
            field.name == TEAM_FLAGS
            or isinstance(field.dataType, (NumericType, BooleanType))
        )
    ]
    available_cols = set(rows.columns) - {label, *exclude}
    feature_cols = [
        name
        for name in dict.fromkeys([*FEATURES, *indicator_cols])
        if name in available_cols
    ]
    return feature_cols or get_numeric_columns(rows, {label, *exclude})


def get_session_measure_columns(
    weekends: DataFrame, prefixes: Sequence[str] = SESSION_PREFIXES
) -> list[str]:
    """Return the names of the practice and qualifying measure columns, matched by prefix."""
    return [name for name in weekends.columns if name.startswith(tuple(prefixes))]

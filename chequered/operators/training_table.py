"""Build a labelled feature table for model training from stored entries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chequered.functions.columns import as_column
from chequered.operators.features import (
    FEATURE_INPUTS,
    add_all_features,
    with_tie_break,
)
from chequered.operators.selection import (
    KEY_PREDICTORS,
    select_features,
    filter_trainable,
    with_label,
)
from chequered.operators.splits import TEST_YEAR, split_for_training
from chequered.schemas import KEY_COLUMNS


@dataclass(frozen=True)
class TrainingTable:
    """Imputed rows with valid labels, their ordered feature names, and the tie-break columns for sorting.

    ``unfiltered`` also includes entries whose finishing position is out of range.
    """

    rows: DataFrame
    features: list[str]
    tie_break: tuple[str, ...]
    year_column: str
    unfiltered: DataFrame

    def split(self, test_year: int = TEST_YEAR) -> DataFrame:
        """Add the train/test ``side`` column, splitting by season if possible, else 80/20 chronologically."""
        return split_for_training(
            self.rows, self.tie_break, self.year_column, test_year
        )


def build_training_table(
    entries: DataFrame,
    target: str = "position",
    year_column: str = "year",
    id_columns: Collection[str] = (),
) -> TrainingTable:
    """Add the label and features to all entries, then filter to finishing positions 1 to 20.

    Filtering comes last, so dropped rows still contribute to history features and medians, and unclassified
    drivers are kept with the median position. ``id_columns`` are neither used as features nor to derive them.
    """
    labelled, tie_break = with_tie_break(with_label(entries, target))
    labelled = labelled.drop(
        *(name for name in id_columns if name not in (*tie_break, year_column))
    )
    if set(KEY_PREDICTORS) & set(labelled.columns):
        # Engineered features will be available, so prune other columns to avoid shuffling and imputing them.
        required_columns = {
            *KEY_COLUMNS,
            *FEATURE_INPUTS,
            *select_features(labelled),
            *tie_break,
            year_column,
        }
        labelled = labelled.select(
            *(as_column(name) for name in labelled.columns if name in required_columns)
        )
    unfiltered = add_all_features(labelled, unfilled=[year_column])
    trainable = filter_trainable(unfiltered)
    features = select_features(trainable, exclude=[target, *tie_break, *id_columns])
    if not features:
        raise ValueError("The table has no numeric feature to train on")
    return TrainingTable(trainable, features, tie_break, year_column, unfiltered)

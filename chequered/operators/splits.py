"""Train/test splits, with each row's assignment stored in the ``side`` column."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from chequered.functions.columns import as_column
from chequered.operators.conform import has_columns
from chequered.operators.ordered import number_rows

log = logging.getLogger(__name__)

SIDE, TRAIN, TEST = "side", "train", "test"
TEST_YEAR = 2025
TRAIN_FRACTION = 0.8


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame that has a ``side`` column."""
    return df.where(col(SIDE) == TRAIN), df.where(col(SIDE) == TEST)


def split_by_year(
    df: DataFrame, year_column: str = "year", test_year: int = TEST_YEAR
) -> DataFrame:
    """Assign ``test_year`` to the test set and earlier years to the training set, dropping later and null years.

    If the year column is missing, all rows are assigned to the training set.
    """
    if year_column not in df.columns:
        return df.withColumn(SIDE, lit(TRAIN))
    year = as_column(year_column)
    return df.where(year <= test_year).withColumn(
        SIDE, when(year < test_year, TRAIN).otherwise(TEST)
    )


def number_chronologically(
    df: DataFrame, tie_break: Sequence[str] = ("entry_id",)
) -> tuple[DataFrame, int]:
    """Add ``row_no`` ordered by year, meeting and driver, or by ``tie_break`` alone if any of those is missing.

    Also returns the row count.
    """
    if has_columns(df, "year", "meeting_key", "driver_number"):
        return number_rows(
            df, ["meeting_key", "driver_number", *tie_break], "row_no", season="year"
        )
    return number_rows(df, tie_break, "row_no")


def split_chronologically(
    df: DataFrame,
    tie_break: Sequence[str] = ("entry_id",),
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Assign the earliest rows to training and the rest to test. The split is exact, even if it divides a race."""
    numbered_df, row_count = number_chronologically(df, tie_break)
    train_size = max(1, int(row_count * train_fraction))
    if train_size >= row_count:
        raise ValueError(f"{row_count} rows are too few for a training and a test side")
    return numbered_df.withColumn(
        SIDE, when(col("row_no") <= train_size, TRAIN).otherwise(TEST)
    )


def split_for_training(
    df: DataFrame,
    tie_break: Sequence[str],
    year_column: str = "year",
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Split by year, falling back to a chronological split if the training or test set would be empty."""
    split_df = split_by_year(df, year_column, test_year)
    if all(
        split_df.agg(*(count_if(col(SIDE) == split) for split in (TRAIN, TEST))).first()
    ):
        return split_df
    log.warning(
        "Holding out %d leaves a side empty, so the ordered split is used", test_year
    )
    return split_chronologically(df, tie_break).drop("row_no")

"""Group k-fold cross-validation that keeps all rows of a race weekend in the same fold."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, get

from chequered.operators.ordered import OrderedGroups
from chequered.operators.skew import find_hot_keys, lookup_join
from chequered.workspace import materialize, create_small_dataframe

FOLD = "fold"
DEFAULT_FOLDS = 5

_FOLD_RANGE_SCHEMA = "row_count long, start long, stop long, folds array<int>"


class _FoldRange(NamedTuple):
    """An index range ``[start, stop)`` of equally sized meetings, assigned round-robin to ``folds``."""

    row_count: int
    start: int
    stop: int
    folds: list[int]


def assign_meeting_folds(
    df: DataFrame, num_folds: int = DEFAULT_FOLDS, fill_all: bool = False
) -> DataFrame:
    """Return the ``row_count`` and assigned ``fold`` of each meeting.

    Meetings are ordered by descending size, then descending key, and each goes to the fold with the fewest rows.
    This greedy rule looks sequential, but it depends only on the number of meetings of each size, and n rows
    allow fewer than sqrt(2n) distinct sizes. Assignments are computed from those counts and joined back.
    If ``fill_all`` is set, raise ``ValueError`` when there are fewer meetings than folds.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    meetings_df = materialize(
        df.dropna(subset=["meeting_key"])
        .groupBy("meeting_key")
        .agg(F.count("*").alias("row_count"))
    )
    size_counts = sorted(
        meetings_df.groupBy("row_count").count().collect(), reverse=True
    )
    num_meetings = sum(count for _, count in size_counts)
    if fill_all and num_meetings < num_folds:
        raise ValueError(f"{num_meetings} meetings cannot fill {num_folds} folds")
    ranges_df = create_small_dataframe(
        df.sparkSession,
        _allocate_fold_ranges(size_counts, num_folds),
        _FOLD_RANGE_SCHEMA,
    )
    desc_key = bitwise_not(col("meeting_key").cast("long"))
    size_groups = OrderedGroups(
        meetings_df,
        ["row_count"],
        [desc_key],
        find_hot_keys(meetings_df, ["row_count"], num_meetings),
    )
    index = col("index")
    fold = get("folds", ((index - col("start")) % F.size("folds")).cast("int"))
    return (
        size_groups.attach(meetings_df, {"index": size_groups.row_number() - 1})
        .join(ranges_df, "row_count")
        .where((index >= col("start")) & (index < col("stop")))
        .select("meeting_key", "row_count", fold.alias(FOLD))
    )


def _allocate_fold_ranges(
    size_counts: Sequence[tuple[int, int]], num_folds: int
) -> Iterator[_FoldRange]:
    """Yield fold ranges for ``(size, number of meetings)`` pairs without iterating over individual meetings.

    A fold's level is its row count floor-divided by the current meeting size. Folds at the lowest level
    receive meetings round-robin, in a fixed order, until they reach the next lowest fold's level.
    """
    fold_sizes = [0] * num_folds
    for size, count in size_counts:
        num_assigned = 0
        while num_assigned < count:
            min_level, *higher_levels = sorted(
                {fold_size // size for fold_size in fold_sizes}
            )
            target_folds = sorted(
                (
                    fold
                    for fold in range(num_folds)
                    if fold_sizes[fold] // size == min_level
                ),
                key=fold_sizes.__getitem__,
            )
            batch_size = min(
                count - num_assigned,
                (
                    (higher_levels[0] - min_level) * len(target_folds)
                    if higher_levels
                    else math.inf
                ),
            )
            yield _FoldRange(
                size, num_assigned, num_assigned + batch_size, target_folds
            )
            for offset, fold in enumerate(target_folds):
                fold_sizes[fold] += size * len(
                    range(offset, batch_size, len(target_folds))
                )
            num_assigned += batch_size


def with_folds(
    df: DataFrame, num_folds: int = DEFAULT_FOLDS, fill_all: bool = True
) -> DataFrame:
    """Add a ``fold`` column, which is null for rows without a ``meeting_key``."""
    assignments_df = assign_meeting_folds(df, num_folds, fill_all).drop("row_count")
    return lookup_join(df, assignments_df, ["meeting_key"])

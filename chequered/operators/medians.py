"""Distributed exact medians that avoid collecting a column on a single node.

Spark's built-in ``median`` buffers every distinct value in a single task, and ``percentile_approx`` does not
average the two middle values. Nulls and non-finite numbers are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, lit, log2, posexplode, when

from chequered.functions.columns import array_literal, as_column
from chequered.functions.numbers import finite_or_null, is_finite
from chequered.operators.ordered import OrderedGroups
from chequered.workspace import materialize

BINS_PER_DOUBLING = 128
BINS_PER_RANGE = 4096


class _SearchRange(NamedTuple):
    """The value range ``[low, high]`` and the ranks of the column's two middle values within it."""

    low: float
    high: float
    lower_rank: int
    upper_rank: int


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str] | Mapping[object, Column]
) -> dict:
    """Return the median of each named column or labelled expression, or None if it has no valid values.

    A log-scale histogram locates the bin containing the median, and further histograms subdivide that bin
    until it holds one distinct value. Each pass is a single scan with map-side aggregation that covers all
    columns and returns a bounded number of bins. Positions and counts need one scan, lap times need
    two, and any double column needs at most five.
    """
    exprs = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: as_column(name) for name in columns}
    )
    medians = dict.fromkeys(exprs)
    ranges: dict[object, _SearchRange] = {}
    pending = list(exprs)
    while pending:
        bins = _histograms(
            df, [exprs[label] for label in pending], list(ranges.values())
        )
        results = {
            pending[index]: _narrow_search_range(hist, ranges.get(pending[index]))
            for index, hist in bins.groupby("index")
        }
        ranges = {
            label: result
            for label, result in results.items()
            if isinstance(result, _SearchRange)
        }
        medians.update(
            {label: result for label, result in results.items() if label not in ranges}
        )
        pending = list(ranges)
    return medians


def compute_log_histograms(
    df: DataFrame, exprs: Sequence[Column]
) -> list[pd.DataFrame]:
    """Return ascending bins (``size``, ``low``, ``high``) for each expression. Bins are narrowest near zero."""
    bins = _histograms(df, exprs, []).sort_values("low")
    return [bins[bins["index"] == index] for index in range(len(exprs))]


def _histograms(
    df: DataFrame, exprs: Sequence[Column], ranges: Sequence[_SearchRange]
) -> pd.DataFrame:
    """Compute each bin's count, min and max, over each expression's range or all finite values if none is given."""
    unpivoted_df = df.select(_posexplode_values(exprs).alias("index", "value"))
    value = col("value")
    if ranges:
        low = get(lit([bounds.low for bounds in ranges]), "index")
        high = get(lit([bounds.high for bounds in ranges]), "index")
        in_range = value.between(low, high)
        bin_id = floor((value - low) / (high - low) * BINS_PER_RANGE)
    else:
        magnitude = floor(log2(F.abs(value)) * BINS_PER_DOUBLING)
        in_range = is_finite(value)
        bin_id = magnitude * 2 + (value > 0).cast("int")
    bin_groups = unpivoted_df.where(in_range).groupBy("index", bin_id.alias("cell"))
    summary_df = bin_groups.agg(
        F.count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return summary_df.toArrow().to_pandas()


def _narrow_search_range(
    bins: pd.DataFrame, current_range: _SearchRange | None
) -> float | _SearchRange:
    """Return the median if the bins determine it, otherwise the range of the bin containing both middle values."""
    bins = bins.sort_values("low")
    sizes = bins["size"].tolist()
    lows = bins["low"].tolist()
    highs = bins["high"].tolist()
    cumulative_counts = bins["size"].cumsum().to_numpy()
    count = int(cumulative_counts[-1])
    ranks = (
        (current_range.lower_rank, current_range.upper_rank)
        if current_range
        else ((count + 1) // 2, count // 2 + 1)
    )
    lower_bin, upper_bin = cumulative_counts.searchsorted(ranks)
    if lower_bin != upper_bin:
        return highs[lower_bin] / 2 + lows[upper_bin] / 2
    if lows[lower_bin] == highs[lower_bin]:
        return lows[lower_bin]
    rank_offset = int(cumulative_counts[lower_bin]) - sizes[lower_bin]
    return _SearchRange(
        lows[lower_bin],
        highs[lower_bin],
        ranks[0] - rank_offset,
        ranks[1] - rank_offset,
    )


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str = "column_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot numeric columns into rows of column name and value. Non-finite values become null."""
    unpivoted_df = df.select(
        *map(as_column, id_columns),
        _posexplode_values(map(as_column, columns)).alias("_index", "_value"),
    )
    column_name = get(array_literal(columns, "string"), "_index")
    return unpivoted_df.select(
        *map(as_column, id_columns),
        column_name.alias(var_name),
        finite_or_null("_value").alias(value_name),
    )


def _posexplode_values(exprs: Iterable[Column]) -> Column:
    return posexplode(
        array(*(expr.cast("double") for expr in exprs)).cast("array<double>")
    )


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the present and missing counts, minimum, exact median and maximum for each group.

    Unlike :func:`compute_exact_medians`, this scales to any number of groups by ranking each group's distinct values.
    """
    counts_df = materialize(
        df.groupBy(*keys, finite_or_null(value_column).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    value = col("value")
    valid_count = when(value.isNotNull(), col("copies")).otherwise(0)
    groups = OrderedGroups(counts_df, keys, [value])
    ranked_df = groups.attach(
        counts_df,
        {"below": groups.sum_before(valid_count), "present": groups.total(valid_count)},
    )
    midpoint = col("present") / 2
    middle_value = when(
        (col("below") <= midpoint) & (col("below") + valid_count >= midpoint), value
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum(valid_count).alias("present_count"),
        F.sum(col("copies") - valid_count).alias("missing_count"),
        F.min(value).alias("min_value"),
        (F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("median_value"),
        F.max(value).alias("max_value"),
    )

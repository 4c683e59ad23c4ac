"""Exact window functions that stay parallel on skewed data.

A plain window sends each group to one task. Here each hot key is range-partitioned into blocks of consecutive rows.
The window runs within each block, and a small table of per-block aggregates is joined back to account for the
other blocks. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    lit,
    reverse,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from chequered.functions.columns import (
    ColumnOrName,
    lookup_by_key,
    as_column,
    nulls_last,
    composite_sort_key,
)
from chequered.operators.skew import (
    MAX_SEASONS,
    SAMPLE_SEED,
    SAMPLES_PER_BLOCK,
    HotKeys,
    broadcast_if_small,
    collect_bounded,
    find_hot_keys,
    key_hash,
)

BLOCK, LEADER = "_block", "_leader"
PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each input partition to ``limit`` rows per group before the shuffle, so this is safe for hot keys.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(rank_col) <= limit)


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add the bucket index: the number of elements <= ``value`` in the sorted array ``bounds``, or 0 for null.

    The binary search is unrolled into projections, which support codegen, whereas a lambda would be interpreted.
    Group or partition by the result, but do not filter on it: predicate pushdown would inline every step.
    """
    index = col(output_col)
    df = df.withColumns({"_sought": value, output_col: lit(0)})
    for power in reversed(range(max_bounds.bit_length())):
        step = 1 << power
        should_advance = get(bounds, index + (step - 1)) <= col("_sought")
        df = df.withColumn(output_col, index + when(should_advance, step).otherwise(0))
    return df.drop("_sought")


class OrderedGroups:
    """A skew-aware window partitioned by ``keys`` and ordered by ``order`` (ascending, nulls last).

    The methods define window columns and :meth:`attach` computes them all with a single shuffle::

        careers = OrderedGroups(entries, ["driver_number"], ["year", "meeting_key", "entry_id"])
        careers.attach(entries, {"laps_so_far": careers.sum_before("number_of_laps")})

    ``within`` adds extra partition columns for a single expression. Null keys are grouped like any
    other value. ``source`` is re-read to detect and aggregate hot keys, so it should be a scan or a
    materialized table.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        hot: HotKeys | None = None,
    ):
        hot = find_hot_keys(source, keys) if hot is None else hot
        self._order = [as_column(column) for column in order]
        self._blocks = _HotKeyBlocks(source, self._order, hot) if hot else None
        self._partition = [*keys, BLOCK] if hot else list(keys)
        self._windowed: dict[str, Column] = {}

    def sum_before(self, value: ColumnOrName, within: Sequence[str] = ()) -> Column:
        """Return the sum of ``value`` over the preceding rows, or 0 if there are none."""
        local_sum = self._sum(
            value, self._sequence(within).rowsBetween(*PRECEDING_ROWS)
        )
        return (
            local_sum + self._blocks.sums(value, within)[0]
            if self._blocks
            else local_sum
        )

    def mean_before(self, value: ColumnOrName, within: Sequence[str] = ()) -> Column:
        """Return the mean of the non-null values in the preceding rows, or null if there are none."""
        not_null_flag = as_column(value).isNotNull().cast("int")
        return try_divide(
            self.sum_before(value, within), self.sum_before(not_null_flag, within)
        )

    def row_number(self) -> Column:
        """Return the 1-based row number within the group."""
        return self.sum_before(lit(1)) + 1

    def previous(self, value: ColumnOrName, num_lags: int) -> list[Column]:
        """Return lags 1 through ``num_lags`` of ``value``, in that order."""
        window = self._sequence()
        lags = {
            offset: self._over(F.lag(as_column(value), offset), window)
            for offset in range(1, num_lags + 1)
        }
        if not self._blocks:
            return list(lags.values())
        tail = self._blocks.tail(value, num_lags)
        row_num = self._over(F.row_number(), window)
        return [
            when(row_num > offset, lag).otherwise(get(tail, offset - row_num))
            for offset, lag in lags.items()
        ]

    def total(self, value: ColumnOrName) -> Column:
        """Return the sum of ``value`` over the whole group."""
        local_sum = self._sum(value, self._ranking().rowsBetween(*ALL_ROWS))
        return sum(self._blocks.sums(value), local_sum) if self._blocks else local_sum

    def rank(self) -> Column:
        """Return the rank by the first sort column. Ties share the lowest rank, and nulls get a null rank."""
        rank = self._over(F.rank(), self._ranking()).cast("long")
        if self._blocks:
            rank += (
                self._blocks.sums(lit(1))[0] - self._blocks.sums(lit(1), [LEADER])[0]
            )
        return when(self._order[0].isNotNull(), rank)

    def balance(self, weight: ColumnOrName) -> Column:
        """Return the total ``weight`` of rows with a lower first sort column minus that of rows with a higher one.

        This is twice the signed offset of the average rank from the middle rank, and is an integer.
        """
        window = self._ranking()
        running_weight = self._sum(
            weight, window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        tied_weight = self._sum(
            weight, window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        net_weight = (
            2 * running_weight
            - tied_weight
            - self._sum(weight, window.rowsBetween(*ALL_ROWS))
        )
        if self._blocks:
            preceding, following = self._blocks.sums(weight)
            preceding_ties, following_ties = self._blocks.sums(weight, [LEADER])
            net_weight += (preceding - preceding_ties) - (following - following_ties)
        return net_weight

    def attach(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns`` to ``df``, which must be the source DataFrame, optionally with extra columns."""
        output_cols = {*df.columns, *columns}
        if self._blocks:
            df = self._blocks.with_block(df)
        if self._partition:
            df = df.repartition(*self._partition)
        df = df.withColumns(self._windowed)
        if self._blocks:
            df = self._blocks.with_carries(df)
        return df.withColumns(dict(columns)).drop(
            *(name for name in df.columns if name not in output_cols)
        )

    def _over(self, function: Column, window: WindowSpec) -> Column:
        """Register a window expression as a temporary column so it is computed only once when reused."""
        name = f"_windowed{len(self._windowed)}"
        self._windowed[name] = function.over(window)
        return col(name)

    def _sum(self, value: ColumnOrName, frame: WindowSpec) -> Column:
        return coalesce(self._over(F.sum(as_column(value)), frame), lit(0))

    def _sequence(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._partition, *within).orderBy(
            *(key.asc_nulls_last() for key in self._order)
        )

    def _ranking(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            self._order[0].asc_nulls_last()
        )


class _HotKeyBlocks:
    """Block boundaries for hot keys, and the aggregates carried across blocks.

    The boundaries are sampled once and embedded as literals, so block assignment is deterministic across scans
    and retries. There are at most a few per shuffle partition, regardless of table size.
    """

    def __init__(self, source: DataFrame, order: Sequence[Column], hot: HotKeys):
        self._keys, self._order = list(hot.keys), order
        self._hot_rows = source.where(hot.holds_row())
        self._place = when(
            hot.holds_row(), composite_sort_key(key_hash(hot.keys), *nulls_last(*order))
        )
        self._names = (f"_carried{index}" for index in count())
        self._sums: dict[tuple[str, ...], dict[str, Column]] = defaultdict(dict)
        self._tails: dict[str, tuple[Column, int]] = {}

        stride = min(hot.block_rows, SAMPLES_PER_BLOCK)
        sort_keys_df = self._hot_rows.select(
            self._place.alias("place"), xxhash64(order[0]).alias("leader")
        )
        fraction = stride / hot.block_rows
        sample_df = (
            sort_keys_df.sample(fraction, SAMPLE_SEED)
            .orderBy("place")
            .withColumn("place", to_json("place"))
        )
        bounds = sample_df.take(math.ceil(2 * fraction * sum(hot.sizes.values())))[
            stride::stride
        ]
        bounds_json = ",".join(bound["place"] for bound in bounds)
        self._cuts = from_json(
            lit(f"[{bounds_json}]"), ArrayType(sort_keys_df.schema["place"].dataType)
        )
        self._leaders_at_cuts = [bound["leader"] for bound in bounds]

    def sums(
        self, value: ColumnOrName, within: Sequence[str] = ()
    ) -> tuple[Column, Column]:
        """Register and return the sums of ``value`` over the preceding blocks and over the following blocks."""
        name = next(self._names)
        self._sums[tuple(within)][name] = as_column(value)
        return coalesce(f"{name}_earlier", lit(0)), coalesce(f"{name}_later", lit(0))

    def tail(self, value: ColumnOrName, length: int) -> Column:
        """Register and return an array of the last ``length`` values before the block, most recent first."""
        name = next(self._names)
        self._tails[name] = (as_column(value), length)
        return col(name)

    def with_carries(self, df: DataFrame) -> DataFrame:
        """Join all registered sums and tails onto ``df``, which must already have the block column."""
        hot_df = self.with_block(self._hot_rows)
        for name, (value, length) in self._tails.items():
            df = self._join(
                df, broadcast(self._carried_tails(hot_df, name, value, length))
            )
        for within, values in self._sums.items():
            if within == (LEADER,):
                # Ties can span multiple blocks only for values on a block boundary.
                boundary_df = hot_df.where(xxhash64(LEADER).isin(self._leaders_at_cuts))
                carry_df = broadcast(self._carried_sums(boundary_df, within, values))
            elif within:
                carry_df = broadcast_if_small(
                    self._carried_sums(hot_df, within, values)
                )
            else:
                carry_df = broadcast(self._carried_sums(hot_df, within, values))
            df = self._join(df, carry_df, within)
        return df

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add each row's block index, which is 0 for non-hot keys."""
        keyed_df = df.withColumn(LEADER, self._order[0])
        return with_bucket_index(
            keyed_df, BLOCK, self._place, self._cuts, max(len(self._leaders_at_cuts), 1)
        )

    def _carried_sums(
        self, hot_df: DataFrame, within: Sequence[str], values: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the sums over the preceding and following blocks for each block of a multi-block group."""
        group_window = Window.partitionBy(*self._keys, *within)
        windows = {
            "earlier": group_window.orderBy(asc(BLOCK)),
            "later": group_window.orderBy(desc(BLOCK)),
        }
        sum_cols = [
            F.sum(name)
            .over(window.rowsBetween(*PRECEDING_ROWS))
            .alias(f"{name}_{direction}")
            for direction, window in windows.items()
            for name in values
        ]
        return (
            hot_df.groupBy(*self._keys, BLOCK, *within)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .withColumn(
                "_blocks", F.count("*").over(windows["earlier"].rowsBetween(*ALL_ROWS))
            )
            .where(col("_blocks") > 1)
            .select(*self._keys, BLOCK, *within, *sum_cols)
        )

    def _carried_tails(
        self, hot_df: DataFrame, name: str, value: Column, length: int
    ) -> DataFrame:
        """Compute the last ``length`` values before each block, most recent first."""
        desc_order = [key.desc_nulls_first() for key in self._order]
        last_rows_df = top_n_per_group(
            hot_df, [*self._keys, BLOCK], desc_order, length, "_distance"
        )
        tails_df = last_rows_df.groupBy(*self._keys, BLOCK).agg(
            sort_array(collect_list(struct("_distance", value.alias("value"))))[
                "value"
            ].alias(name)
        )
        window = Window.partitionBy(*self._keys).orderBy(BLOCK).rowsBetween(-length, -1)
        return tails_df.withColumn(
            name, F.slice(flatten(reverse(collect_list(name).over(window))), 1, length)
        )

    def _join(
        self, df: DataFrame, carry_df: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        aliases = {key: f"_carry_{key}" for key in (*self._keys, BLOCK, *within)}
        join_condition = [
            as_column(key).eqNullSafe(as_column(alias))
            for key, alias in aliases.items()
        ]
        return df.join(
            carry_df.withColumnsRenamed(aliases), join_condition, "left"
        ).drop(*aliases.values())


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    season: str | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive global row numbers from 1, ordered by ``season`` (nulls last) and then ``order``.

    Returns the numbered DataFrame and its row count. Each season is numbered independently, in blocks if it is
    large, and offset by the row count of the preceding seasons.
    """
    if season is None:
        row_count = df.count()
        global_group = OrderedGroups(
            df, [], order, find_hot_keys(df, [], largest=row_count)
        )
        return (
            global_group.attach(df, {output_col: global_group.row_number()}),
            row_count,
        )
    counts = dict(collect_bounded(df.groupBy(season).count(), MAX_SEASONS, "seasons"))
    years = sorted(year for year in counts if year is not None)
    *offsets, null_season_offset = accumulate(
        (counts[year] for year in years), initial=0
    )
    offset = coalesce(
        lookup_by_key(season, dict(zip(years, offsets))), lit(null_season_offset)
    )
    season_groups = OrderedGroups(
        df,
        [season],
        order,
        find_hot_keys(df, [season], max(counts.values(), default=0)),
    )
    return season_groups.attach(
        df, {output_col: offset + season_groups.row_number()}
    ), sum(counts.values())

"""Data skew handling: hot key detection, salted joins and broadcast size checks.

Car number 1 belongs to the champion of every series, and one team or circuit can account for a large share of
all rows. The operators therefore estimate key frequencies first and split the few keys that are too large.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from chequered.functions.columns import lookup_by_key, as_column
from chequered.workspace import materialize

HOT_KEY_ROWS_CONF = "spark.chequered.hotKeyRows"
BROADCAST_ROWS_CONF = "spark.chequered.broadcastRows"
DEFAULT_HOT_KEY_ROWS = 250_000
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20
FIXED_COLUMN_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Target number of sampled rows for the smallest hot key, and for each block when a key is split.
SAMPLES_PER_HOT_KEY = 256
SAMPLES_PER_BLOCK = 16
SAMPLE_SEED = 7
# Splitting costs extra scans, so it is only worthwhile for a key that would fill this many average partitions.
HOT_KEY_PARTITIONS = 1.5
# Blocks are hash-partitioned, so several small blocks balance the load better than one large block.
BLOCKS_PER_PARTITION = 4

SALT = "_salt"
MAX_SEASONS = 10_000


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision only causes a regular key to be treated as a hot key."""
    return xxhash64(lit(0), *map(as_column, keys))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, with estimated row counts indexed by key hash."""

    keys: tuple[str, ...]
    sizes: dict[int, int]
    block_rows: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds_row(self) -> Column:
        """Check whether a row has a hot key."""
        return key_hash(self.keys).isin(list(self.sizes))

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its blocks, and is 0 for other keys.

        The salt is derived from the row's values and input partition, so it is deterministic across task retries.
        """
        hashable_cols = [
            as_column(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        return df.withColumn(
            SALT, pmod(F.hash(spark_partition_id(), *hashable_cols), self._blocks())
        )

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of a salted join once per salt value of its key."""
        return df.withColumn(SALT, explode(sequence(lit(0), self._blocks() - 1)))

    def _blocks(self) -> Column:
        block_counts = {
            key: math.ceil(size / self.block_rows) for key, size in self.sizes.items()
        }
        return when(
            self.holds_row(), lookup_by_key(key_hash(self.keys), block_counts)
        ).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], largest: int | None = None
) -> HotKeys:
    """Sample ``df`` to find keys that exceed ``spark.chequered.hotKeyRows`` rows and would skew a partition.

    There are fewer such keys than shuffle partitions, regardless of table size. ``largest`` is an optional
    upper bound on the rows per key; the scan is skipped if it is within the threshold.
    """
    threshold = _get_hot_key_threshold(df.sparkSession)
    if largest is not None and largest <= threshold:
        return HotKeys(tuple(keys), {}, threshold)
    return find_hot_keys_per_grouping(df, [tuple(keys)])[tuple(keys)]


def find_hot_keys_per_grouping(
    df: DataFrame, groupings: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], HotKeys]:
    """Find the hot keys of several groupings in a single scan. See :func:`find_hot_keys`."""
    if not groupings:
        return {}
    threshold = _get_hot_key_threshold(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    sample_df = df.select(array(*map(key_hash, groupings)).alias("keys")).sample(
        fraction, SAMPLE_SEED
    )
    counts_df = (
        sample_df.select(posexplode("keys").alias("grouping", "key"))
        .rollup("grouping", "key")
        .count()
    )
    frequent_df = counts_df.where(col("count") > threshold * fraction).orderBy(
        desc("count")
    )
    top_counts = frequent_df.take(len(groupings) * (num_partitions + 1) + 1)
    hot_by_grouping = {}
    for index, keys in enumerate(groupings):
        sizes = {
            key: math.ceil(count / fraction)
            for grouping, key, count in top_counts
            if grouping == index
        }
        rows_per_partition = sizes.pop(None, 0) // num_partitions
        hot = {
            key: size
            for key, size in sizes.items()
            if size > HOT_KEY_PARTITIONS * rows_per_partition
        }
        hot_by_grouping[keys] = HotKeys(
            keys,
            hot,
            math.ceil(max(threshold, rows_per_partition) / BLOCKS_PER_PARTITION),
        )
    return hot_by_grouping


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def _broadcast_size_ratio(df: DataFrame, row_weight: int = 1) -> float:
    """Return the larger of the ratios to the broadcast row and byte limits, sizing variable-width columns as text."""
    row_limit = (
        int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
        // row_weight
    )
    var_width_cols = [
        as_column(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = octet_length(concat_ws("", *var_width_cols)).cast(
        "long"
    ) + FIXED_COLUMN_BYTES * len(df.columns)
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    if not row_count:
        return 0
    return (
        max(row_count / row_limit, total_bytes / MAX_BROADCAST_BYTES)
        if row_limit > 0
        else math.inf
    )


def _hint_shuffle_hash_if_fits(df: DataFrame, size_ratio: float) -> DataFrame:
    return (
        df.hint("shuffle_hash")
        if size_ratio <= get_shuffle_partitions(df.sparkSession)
        else df
    )


def broadcast_if_small(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits ``spark.chequered.broadcastRows`` and the byte limit.

    Each row counts as ``row_weight`` rows towards the row limit.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if _broadcast_size_ratio(materialized_df, row_weight) <= 1
        else materialized_df
    )


def shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a shuffle hash join hint if each shuffle partition fits the broadcast limits.

    The other side of the join is then streamed instead of being sorted and spilled. ``df`` must have
    few rows per key so that its partitions are evenly sized.
    """
    materialized_df = materialize(df)
    return _hint_shuffle_hash_if_fits(
        materialized_df, _broadcast_size_ratio(materialized_df)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``left_df`` and replicating only the matching rows of ``right_df``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
    not the case when joining to an aggregate. ``how`` may be inner, left, semi or anti.
    """
    hot = find_hot_keys(left_df, keys) if hot is None else hot
    if not hot:
        return left_df.join(right_df, list(keys), how)
    right_df = right_df.withColumns(
        {key: as_column(key).cast(left_df.schema[key].dataType) for key in keys}
    )
    return hot.salted(left_df).join(hot.copied(right_df), [*keys, SALT], how).drop(SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_weight: int = 1,
) -> DataFrame:
    """Join to a lookup table that is usually small and has few rows per key, materializing it to check its size.

    Broadcast it if it fits. Otherwise use a salted join, with a join hint as in :func:`shuffle_hash_if_small`.
    """
    materialized_df = materialize(lookup_df)
    size_ratio = _broadcast_size_ratio(materialized_df, row_weight)
    if size_ratio <= 1:
        return df.join(broadcast(materialized_df), list(keys), how)
    return salted_join(
        df, _hint_shuffle_hash_if_fits(materialized_df, size_ratio), keys, how
    )


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that semi-joins its input to ``keys`` on all columns of ``keys``.

    Each column's min/max range is pushed down to the scan, so a small batch skips most row groups of a large table.
    """
    ranges = keys.agg(
        *(array(F.min(name), F.max(name)) for name in keys.columns)
    ).first()
    in_range = reduce(
        operator.and_,
        (col(name).between(*bounds) for name, bounds in zip(keys.columns, ranges)),
    )
    return lambda df: df.where(in_range).join(keys, keys.columns, "left_semi")

"""Pivotal rounding: random 0/1 rounding that preserves inclusion probabilities and, approximately, group totals.

Probability mass is randomly transferred between two fractional items until one reaches 0 or 1. Each transfer
preserves the weighted total exactly and each probability in expectation. A task processes a bounded set of items,
leaving at most one fractional residual. Residuals are combined by tree reduction, with one root per group.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, lit, pmod, xxhash64

from chequered.workspace import materialize_columnar

FAN_IN = 1024
TOLERANCE = 1e-9
RANDOM_RESOLUTION = 1 << 53


def apply_pivotal_rounding(
    items: DataFrame, max_group_size: int, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Round each ``chance`` to 0 or 1, changing a group's sum of ``weight * chance`` by less than one item's weight.

    ``items`` must have a unique ``item`` key, a ``group``, the group size ``group_items`` (at most
    ``max_group_size``) and a positive ``weight`` wherever ``chance`` is fractional. Other columns pass through.
    Random draws and tree nodes are derived from hashes of ``item`` and ``seed``, so the result is deterministic
    regardless of partitioning or task retries.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    item_hash = xxhash64(lit(seed), "item")
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    level_df = items.withColumns(
        {"draw": item_hash, "node": pmod(item_hash, ceil(col("group_items") / fan_in))}
    )
    rounded_dfs, max_remaining = [], max_group_size
    while max_remaining > 1:
        level_df = materialize_columnar(
            level_df.groupBy("group", "node").applyInArrow(_round_node, level_df.schema)
        )
        rounded_dfs.append(level_df.where(~is_fractional))
        parent_columns = {"draw": xxhash64("draw"), "node": floor(col("node") / fan_in)}
        level_df = level_df.where(is_fractional).withColumns(parent_columns)
        max_remaining = -(-max_remaining // fan_in)
    is_selected = pmod(
        xxhash64("draw"), lit(RANDOM_RESOLUTION)
    ) / RANDOM_RESOLUTION < col("chance")
    roots_df = level_df.withColumn("chance", is_selected.cast("double"))
    return reduce(DataFrame.unionByName, rounded_dfs, roots_df).drop("draw", "node")


def _round_node(items: pa.Table) -> pa.Table:
    items = items.sort_by("draw")
    rng = np.random.default_rng(items["draw"][0].as_py() % (1 << 64))
    probabilities = round_probabilities(
        items["chance"].to_pylist(), items["weight"].to_pylist(), rng
    )
    column_index = items.schema.get_field_index("chance")
    return items.set_column(
        column_index, items.field(column_index), pa.array(probabilities, pa.float64())
    )


def round_probabilities(
    probabilities: list[float], weights: list[float], rng: np.random.Generator
) -> list[float]:
    """Round fractional probabilities pairwise against the current residual, leaving at most one fractional."""
    probabilities, residual_index = list(probabilities), None
    for index, draw in enumerate(rng.random(len(probabilities)).tolist()):
        if not 0 < probabilities[index] < 1:
            continue
        if residual_index is None:
            residual_index = index
            continue
        max_gain = min(
            (1 - probabilities[residual_index]) * weights[residual_index],
            probabilities[index] * weights[index],
        )
        max_loss = min(
            probabilities[residual_index] * weights[residual_index],
            (1 - probabilities[index]) * weights[index],
        )
        transfer = max_gain if draw * (max_gain + max_loss) < max_loss else -max_loss
        probabilities[residual_index] = _snap_probability(
            probabilities[residual_index] + transfer / weights[residual_index]
        )
        probabilities[index] = _snap_probability(
            probabilities[index] - transfer / weights[index]
        )
        residual_index = next(
            (i for i in (residual_index, index) if 0 < probabilities[i] < 1), None
        )
    return probabilities


def _snap_probability(probability: float) -> float:
    return (
        probability
        if TOLERANCE < probability < 1 - TOLERANCE
        else float(round(probability))
    )

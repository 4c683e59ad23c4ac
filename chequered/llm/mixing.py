"""Mixing sources to target weights by upsampling or downsampling whole documents.

Every document in a source has the same fractional expected copy count. Rounding these independently would miss the
source's target by the square root of its size; pivotal rounding keeps the error below one document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from chequered.functions.columns import array_literal, as_column
from chequered.llm.columns import unique_column_name, join_lookup, word_count
from chequered.llm.rounding import FAN_IN, apply_pivotal_rounding
from chequered.operators.ordered import number_rows
from chequered.operators.skew import find_hot_keys, shuffle_hash_if_small, salted_join
from chequered.workspace import (
    materialize,
    materialize_columnar,
    create_small_dataframe,
)

Weights = Mapping[str | None, float] | Sequence[float]


def _row_key(key: str, source: str, text: str) -> Column:
    """Build a composite join key from id, source and text hash. As a struct, it matches even when the id is null."""
    return struct(
        as_column(key).alias("id"),
        as_column(source).alias("source"),
        xxhash64(as_column(text)).alias("text_hash"),
    )


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones")
    if isinstance(weights, Mapping):
        weight_lookup = create_small_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(weight_lookup, col("source").eqNullSafe(col("name")), "left")
            .drop("name")
            .fillna({"weight": 0})
        )
    numbered_sources, _ = number_rows(sources, ["source"], "place")
    weight_index = ((col("place") - 1) % len(values)).cast("int")
    return numbered_sources.withColumn(
        "weight", array_literal(values, "double")[weight_index]
    ).drop("place")


def compute_source_targets(
    sources: DataFrame, weights: Weights, scale_factor: float, max_copies: float
) -> DataFrame:
    """Add a ``weight`` and a ``target`` word count to a table with one row per ``source`` and its ``source_size``.

    A budget of ``scale_factor`` times the total size is allocated by weight. Each target is capped at ``max_copies``
    times its source's size; the excess is redistributed among the other sources while any have capacity.
    """
    weighted = materialize(_add_weights(sources, weights))
    max_target = col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > max_target
        remaining_budget = F.sum("source_size") * float(scale_factor) - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        n_capped, remaining_words, remaining_weight = weighted.agg(
            count_if(is_capped), remaining_budget, uncapped_weight
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return weighted.withColumn(
                "target", least(col("weight") * words_per_weight, max_target)
            )
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale_factor: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Build a sampling plan that assigns a copy count to each row.

    Returns ``key``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``, the sampled word count
    ``taken``, and ``item``, the join key for :func:`mix_documents`.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to the
    sorted sources, nulls last. See :func:`compute_source_targets` for how targets are allocated.

    A null source forms its own group, and ids may be null. Texts are counted in full, and those without words get
    zero copies. Rows with the same id, source and text are all counted and get the same number of copies. The result
    is deterministic, other columns are ignored, and empty input gives an empty plan.
    """
    rows = docs.select(
        _row_key(key, source, text).alias("item"), word_count(text).alias("size")
    )
    items = materialize_columnar(
        rows.groupBy("item", "size").agg(count("*").alias("repeats"))
    )
    items = items.withColumns(
        {"group": col("item.source"), "weight": col("size") * col("repeats")}
    )
    source_aggs = F.sum("weight").alias("source_size"), count("*").alias("group_items")
    sources = materialize(items.groupBy(col("group").alias("source")).agg(*source_aggs))
    targets = compute_source_targets(sources, weights, scale_factor, max_copies)
    source_stats = targets.select(
        struct("source"), struct("source_size", "group_items", "target")
    )
    items, stats_col = join_lookup(
        items, struct(col("group").alias("source")), source_stats
    )

    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    items = (
        items.select("*", f"{stats_col}.*")
        .drop(stats_col)
        .withColumn("chance", expected_copies - floor(expected_copies))
    )
    rounded = apply_pivotal_rounding(
        items, sources.agg(F.max("group_items")).first()[0] or 0, seed, fan_in
    )
    copies = floor(expected_copies) + col("chance").cast("long")
    return rounded.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        col("item.id").alias(key),
        col("group").alias(source),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "item",
    )


def mix_documents(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row according to a plan from :func:`plan_mix`, numbering the copies from 1 in ``copy``.

    Rows with zero copies or missing from the plan are dropped. All columns are preserved, except that an existing
    ``copy`` is overwritten. The plan has as many rows as the corpus, so this always uses a shuffle join. The join
    avoids sorting the texts unless a partition of the plan is too large to fit in memory.
    """
    join_key = unique_column_name(docs, "item")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan.where(col("copies") > 0)
        .select("item", "copies")
        .toDF(join_key, copies_col)
    )
    keyed_docs = docs.withColumn(join_key, _row_key(key, source, text))
    sampled_docs = salted_join(
        keyed_docs,
        shuffle_hash_if_small(copy_counts.distinct()),
        [join_key],
        "inner",
        find_hot_keys(copy_counts, [join_key]),
    )
    return sampled_docs.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        join_key, copies_col
    )

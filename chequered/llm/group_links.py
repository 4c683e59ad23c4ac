"""Build a spanning forest of each group's similar members, without listing all pairs or loading a group in one task.

Each group has a representative, its hub. Members connected to the hub are matched and need no comparison with each
other, so a group of duplicates costs one comparison per member regardless of size. Only unmatched members are
compared with all others, in tiles (pairs of bounded blocks) that each return at most one edge per member.
Connectivity is fully preserved.

Member rows have ``group``, ``id``, ``hub`` (the hub's id), ``settled`` (known to be connected to the hub), ``load``
(fraction of a block's capacity used), ``lot`` (the block assignment key), and any columns the matcher reads.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from chequered.operators.skew import lookup_join
from chequered.workspace import materialize

# Takes a member and its candidates, as row indices within a tile, and returns a mask of the matching candidates.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.Table], MatchFn]


def find_edges_within_groups(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return edges (``id``, ``root``) spanning each group's connected components. Only hubs start as ``settled``."""
    with_counts = lookup_join(
        members,
        members.groupBy("group").agg(_required_block_count(lit(True)).alias("blocks")),
        ["group"],
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    own_block = array(pmod("lot", "blocks"))
    tiled = with_counts.withColumn(
        "tile", explode(when(col("settled"), all_blocks).otherwise(own_block))
    )
    block_edges = materialize(_find_tile_edges(tiled, matcher_factory))

    hub_matches = (
        block_edges.where("reached").select("group", "id", "reached").distinct()
    )
    multi_block = lookup_join(
        with_counts.where(col("blocks") > 1), hub_matches, ["group", "id"]
    )
    multi_block = multi_block.withColumn(
        "settled", coalesce("reached", "settled")
    ).drop("blocks", "reached")
    return block_edges.select("id", "root").union(
        find_edges_for_unmatched(multi_block, matcher_factory)
    )


def find_edges_for_unmatched(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return edges (``id``, ``root``) connecting unmatched members to each other and to their hub, where similar."""
    count_cols = _required_block_count(~col("settled")).alias(
        "stray_blocks"
    ), _required_block_count(col("settled")).alias("hub_blocks")
    block_counts = (
        members.groupBy("group").agg(*count_cols).where(col("stray_blocks") > 0)
    )
    unmatched_blocks = col("stray_blocks")
    hub_blocks = col("hub_blocks")
    own_block = when(
        col("settled"), unmatched_blocks + pmod("lot", hub_blocks)
    ).otherwise(pmod("lot", unmatched_blocks))
    candidate_blocks = sequence(
        lit(0), unmatched_blocks + when(col("settled"), 0).otherwise(hub_blocks) - 1
    )
    exploded = lookup_join(members, block_counts, ["group"], "inner").withColumn(
        "other", explode(candidate_blocks)
    )
    tile_id = least(own_block, "other") * (unmatched_blocks + hub_blocks) + greatest(
        own_block, "other"
    )
    tiled = exploded.where(own_block != col("other")).select(
        *members.columns, tile_id.alias("tile")
    )
    return _find_tile_edges(tiled, matcher_factory).select("id", "root")


def _required_block_count(condition: Column) -> Column:
    return ceil(F.sum(when(condition, least("load", lit(1.0))).otherwise(0)))


def _find_tile_edges(tiled: DataFrame, matcher_factory: MatcherFactory) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        hub_id = tile["hub"][0].as_py()
        roots = _find_component_roots(
            ids, tile["settled"].to_numpy(), hub_id, matcher_factory(tile)
        )
        edges = {
            "group": tile["group"].to_numpy(),
            "id": ids,
            "root": roots,
            "reached": roots == hub_id,
        }
        return pa.table({name: values[roots != ids] for name, values in edges.items()})

    tiles = tiled.drop("load", "lot").groupBy("group", "tile")
    return tiles.applyInArrow(
        build_spanning_forest, "group long, id long, root long, reached boolean"
    )


def _find_component_roots(
    ids: np.ndarray, connected_to_hub: np.ndarray, hub_id: int, match_fn: MatchFn
) -> np.ndarray:
    """Find each member's component root, traversing the hub's component first. Only unvisited members are compared."""
    roots = np.where(connected_to_hub, hub_id, ids)
    frontier = np.flatnonzero(connected_to_hub).tolist()
    unvisited = np.flatnonzero(~connected_to_hub)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        member = frontier.pop()
        is_match = match_fn(member, unvisited)
        roots[unvisited[is_match]] = roots[member]
        frontier += unvisited[is_match].tolist()
        unvisited = unvisited[~is_match]
    return roots

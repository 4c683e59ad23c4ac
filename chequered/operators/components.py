"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its partition of the edges. The edges are then rewritten between the merged
nodes, and the process repeats on the smaller graph until no edges remain. Each iteration picks roots using a new
random node order, so the iteration count grows with the logarithm of the graph's size rather than its diameter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from chequered.operators.skew import lookup_join
from chequered.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in a two-column edge list with its ``component`` (lowest node ID) and component ``size``."""
    edges = materialize(edges.toDF("a", "b"))
    contractions = []
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        contractions.append(
            materialize(_contract_edges(edges, n_partitions, seed=len(contractions)))
        )
        if n_partitions == 1:
            break
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", contractions[-1]), "b", contractions[-1]
        ).where(col("a") != col("b"))
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    roots = contractions.pop()
    for contraction in reversed(contractions):
        roots = materialize(_replace_with_roots(contraction, "root", roots))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"]).drop("root")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(
        df,
        roots.select(col("node").alias(column), col("root").alias("merged")),
        [column],
    )
    return joined_df.withColumn(column, coalesce("merged", column)).drop("merged")


def _contract_edges(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the node with the lowest seeded hash connected to it within any partition."""
    partitioned = (
        edges.repartition(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.select(
        "a",
        "b",
        *(xxhash64(lit(seed), end).alias(f"{end}_order") for end in ("a", "b")),
    )
    local_roots = hashed.mapInArrow(
        _find_local_roots, "node long, root long, root_order long"
    )
    return local_roots.groupBy("node").agg(min_by("root", "root_order").alias("root"))


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression on one partition, rooting each component at its lowest-hash node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, first_idx, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_index=True, return_inverse=True
    )
    hashes = np.concatenate([edges["a_order"], edges["b_order"]])[first_idx]
    sort_idx = np.argsort(hashes, kind="stable")
    nodes, hashes = nodes[sort_idx], hashes[sort_idx]
    left, right = np.argsort(sort_idx)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root], "root_order": hashes[root]}
    )

"""Batch scoring of class probabilities for a random forest trained on binned examples.

MLlib traverses every tree for every row and sums the leaf's class counts each time. This module adds the same leaf
probabilities in the same order, so the results match MLlib's exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chequered.ml.binning import Bins
from chequered.ml.growth import Tree
from chequered.ml.routing import SplitMaskCache, Route


class ForestVotes:
    """Soft-voting scorer that stores the route to each tree's leaves and the class probabilities at each leaf."""

    def __init__(self, bins: Bins, trees: Sequence[Tree]):
        self.bins = bins
        self.n_classes = trees[0].sums.shape[1]
        self.trees = []
        for tree in trees:
            leaves = np.flatnonzero(tree.nodes["left"] == 0)
            counts = np.vstack([np.zeros(self.n_classes), tree.sums[leaves]])
            self.trees.append(
                (
                    Route(bins, tree.nodes, leaves),
                    counts / counts.sum(axis=1, keepdims=True).clip(1),
                )
            )

    def probabilities(self, features: Column) -> Column:
        """Return one probability per class, given an array column of the model's features."""
        return arrow_udf(lambda batch: self._score(batch), "array<double>")(features)

    def _score(self, features: pa.Array) -> pa.Array:
        columns = (
            features.flatten().to_numpy().reshape(len(features), len(self.bins.cuts)).T
        )
        masks = SplitMaskCache(self.bins, self.bins.encode(columns).T.copy())
        probs, tree_probs = np.zeros((2, len(features), self.n_classes))
        for route, leaf_probs in self.trees:
            probs += leaf_probs.take(
                route.places(masks), axis=0, mode="wrap", out=tree_probs
            )
        probs /= probs.cumsum(axis=1)[:, -1:]
        return pa.FixedSizeListArray.from_arrays(probs.ravel(), self.n_classes).cast(
            pa.list_(pa.float64())
        )

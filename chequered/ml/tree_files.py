"""Write fitted trees in MLlib's ensemble format, so that all tree models are scored, saved and loaded the same way."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql.functions import array, col, lit, struct, when

from chequered.ml.binning import BinnedExamples
from chequered.ml.growth import TreeGrower, Tree
from chequered.sources import files
from chequered.workspace import create_scratch_dir, create_small_dataframe


def write_ensemble(
    examples: BinnedExamples,
    grower: TreeGrower,
    estimator: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> str:
    """Write ``trees`` to a scratch directory as a saved model for ``estimator``, and return the path."""
    spark = examples.table.sparkSession
    path = create_scratch_dir(spark)
    task = "Classification" if examples.n_classes else "Regression"

    def build_metadata(family: str, params: dict, **sizes: int) -> str:
        class_name = f"org.apache.spark.ml.{task.lower()}.{family}{task}Model"
        header = {
            "class": class_name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **sizes}
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {
        "numFeatures": len(examples.bins.cuts),
        "numClasses": examples.n_classes,
        "numTrees": len(trees),
    }
    metadata = build_metadata(
        "GBT" if grower.boosted else "RandomForest", params, **sizes
    )
    create_small_dataframe(spark, [(metadata,)], "value string").coalesce(1).write.text(
        files.join(path, "metadata")
    )
    tree_metadata = [
        (tree.number, build_metadata("DecisionTree", {}), weight)
        for tree, weight in zip(trees, weights)
    ]
    tree_metadata_df = create_small_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet(files.join(path, "treesMetadata"))

    nodes_df = spark.createDataFrame(
        pa.concat_tables(
            _build_node_table(examples, grower, tree) for tree in trees
        ).combine_chunks()
    )
    threshold = when(col("leftChild") > 0, array("threshold")).otherwise(array())
    split = struct(
        "featureIndex",
        threshold.alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        *nodes_df.drop("treeID", "featureIndex", "threshold").columns,
        split.alias("split"),
    )
    nodes_df.select("treeID", node_data.alias("nodeData")).write.parquet(
        files.join(path, "data")
    )
    return path


def _build_node_table(
    examples: BinnedExamples, grower: TreeGrower, tree: Tree
) -> pa.Table:
    """Build a table with one row per node. Regression impurity is NaN, as training does not track squared labels."""
    nodes = tree.nodes
    weight = grower.weight(tree.sums)
    is_internal = tree.nodes["left"] > 0
    fits_residuals = grower.boosted and tree.number > 0
    offset, scale = (
        (0.0, 2 * examples.unit) if fits_residuals else (examples.origin, examples.unit)
    )
    if examples.n_classes:
        prediction = tree.sums.argmax(axis=1).astype(float)
        impurity_stats = tree.sums
        impurity = 1 - (tree.sums**2).sum(axis=1) / np.maximum(weight, 1) ** 2
    else:
        prediction = offset + grower.means(tree) * scale
        impurity = np.full(len(nodes), np.nan)
        impurity_stats = np.column_stack([weight, weight * prediction, impurity])
    threshold = np.zeros(len(nodes))
    threshold[is_internal] = [
        examples.bins.cuts[node["input"]][node["bin"]] for node in nodes[is_internal]
    ]

    def mask_leaves(values: np.ndarray) -> np.ndarray:
        return np.where(is_internal, values, -1).astype(np.int32)

    columns = {
        "treeID": np.full(len(nodes), tree.number, np.int32),
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": prediction,
        "impurity": impurity,
        "impurityStats": list(impurity_stats),
        "rawCount": weight.astype(np.int64),
        "gain": np.where(is_internal, nodes["gain"] * scale**2, -1.0),
        "leftChild": mask_leaves(nodes["left"]),
        "rightChild": mask_leaves(nodes["left"] + 1),
        "featureIndex": mask_leaves(nodes["input"]),
        "threshold": threshold,
    }
    return pa.table(columns)

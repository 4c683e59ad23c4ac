"""Fit tree ensembles as MLlib models. Small datasets use MLlib directly; large ones are trained on binned examples."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from chequered.ml.binning import bin_examples
from chequered.ml.boosting import fit_boosted_trees
from chequered.ml.forests import grow_forest
from chequered.ml.growth import TreeGrower
from chequered.ml.models import (
    PROBABILITIES,
    VECTOR_COLUMN,
    ClassifierModel,
    Ensemble,
    ModelInputs,
    TreeModel,
)
from chequered.ml.tree_files import write_ensemble
from chequered.ml.voting import ForestVotes
from chequered.operators.skew import collect_bounded
from chequered.workspace import materialize

MAX_CLASSES = 1000
MAX_TREE_DEPTH = 30

# MLlib has less startup overhead, but it keeps objects for every row and, in a forest, a sample count per row and tree.
MAX_UNBINNED_ROWS = 150_000
# Parameter values that binned training supports. Other values fall back to MLlib regardless of dataset size.
BINNED_SUPPORTED_PARAMS = {
    "impurity": ("gini", "variance"),
    "lossType": ("squared",),
    "validationIndicatorCol": ("",),
    "weightCol": ("",),
}

# Every tree level is a Spark job, so tasks must be large enough to justify the scheduling overhead. A forest trains
# all its trees at once, so it does proportionally more work per row.
MIN_BOOSTING_TASK_ROWS = 4_000
MIN_FOREST_TASK_ROWS = 800
MAX_TASK_ROWS = 250_000
TARGET_TASKS = 8
COPIES_PER_CHUNK = 64

# Maps common parameter names to their MLlib equivalents.
MLLIB_PARAM_NAMES = {
    "max_bins": "maxBins",
    "subsample": "subsamplingRate",
    "min_samples_leaf": "minInstancesPerNode",
    "min_child_samples": "minInstancesPerNode",
    "min_child_weight": "minInstancesPerNode",
    "min_impurity_decrease": "minInfoGain",
    "random_state": "seed",
}
LEAF_LIMIT_PARAMS = ("num_leaves", "max_leaves", "max_leaf_nodes")
# Regularisation penalties that MLlib's trees do not support. Only 0 (disabled) is accepted.
PENALTY_PARAMS = ("gamma", "min_split_gain", "reg_alpha", "reg_lambda")

TreeEstimator = GBTRegressor | RandomForestRegressor | RandomForestClassifier


def _with_lazy_trees(
    estimator_type: type[TreeEstimator], model_type: type[Ensemble]
) -> type[TreeEstimator]:
    """Return an estimator subclass whose model creates the Python wrappers for its trees lazily.

    PySpark otherwise creates them after every fit, which for hundreds of trees can take as long as the fit itself.
    """

    class Model(model_type):
        @property
        def trees(self) -> list:
            return super().trees

    class Estimator(estimator_type):
        def _create_model(self, java_model) -> Model:
            return Model(java_model)

        def check_params(self) -> None:
            """Transfer the parameters to the JVM so that MLlib rejects out-of-range values."""
            self._transfer_params_to_java()

        def load_model(self, path: str) -> Model:
            """Load a saved ensemble as if this estimator had fitted it."""
            return self._copyValues(Model(model_type.read()._jread.load(path)))

    return Estimator


Booster = _with_lazy_trees(GBTRegressor, GBTRegressionModel)
Forest = _with_lazy_trees(RandomForestRegressor, RandomForestRegressionModel)
VotingForest = _with_lazy_trees(RandomForestClassifier, RandomForestClassificationModel)


def build_tree_estimator(
    estimator_type: type[TreeEstimator], params: Mapping[str, object], n_rows: int
) -> TreeEstimator:
    """Build an MLlib estimator for ``n_rows`` examples, accepting MLlib parameter names or their common aliases."""
    estimator = estimator_type(featuresCol=VECTOR_COLUMN)
    if estimator_type is VotingForest:
        estimator.setParams(
            probabilityCol=PROBABILITIES, rawPredictionCol="", predictionCol=""
        )
    mllib_params = {}
    for name, value in params.items():
        if name == "n_estimators":
            mllib_params["maxIter" if estimator_type is Booster else "numTrees"] = value
        elif name == "learning_rate":
            # MLlib fits each tree to twice the residual, so halve the step size to get the requested learning rate.
            mllib_params["stepSize"] = value / 2
        elif name == "max_depth":
            mllib_params["maxDepth"] = (
                MAX_TREE_DEPTH if value is None or value < 1 else value
            )
        elif name in ("colsample_bytree", "max_features"):
            use_all_features = value is None or (
                name == "colsample_bytree" and value == 1
            )
            mllib_params["featureSubsetStrategy"] = (
                "all" if use_all_features else str(value)
            )
        elif name == "max_samples" and estimator_type is not Booster:
            mllib_params["subsamplingRate"] = (
                min(value / n_rows, 1.0) if isinstance(value, int) else value or 1.0
            )
        elif name in PENALTY_PARAMS:
            if value:
                raise ValueError(
                    f"The model parameter {name!r} cannot be honoured: these trees have no such penalty"
                )
        elif name not in LEAF_LIMIT_PARAMS:
            mllib_params[MLLIB_PARAM_NAMES.get(name, name)] = value
    if max_leaves := min(
        (int(params[name]) for name in LEAF_LIMIT_PARAMS if params.get(name)),
        default=None,
    ):
        mllib_params |= _leaf_limit_params(max_leaves, mllib_params.get("maxDepth"))
    unknown = sorted(name for name in mllib_params if not estimator.hasParam(name))
    if unknown:
        raise ValueError(f"Unknown model parameters {unknown}")
    return estimator.setParams(**mllib_params)


def _leaf_limit_params(max_leaves: int, depth: int | None) -> dict[str, float]:
    """Return MLlib parameters that limit a tree to ``max_leaves`` leaves.

    Requiring more than 1 / (max_leaves + 1) of the rows in each leaf enforces the limit at any depth.
    Unless a depth is given, the tree may grow one level deeper than a balanced tree with that many leaves.
    """
    depth = min(
        depth or (max_leaves - 1).bit_length() + 1, max_leaves - 1, MAX_TREE_DEPTH
    )
    return {
        "maxDepth": depth,
        "minWeightFractionPerNode": (
            (1 + 1e-9) / (max_leaves + 1) if 2**depth > max_leaves else 0.0
        ),
    }


def fit_trees(
    kind: str,
    estimator_factory: Callable[[int], TreeEstimator],
    rows: DataFrame,
    inputs: ModelInputs,
    label: str,
) -> TreeModel:
    """Fit an ensemble on all of ``rows``, using the estimator that ``estimator_factory`` builds for the row count."""
    columns = [
        F.expr(expr).alias(f"input{index}")
        for index, expr in enumerate(inputs.expressions(rows))
    ]
    count = rows.count()
    if not count:
        raise ValueError("There are no rows to fit")
    estimator = estimator_factory(count)
    classes, votes = [], None
    if isinstance(estimator, RandomForestClassifier):
        classes = sorted(
            value
            for (value,) in collect_bounded(
                rows.select(label).distinct(), MAX_CLASSES, "classes"
            )
        )
    if count > MAX_UNBINNED_ROWS and _supports_binning(estimator):
        target = _class_index(label, classes) if classes else col(label).cast("double")
        ensemble, votes = _fit_binned(
            estimator, rows.select(*columns, target.alias("label")), count, classes
        )
    else:
        train_df = rows.select(
            inputs.array(rows).alias(VECTOR_COLUMN), col(label).alias("label")
        )
        ensemble = _fit_unbinned(estimator, train_df, count, classes)
    return (
        ClassifierModel(kind, inputs, ensemble, classes, votes)
        if classes
        else TreeModel(kind, inputs, ensemble)
    )


def _class_index(label: str, classes: list[float]) -> Column:
    return array_position(lit(classes), col(label)) - 1.0


def _supports_binning(estimator: TreeEstimator) -> bool:
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return all(
        params[name] in supported
        for name, supported in BINNED_SUPPORTED_PARAMS.items()
        if name in params
    )


def _fit_binned(
    estimator: TreeEstimator, rows: DataFrame, count: int, classes: list[float]
) -> tuple[Ensemble, ForestVotes | None]:
    estimator.check_params()
    examples = bin_examples(
        rows, count, estimator.getMaxBins(), max(len(classes), 2) if classes else 0
    )
    grower = TreeGrower.of(estimator, examples)
    if grower.boosted:
        trees, weights = fit_boosted_trees(examples, grower, estimator)
    else:
        trees = grow_forest(examples, grower, estimator)
        weights = [1.0] * estimator.getNumTrees()
    ensemble = estimator.load_model(
        write_ensemble(examples, grower, estimator, trees, weights)
    )
    return ensemble, ForestVotes(examples.bins, trees) if classes else None


def _fit_unbinned(
    estimator: TreeEstimator, df: DataFrame, count: int, classes: list[float]
) -> Ensemble:
    min_task_rows = (
        MIN_BOOSTING_TASK_ROWS
        if isinstance(estimator, GBTRegressor)
        else MIN_FOREST_TASK_ROWS
    )
    df = _repartition_deterministically(df, count, min_task_rows)
    if not classes:
        return estimator.fit(df)
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return estimator.fit(
        df.select(
            VECTOR_COLUMN,
            _class_index("label", classes).alias("label", metadata=metadata),
        )
    )


def _repartition_deterministically(
    df: DataFrame, count: int, min_task_rows: int
) -> DataFrame:
    """Materialize the rows to shared storage in balanced partitions, assigned and sorted by value alone.

    MLlib samples by row position, so the layout must not depend on the core count, the input partitioning or
    task retries. Duplicate rows are distributed in small chunks, so that a frequent row cannot skew a partition.
    """
    n_partitions = max(
        math.ceil(count / MAX_TASK_ROWS),
        min(math.ceil(count / min_task_rows), TARGET_TASKS),
    )
    chunk_start = explode(sequence(lit(1), "count", lit(COPIES_PER_CHUNK)))
    chunks_df = (
        df.groupBy(VECTOR_COLUMN, "label").count().withColumn("first_copy", chunk_start)
    )
    chunk_hash = xxhash64(VECTOR_COLUMN, "label", "first_copy")
    copy_ids = sequence(
        "first_copy", least(col("first_copy") + (COPIES_PER_CHUNK - 1), "count")
    )
    balanced_df = (
        chunks_df.repartition(n_partitions, chunk_hash)
        .sortWithinPartitions(chunk_hash)
        .withColumn("copy", explode(copy_ids))
    )
    return materialize(
        balanced_df.select(
            array_to_vector(col(VECTOR_COLUMN)).alias(VECTOR_COLUMN), "label"
        )
    )

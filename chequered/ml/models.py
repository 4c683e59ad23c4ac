"""Fitted models. Each stores its feature list, scores both batch and streaming DataFrames, and can be saved."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, lit, sort_array

from chequered.functions.columns import quote_identifier
from chequered.ml.voting import ForestVotes
from chequered.operators.team_features import get_encoded_teams
from chequered.schemas import TEAM_FLAGS
from chequered.sources import files
from chequered.workspace import create_small_dataframe

PREDICTION = "prediction"
PROBABILITIES = "probabilities"
VECTOR_COLUMN = "_inputs"
MANIFEST, TREES = "model.json", "trees"

Ensemble = (
    GBTRegressionModel | RandomForestRegressionModel | RandomForestClassificationModel
)


@dataclass(frozen=True)
class ModelInputs:
    """A model's input features: the numeric columns in order, followed by a one-hot flag for each of ``teams``."""

    numbers: list[str]
    teams: list[str]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> ModelInputs:
        """Resolve the model inputs from ``features``, which may include the ``team_flags`` array."""
        teams = get_encoded_teams(df) if TEAM_FLAGS in features else []
        if teams is None:
            raise ValueError(
                f"{TEAM_FLAGS} does not name its teams; build it with add_team_flags"
            )
        return cls([name for name in features if name != TEAM_FLAGS], teams)

    @property
    def names(self) -> list[str]:
        """The name of each element in the feature vector."""
        return [*self.numbers, *(f"team_{team}" for team in self.teams)]

    def expressions(self, df: DataFrame) -> list[str]:
        """Return a SQL expression for each feature. Flags encoded for a different team list are aligned by name."""
        missing = {*self.numbers, *([TEAM_FLAGS] if self.teams else [])} - set(
            df.columns
        )
        if missing:
            raise KeyError(f"The table lacks the model's features {sorted(missing)}")
        encoded_teams = get_encoded_teams(df)
        team_indices = {
            team: index
            for index, team in enumerate(
                self.teams if encoded_teams is None else encoded_teams
            )
        }
        flags = (
            f"{TEAM_FLAGS}[{team_indices[team]}]" if team in team_indices else "0"
            for team in self.teams
        )
        return [
            f"double({value})"
            for value in (*map(quote_identifier, self.numbers), *flags)
        ]

    def array(self, df: DataFrame) -> Column:
        """Return the features as an array column."""
        return expr(f"array({', '.join(self.expressions(df))})")


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to avoid a deeply nested expression."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class PositionModel(ABC):
    """Base class for fitted models that predict finishing position."""

    kind: str
    inputs: ModelInputs

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``prediction`` column, without a shuffle and without reading the label."""

    @abstractmethod
    def _save_parameters(self, path: str) -> dict:
        """Save the learned parameters and return the manifest entries needed to load them."""

    def save(
        self, spark: SparkSession, path: str, params: Mapping[str, object] | None = None
    ) -> None:
        """Save the model to ``path``. The manifest, which records the features and ``params``, is written last."""
        manifest = {
            "kind": self.kind,
            "params": dict(params or {}),
            "inputs": asdict(self.inputs),
        }
        files.write_json(
            spark, files.join(path, MANIFEST), manifest | self._save_parameters(path)
        )


@dataclass(frozen=True)
class LinearModel(PositionModel):
    """A weighted sum of the features plus an intercept."""

    weights: list[float]
    intercept: float

    def estimate(self, df: DataFrame) -> Column:
        """Return the prediction for ``df`` as a column expression."""
        terms = [
            f"{weight!r}D * {value}"
            for weight, value in zip(self.weights, self.inputs.expressions(df))
        ]
        return expr(_balanced_sum_sql([f"{self.intercept!r}D", *terms]))

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.estimate(df))

    def _save_parameters(self, path: str) -> dict:
        return {"weights": self.weights, "intercept": self.intercept}


@dataclass(frozen=True)
class TreeModel(PositionModel):
    """A random forest or gradient-boosted ensemble of regression trees."""

    ensemble: Ensemble

    def predict(self, df: DataFrame) -> DataFrame:
        features_df = df.drop(PREDICTION, PROBABILITIES).withColumn(
            VECTOR_COLUMN, array_to_vector(self.inputs.array(df))
        )
        return self._score(features_df).drop(VECTOR_COLUMN)

    def _score(self, features_df: DataFrame) -> DataFrame:
        return self.ensemble.transform(features_df)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` with its ``importance`` (fraction of the impurity decrease) and rank (``place``)."""
        feature_importances = zip(
            self.inputs.names, self.ensemble.featureImportances.toArray().tolist()
        )
        ranked = sorted(feature_importances, key=lambda item: (-item[1], item[0]))
        rows = [(rank, *item) for rank, item in enumerate(ranked, start=1)]
        return create_small_dataframe(
            spark, rows, "place int, feature string, importance double"
        )

    def _save_parameters(self, path: str) -> dict:
        self.ensemble.write().overwrite().save(files.join(path, TREES))
        return {"boosted": isinstance(self.ensemble, GBTRegressionModel)}


@dataclass(frozen=True)
class ClassifierModel(TreeModel):
    """A random forest classifier over ascending ``classes``. Forests trained on binned data score using ``votes``."""

    classes: list[float]
    votes: ForestVotes | None = field(default=None, compare=False)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add per-class ``probabilities`` and the most probable class as ``prediction``."""
        scored_df = (
            super()
            .predict(df)
            .withColumn(PROBABILITIES, F.slice(PROBABILITIES, 1, len(self.classes)))
        )
        return scored_df.withColumn(PREDICTION, self.ranked_classes()[0])

    def _score(self, features_df: DataFrame) -> DataFrame:
        if self.votes:
            return features_df.withColumn(
                PROBABILITIES,
                self.votes.probabilities(vector_to_array(col(VECTOR_COLUMN))),
            )
        return (
            super()
            ._score(features_df)
            .withColumn(PROBABILITIES, vector_to_array(col(PROBABILITIES)))
        )

    def ranked_classes(self) -> Column:
        """Return a scored row's classes by descending probability. Ties go to the larger position number."""
        class_probabilities = arrays_zip(
            PROBABILITIES, lit(self.classes).alias("position")
        )
        return sort_array(class_probabilities, asc=False)["position"]

    def _save_parameters(self, path: str) -> dict:
        return {**super()._save_parameters(path), "classes": self.classes}


def load_model(spark: SparkSession, path: str) -> PositionModel:
    """Load a saved model of any kind."""
    manifest = files.read_json(
        spark, files.require_path(spark, files.join(path, MANIFEST), "saved model")
    )
    kind = manifest["kind"]
    inputs = ModelInputs(**manifest["inputs"])
    trees_path = files.join(path, TREES)
    if "weights" in manifest:
        return LinearModel(kind, inputs, manifest["weights"], manifest["intercept"])
    if "classes" in manifest:
        return ClassifierModel(
            kind,
            inputs,
            RandomForestClassificationModel.load(trees_path),
            manifest["classes"],
        )
    model_class = (
        GBTRegressionModel if manifest["boosted"] else RandomForestRegressionModel
    )
    return TreeModel(kind, inputs, model_class.load(trees_path))

"""Classify document quality from text statistics using regularised quadratic discriminant analysis (QDA).

Good documents have similar statistics while junk varies widely, so the classes differ more in variance than in mean,
which a linear model would miss. Each class is modelled as a Gaussian over transformed counts. Fitting is one Spark
aggregation over all labelled rows, and scoring is a native column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, count, exp, lit, log, log1p, sqrt

from chequered.functions.columns import as_column
from chequered.llm.text_statistics import COUNT_FUNCTIONS, text_counts

FEATURES_COLUMN = "quality_features"
WORD_RATIO_COUNTS = (
    "n_repeat_words",
    "n_reused_words",
    "n_capital_words",
    "n_letterless_words",
    "n_sentence_ends",
)
N_FEATURES = len(WORD_RATIO_COUNTS) + 5
# Smooth with pseudocounts of typical words and lines so that very short texts do not get extreme feature values.
PADDING_WORDS = 10
PADDING_LINES = 2
ORDINARY_WORD_CHARS = 5
MIN_VARIANCE = 1e-6


def add_quality_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``quality_features`` array, replacing any existing column of that name.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to be approximately normal. Features
    cover the full text and are finite even for null or empty text. All rows are preserved.
    """
    counts = text_counts(text_col, list(COUNT_FUNCTIONS))
    n_words = counts["n_words"] + PADDING_WORDS
    n_lines = counts["n_lines"] + PADDING_LINES
    features = [
        log(n_words),
        log(n_words / n_lines),
        log((counts["word_chars"] + PADDING_WORDS * ORDINARY_WORD_CHARS) / n_words),
        sqrt(log1p(counts["n_symbols"] / n_words)),
        asin(sqrt(counts["n_dup_lines"] / n_lines)),
        *(asin(sqrt(counts[name] / n_words)) for name in WORD_RATIO_COUNTS),
    ]
    return docs.withColumn(FEATURES_COLUMN, array(*features))


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution. ``whitening`` caches the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self) -> Column:
        """Return the log-density of each row's features, up to a constant shared by all classes."""
        centred_exprs = [
            f"({FEATURES_COLUMN}[{index}] - {mean!r}D)"
            for index, mean in enumerate(self.mean.tolist())
        ]
        whitened_exprs = (
            " + ".join(
                f"{weight!r}D * {expr}"
                for weight, expr in zip(row[: index + 1], centred_exprs)
            )
            for index, row in enumerate(self.whitening.tolist())
        )
        mahalanobis_squared = F.expr(
            " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened_exprs)
        )
        return float(np.log(np.diag(self.whitening)).sum()) - mahalanobis_squared / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the prior log-odds of a good document, plus class distributions if both classes were seen."""

    prior_log_odds: float
    junk: Gaussian | None = None
    good: Gaussian | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a document is good. Identical texts get the same score."""
        log_odds = lit(self.prior_log_odds)
        if self.good and self.junk:
            log_odds += self.good.log_density() - self.junk.log_density()
        return features_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_quality_model(
    features_df: DataFrame, label_col: str = "quality", shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on rows where ``label_col`` is 1 (good) or 0 (junk), ignoring null and other labels.

    Each class covariance is shrunk by ``shrinkage`` towards the diagonal matrix of overall variances, which keeps it
    invertible even for constant features or a single row. Rows are not deduplicated. If a class is missing, as with
    empty input, the model scores every document with the smoothed proportion of good documents.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    moments_by_label = {
        row["label"]: row for row in _class_moments(features_df, label_col).collect()
    }
    class_counts = np.array(
        [
            moments_by_label[label]["rows"] if label in moments_by_label else 0
            for label in (0, 1)
        ]
    )
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not class_counts.all():
        return QualityModel(prior_log_odds)
    means = np.array([moments_by_label[label]["means"] for label in (0, 1)])
    covariances = np.array([_covariance(moments_by_label[label]) for label in (0, 1)])
    class_weights = class_counts / class_counts.sum()
    overall_variances = class_weights @ (
        covariances.diagonal(axis1=1, axis2=2) + (means - class_weights @ means) ** 2
    )
    shrunk_covariances = (1 - shrinkage) * covariances + shrinkage * np.diag(
        overall_variances + MIN_VARIANCE
    )
    return QualityModel(prior_log_odds, *map(Gaussian.of, means, shrunk_covariances))


def _class_moments(features_df: DataFrame, label_col: str) -> DataFrame:
    """Aggregate the row count, feature means and mean pairwise feature products for each class."""
    feature_exprs = [f"{FEATURES_COLUMN}[{index}]" for index in range(N_FEATURES)]
    means_sql = ", ".join(f"avg({expr})" for expr in feature_exprs)
    products_sql = ", ".join(
        f"sum({a} * {b}) / count(*)"
        for a, b in combinations_with_replacement(feature_exprs, 2)
    )
    labelled_df = features_df.select(
        as_column(label_col).try_cast("double").alias("label"), FEATURES_COLUMN
    ).where("label IN (0, 1)")
    return labelled_df.groupBy("label").agg(
        count("*").alias("rows"),
        F.expr(f"array({means_sql}) AS means"),
        F.expr(f"array({products_sql}) AS products"),
    )


def _covariance(moments: Row) -> np.ndarray:
    upper = np.zeros((N_FEATURES, N_FEATURES))
    upper[np.triu_indices(N_FEATURES)] = moments["products"]
    return upper + np.triu(upper, 1).T - np.outer(moments["means"], moments["means"])

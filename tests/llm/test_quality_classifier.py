"""Test quadratic discriminant analysis (QDA) against the textbook formula, and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from chequered.llm import queries
from chequered.llm.quality_classifier import (
    FEATURES_COLUMN,
    N_FEATURES,
    add_quality_features,
    fit_quality_model,
)
from chequered.sources.tables import load_table, get_table_path
from tests.comparison import assert_tables_equal, values
from tests.llm.corpus import EDGE_CASE_ROWS


def test_scores_match_reference_qda(table):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    features = rng.normal(size=(300, N_FEATURES)) @ rng.normal(
        size=(N_FEATURES, N_FEATURES)
    )
    features *= np.where(labels, 1, 1.3)[:, None]
    df = table(
        f"id int, quality int, {FEATURES_COLUMN} array<double>",
        *zip(range(300), labels.tolist(), features.tolist()),
    )

    def compute_weighted_density(label):
        class_features = features[labels == label]
        covariance = 0.8 * np.cov(class_features.T, bias=True) + 0.2 * np.diag(
            features.var(axis=0)
        )
        centered = features - class_features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            (len(class_features) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    scores = values(fit_quality_model(df, shrinkage=0.2).score(df), "score", "id")
    assert scores == pytest.approx(
        compute_weighted_density(1)
        / (compute_weighted_density(0) + compute_weighted_density(1)),
        abs=1e-5,
    )


@pytest.mark.parametrize(
    "label",
    ["CAST(doc_id > 5 AS int)", "CAST(doc_id = 6 AS int)", "1", "NULL", "doc_id + 20"],
)
def test_edge_case_rows_get_valid_probabilities_regardless_of_labels(
    odd_documents, label
):
    features_df = add_quality_features(
        odd_documents.withColumn("quality", expr(label).cast("int"))
    )
    rows = fit_quality_model(features_df).score(features_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_empty_training_set_predicts_equal_class_probabilities(
    documents, odd_documents
):
    empty_df = add_quality_features(documents().withColumn("quality", lit(1)))
    model = fit_quality_model(empty_df)
    assert model.score(empty_df).collect() == []
    assert set(values(model.score(odd_documents), "score")) == {0.5}


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, small_dir)
    labels_df = load_table(spark, small_dir, "labels")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )

    flipped_label = (
        when(col("held_out"), 1 - col("quality"))
        .otherwise(col("quality"))
        .alias("quality")
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        get_table_path(tmp_path, "labels")
    )
    load_table(spark, small_dir, "documents").write.parquet(
        get_table_path(tmp_path, "documents")
    )
    assert_tables_equal(queries.quality_scores(spark, str(tmp_path)), scores_df)

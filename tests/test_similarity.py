"""Tests for neighbor search (against brute force), connected components (against flood fill) and weighted history."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from chequered.operators.components import connected_components
from chequered.plans import similarity, similarity_sql
from tests.comparison import assert_tables_equal, run_sql


def l2_normalize(vectors):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


@pytest.fixture(scope="module")
def cloud():
    """Generate clusters, outliers, zero vectors, near-duplicates and one vector repeated in a third of all rows."""
    rng = np.random.default_rng(11)
    centroids = rng.normal(size=(12, 6))
    clusters = centroids[rng.integers(0, 12, 900)] + rng.normal(size=(900, 6)) / 5
    near_duplicates = centroids[0] + rng.normal(size=(100, 6)) / 1e8
    parts = [
        clusters,
        rng.normal(size=(80, 6)),
        np.zeros((20, 6)),
        near_duplicates,
        np.tile(centroids[1], (550, 1)),
    ]
    return rng.permutation(np.concatenate(parts))


def brute_force_neighbors(vectors, k):
    similarities = (l2_normalize(vectors) @ l2_normalize(vectors).T).round(9)
    np.fill_diagonal(similarities, -np.inf)
    top_k = np.argsort(-similarities, axis=1, kind="stable")[
        :, : min(k, len(vectors) - 1)
    ]
    return [
        (target, rank, neighbor)
        for target, row in enumerate(top_k)
        for rank, neighbor in enumerate(row, start=1)
    ]


def make_synthetic_profiles(num_races):
    """Generate normalized race profiles with 11 correlated features and about 10 races per circuit."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(num_races // 10, 11)) * 0.8 ** np.arange(11)
    return l2_normalize(
        centroids[rng.integers(0, len(centroids), num_races)]
        + rng.normal(size=(num_races, 11)) / 10
    )


def test_approximate_neighbors_are_deterministic_with_exact_scores_and_high_recall(
    spark, small_dir
):
    approx_df = similarity.approx_top_k_similar(spark, small_dir)
    exact_pdf = run_sql(similarity_sql.TOP_EIGHT_NEIGHBORS, small_dir).to_pandas()
    matched_pdf = exact_pdf.merge(
        approx_df.toPandas(), on=["target_key", "neighbor_key"]
    )
    assert approx_df.count() == len(exact_pdf)
    assert len(matched_pdf) >= 0.95 * len(exact_pdf)
    assert np.allclose(
        matched_pdf["similarity_x"], matched_pdf["similarity_y"], rtol=0, atol=1e-12
    )
    assert_tables_equal(similarity.approx_top_k_similar(spark, small_dir), approx_df)


@pytest.mark.parametrize("links_per_task", [100_000, 150])
def test_connected_components_of_long_chains_stars_and_pairs(table, links_per_task):
    chain = [(node, node + 1) for node in range(1000)]
    star = [(2000, node) for node in range(2001, 2300)]
    edges = chain + star + [(-5, -7), (-7, -5), (3000, 3000)]
    random.Random(1).shuffle(edges)
    expected = {node: (0, 1001) for node in range(1001)} | {
        node: (2000, 300) for node in range(2000, 2300)
    }
    expected |= {-7: (-7, 2), -5: (-7, 2), 3000: (3000, 1)}
    actual = connected_components(
        table("a long, b long", *edges), links_per_task
    ).collect()
    assert {node: (component, size) for node, component, size in actual} == expected


WEEKEND_SCHEMA = (
    "driver_key string, race_session_key long, meeting_key long, final_position int"
)


@pytest.fixture(scope="module")
def profiles(table):
    """Build single-feature profiles where races 1, 2 and 5 have cosine similarity 1, and -1 with races 3, 4 and 6."""
    lengths = [
        (1, 2024, 6),
        (2, 2024, 6),
        (3, 2024, 4),
        (4, 2024, 4),
        (5, 2023, 6),
        (6, 2023, 4),
    ]
    df = table("session_key long, year int, length double", *lengths)
    return df.withColumn("meeting_key", lit(None).cast("long"))

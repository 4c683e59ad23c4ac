"""Test that pivotal rounding preserves inclusion probabilities and totals, and that mixes meet their targets."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.llm import queries
from chequered.llm.columns import WORD_PATTERN
from chequered.llm.mixing import mix_documents, plan_mix, compute_source_targets
from chequered.llm.rounding import round_probabilities
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, prose, collect_sorted


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5000)), max_size=40),
    st.integers(0, 99),
)
def test_rounding_preserves_weighted_total_with_at_most_one_residual(items, seed):
    probabilities = [steps / 20 for steps, _ in items]
    weights = [weight for _, weight in items]
    rounded = round_probabilities(probabilities, weights, np.random.default_rng(seed))
    assert np.dot(rounded, weights) == pytest.approx(
        np.dot(probabilities, weights), abs=1e-3
    )
    assert sum(probability not in (0, 1) for probability in rounded) <= 1
    assert all(0 <= probability <= 1 for probability in rounded)


def test_rounding_is_unbiased():
    rng = np.random.default_rng(0)
    probabilities = [0.1, 0.5, 0.7, 0.95, 0.3]
    outcomes = [
        round_probabilities(probabilities, [400, 3, 50, 50, 1], rng)
        for _ in range(10_000)
    ]
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.02)


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_meets_targets(plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in plan:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    row_counts = Counter((row.doc_id, row.source, row.size) for row in plan)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            size * n
            for (_, doc_source, size), n in row_counts.items()
            if doc_source == source
        )


def test_deep_tree_meets_targets_regardless_of_partitioning(documents):
    rng = Random(0)
    sources = ["hot"] * 6 + ["Z", "b", "é", "\U0001f600", "￮", None]
    docs = documents(
        [
            make_document(n, prose(n, rng.randint(1, 30)), rng.choice(sources))
            for n in range(3000)
        ]
    )
    plan = plan_mix(docs, (5, 2, 1), 1.5, fan_in=16).collect()
    assert_meets_targets(plan)
    assert collect_sorted(
        plan_mix(docs.repartition(3), (5, 2, 1), 1.5, fan_in=16)
    ) == collect_sorted(plan)


def test_edge_case_rows_are_replicated_as_planned(odd_documents, either_size):
    plan_df = plan_mix(odd_documents, (5, 2, 1), 1.5)
    rows = plan_df.collect()
    assert_meets_targets(rows)
    expected_sizes = [
        (doc_id, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted((row.doc_id, row.size) for row in rows) == collect_sorted(
        expected_sizes
    )
    expected_copies = [
        (row.doc_id, copy + 1, "mine") for row in rows for copy in range(row.copies)
    ]
    assert collect_sorted(
        mix_documents(odd_documents, plan_df).select("doc_id", "copy", "item")
    ) == collect_sorted(expected_copies)


@pytest.mark.parametrize(
    ("volume", "expected"),
    [(1, [20, 190, 0]), (5, [20, 200, 0]), (0.1, [15.75, 5.25, 0])],
)
def test_named_weights_exclude_unlisted_sources(table, volume, expected):
    sources_df = table(
        "source string, source_size long", ("a", 10), (None, 100), ("unnamed", 100)
    )
    targets = dict(
        compute_source_targets(sources_df, {"a": 3, None: 1}, volume, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(dict(zip(["a", None, "unnamed"], expected)))


def test_mix_uses_shuffled_hash_join_without_sorting(documents):
    docs = documents([make_document(doc_id, prose(doc_id)) for doc_id in range(10)])
    physical_plan = get_physical_plan(mix_documents(docs, plan_mix(docs, [1])))
    assert "ShuffledHashJoin Inner BuildRight" in physical_plan
    assert "Sort" not in physical_plan


def test_empty_input_produces_empty_mix(documents):
    assert mix_documents(documents(), plan_mix(documents(), [1])).collect() == []


def test_query_meets_source_targets(spark, small_dir):
    assert_meets_targets(queries.source_mix(spark, small_dir).collect())

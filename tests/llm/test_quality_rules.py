"""Tests for quality rule counts against a pure Python reference, and for shrinkage of host failure rates."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.llm import queries
from chequered.llm.batches import split_lines, split_words
from chequered.llm.quality_rules import (
    RULE_COUNTS,
    BetaPrior,
    check_rules,
    add_host_quality_flags,
)
from chequered.llm.text_statistics import COUNT_FUNCTIONS
from chequered.sources.tables import load_table
from tests.comparison import get_physical_plan, values
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, prose


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@settings(deadline=None)
@given(st.lists(st.text("aab  \n\t\r#é😀\x1c ", max_size=60), min_size=1, max_size=6))
def test_rule_counts_match_reference(texts):
    words = split_words(pa.array(texts))
    lines = split_lines(pa.array(texts))
    for name in RULE_COUNTS:
        assert COUNT_FUNCTIONS[name](words, lines).tolist() == [
            reference_text_stats(text)[name] for text in texts
        ]


def test_edge_case_rows_are_preserved_with_correct_counts(odd_documents):
    rows = add_host_quality_flags(check_rules(odd_documents)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert {name: row[name] for name in RULE_COUNTS} == reference_text_stats(
            row.text
        )
        assert row.kept == (row.n_words >= 50) == (not row.base_failed)
        assert (row.host_failure_rate is None) == (row.source is None)
        assert row["lookup_key"] == row["Lookup_Value"] == row["a.b"] == "mine"


def test_values_at_threshold_pass(documents):
    words = [f"w{i}" for i in range(50)]
    texts = [
        words,
        words[:49],
        words + ["x"] * 50,
        words + ["x"] * 51,
        [word + "#" for word in words],
    ]
    checked_df = check_rules(
        documents(
            [make_document(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert values(checked_df, "failed_rules", "doc_id") == [
        [],
        ["too_short"],
        [],
        ["repetitive"],
        ["symbols"],
    ]
    assert get_physical_plan(checked_df).count("compute_batch") == 1


def test_rejects_large_low_quality_host_but_keeps_small_host(documents, either_size):
    hosts = {
        "spam": (300, 280),
        "tiny": (3, 2),
        None: (40, 39),
        **{f"site{n}": (40, n % 8) for n in range(30)},
    }
    rows = [
        make_document(
            page, "too short" if page < n_failures else prose((host, page)), host
        )
        for host, (n_pages, n_failures) in hosts.items()
        for page in range(n_pages)
    ]
    passing_rows = (
        add_host_quality_flags(check_rules(documents(rows)))
        .where("NOT base_failed")
        .collect()
    )
    assert {row.source for row in passing_rows if not row.kept} == {"spam"}
    failure_rates = {row.source: row.host_failure_rate for row in passing_rows}
    assert (
        failure_rates["site0"]
        < failure_rates["tiny"]
        < 0.5
        < 0.9
        < failure_rates["spam"]
    )


def test_beta_prior_recovers_host_failure_distribution(table):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    prior = BetaPrior.fit(
        table(
            "documents long, failures long",
            *zip(doc_counts.tolist(), failure_counts.tolist()),
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.15)


def test_empty_input_returns_no_rows(documents):
    assert add_host_quality_flags(check_rules(documents())).collect() == []


def test_rule_verdicts_query_covers_all_documents(spark, small_dir):
    texts = dict(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.rule_verdicts(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_text_stats(texts[row.doc_id])
        assert all(
            row[name] == expected[name] for name in expected.keys() - {"n_lines"}
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (row.failed_rules == "")

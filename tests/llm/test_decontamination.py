"""The parts of latent retrieval against exact versions, and its recall on planted, made-up benchmark items."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.llm import latent_space, queries
from chequered.llm.decontamination import RetrievalConfig, lcs_length, find_leaks
from chequered.llm.latent_space import TfIdf, compute_latent_basis
from chequered.llm.passages import (
    Passages,
    inverse_frequencies,
    sample_passages,
    split_terms,
)
from chequered.sources.tables import load_table
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_document,
    replace_random_words,
    prose,
    collect_sorted,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(item, words):
    dp = np.zeros((len(item) + 1, len(words) + 1), int)
    for i, j in product(range(len(item)), range(len(words))):
        dp[i + 1, j + 1] = (
            dp[i, j] + 1 if item[i] == words[j] else max(dp[i, j + 1], dp[i + 1, j])
        )
    assert lcs_length(item, words) == dp[-1, -1]


def test_idf_and_latent_basis_match_exact_computation(documents):
    rng = Random(0)
    vocabulary = pa.array(
        [f"t{topic}w{word}" for topic in range(5) for word in range(8)]
    )
    texts = [
        " ".join(f"t{n % 5}w{rng.randrange(8)}" for _ in range(rng.randint(20, 90)))
        for n in range(100)
    ]
    docs = documents([make_document(doc_id, text) for doc_id, text in enumerate(texts)])
    passages = Passages(split_terms(pa.array(texts)), vocabulary).matrix()
    tfidf = TfIdf(vocabulary, inverse_frequencies(docs, "text", vocabulary))
    passage_counts = np.array(
        [(passages == term).any(axis=1).sum() for term in range(len(vocabulary))]
    )
    assert tfidf.idf[:-1] == pytest.approx(
        np.log((len(passages) + 2) / (passage_counts + 1))
    )

    basis = compute_latent_basis(
        sample_passages(docs, "text", 5000), passages[:40], tfidf, rank=5
    )
    matrix = np.vstack(
        [tfidf.rows(passages), tfidf.rows(passages[:40]) * np.sqrt(len(passages) / 40)]
    )
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svd(matrix)[1][:5], rel=0.02
    )


def test_common_terms_and_latent_space_use_all_passages(documents, table, monkeypatch):
    texts = [f"shared shared group{i % 1000} own{i}" for i in range(10_000)]
    original_products = latent_space._distributed_products
    calls = []

    def spy_products(corpus, spaces, rank, seed):
        calls.append(
            (spaces, rank, seed, original_products(corpus, spaces, rank, seed))
        )
        return calls[-1][-1]

    monkeypatch.setattr(latent_space, "_distributed_products", spy_products)
    docs = documents([make_document(doc_id, text) for doc_id, text in enumerate(texts)])
    find_leaks(
        docs,
        table(BENCHMARK_SCHEMA, (1, "own7")),
        retrieval=RetrievalConfig(common_terms=1001),
    )
    [([tfidf], rank, seed, (n_passages, [gram_product]))] = calls
    assert n_passages == len(texts)
    assert set(tfidf.vocabulary.to_pylist()) == {
        "shared",
        "own7",
        *(f"group{i}" for i in range(1000)),
    }
    passages = Passages(split_terms(pa.array(texts)), tfidf.vocabulary).matrix()
    expected = tfidf.gram_times(
        passages, latent_space._random_projection(tfidf, rank, seed)
    )
    assert np.allclose(gram_product, expected, rtol=1e-3, atol=1e-3)


def test_detects_paraphrases_across_benchmark_blocks_and_shards(documents, table):
    rng = Random(0)
    items = [prose(("item", item_id), rng.randint(15, 70)) for item_id in range(400)]

    def paraphrase(item_id):
        words = items[item_id].split()
        question = replace_random_words(
            " ".join(words[:-6]), item_id, int(len(words) * rng.choice([0, 0.2, 0.35]))
        )
        return f"{question.upper()}, you know: {' '.join(words[-6:])}!"

    texts = [
        f"{prose(('a', n), rng.randint(0, 90))} {paraphrase(n)} {prose(('b', n), 40)}"
        for n in range(400)
    ]
    texts += [prose(("clean", n), 300) for n in range(400)]
    texts += [
        " ".join(sorted(item.split())) for item in items if len(item.split()) > 40
    ]
    docs = documents([make_document(doc_id, text) for doc_id, text in enumerate(texts)])
    flagged_df = find_leaks(
        docs,
        table(BENCHMARK_SCHEMA, *enumerate(items)),
        retrieval=RetrievalConfig(index_bytes=50_000),
    )
    matches = {
        (row.doc_id, leak.item_id) for row in flagged_df.collect() for leak in row.leaks
    }
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.98 * len(items)


def test_sharded_search_uses_one_shard_per_scan_and_matches_unsharded(
    documents, table, as_if_huge
):
    items = [prose(("item", item_id), 30) for item_id in range(12)]
    texts = [
        " ".join(items),
        None,
        "",
        *[f"{prose(0)} {items[0]} {items[1]}"] * 20,
        *map(prose, range(20)),
    ]
    docs = documents(
        [make_document(i // 2 or None, text) for i, text in enumerate(texts)]
    )
    benchmark_df = table(BENCHMARK_SCHEMA, *enumerate(items))
    sharded_df = find_leaks(
        docs,
        benchmark_df,
        retrieval=RetrievalConfig(index_bytes=sum(map(len, items)) // 3 + 1),
    )
    assert get_physical_plan(sharded_df).count("compute_batch(") == 1
    assert max(len(row.leaks) for row in sharded_df.collect()) == len(items)
    assert collect_sorted(sharded_df) == collect_sorted(find_leaks(docs, benchmark_df))


def test_flags_quotations_but_requires_answer_for_loose_paraphrases(documents, table):
    question = " ".join(f"q{i}" for i in range(20))
    loose_paraphrase = replace_random_words(question, 0, 7)
    texts = [
        question,
        f"{loose_paraphrase} It is Jupiter.",
        f"{loose_paraphrase} It is Mars.",
        " ".join(question.split()[:13]),
    ]
    texts += [" ".join(question.split()[:12]), *map(prose, range(20))]
    docs = documents([make_document(doc_id, text) for doc_id, text in enumerate(texts)])
    flagged_df = find_leaks(
        docs,
        table(BENCHMARK_SCHEMA + ", solution string", (7, question, "Jupiter")),
        "solution",
    )
    evidence = {
        row.doc_id: row.leaks[0][:3]
        for row in flagged_df.where("contaminated").collect()
    }
    assert evidence == {0: (1.0, 7, False), 1: (0.65, 7, True), 3: (0.65, 7, False)}


def test_handles_edge_case_documents_and_benchmark_items(odd_documents, table):
    ending = " ".join(VERY_LONG_TEXT.split()[-20:])
    middle = " ".join(VERY_LONG_TEXT.split()[5000:5600])
    items = [
        (1, None),
        (2, ""),
        (3, "Solo"),
        (4, "?!"),
        (5, ending),
        (5, ending),
        (6, middle),
        (None, prose("twice")),
    ]
    rows = find_leaks(odd_documents, table(BENCHMARK_SCHEMA, *items)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    leaks = [
        (row.doc_id, [(leak.item_id, leak.first_word) for leak in row.leaks])
        for row in rows
        if row.contaminated
    ]
    long_text_leaks = [(6, 5000), (5, len(VERY_LONG_TEXT.split()) - 20)]
    assert sorted(leaks) == [
        (6, long_text_leaks),
        (7, [(None, 0)]),
        (7, [(None, 0)]),
        (8, [(None, 0)]),
    ]


def test_empty_inputs_produce_no_leaks(documents, table):
    assert (
        find_leaks(documents(), table(BENCHMARK_SCHEMA, (1, prose(1)))).collect() == []
    )
    for benchmark_df in (table(BENCHMARK_SCHEMA), table(BENCHMARK_SCHEMA, (1, "..."))):
        assert (
            find_leaks(documents([make_document(1, prose(1))]), benchmark_df)
            .first()
            .contaminated
            is False
        )


def test_query_matches_brute_force_comparison(spark, small_dir):
    def extract_trigrams(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(words, words[1:], words[2:]))

    item_trigrams = [
        extract_trigrams(row.text)
        for row in load_table(spark, small_dir, "benchmark").collect()
    ]
    doc_trigrams = {
        row.doc_id: extract_trigrams(row.text)
        for row in load_table(spark, small_dir, "documents").collect()
    }
    expected = {
        doc_id: sum(len(item & trigrams) > len(item) / 2 for item in item_trigrams)
        for doc_id, trigrams in doc_trigrams.items()
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, small_dir)
            .select("doc_id", "n_items")
            .collect()
        )
        == expected
    )
    assert any(expected.values())

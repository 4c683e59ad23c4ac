"""Test bundled vectors against a reference trigram sum, and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chequered.llm import queries
from chequered.llm.language_id import bundle, fit_language_profiles, letter_vectors
from chequered.sources.tables import load_table
from tests.comparison import values
from tests.llm.corpus import EDGE_CASE_ROWS, make_document


def reference_trigram_vector(text, dimensions):
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text)
    normalized = f" {' '.join(letters.split())} "
    vectors = letter_vectors(
        np.array([ord(char) for char in normalized]), dimensions
    ).astype(int)
    return (
        vectors[:-2]
        * np.roll(vectors[1:-1], 1, axis=1)
        * np.roll(vectors[2:], 2, axis=1)
    ).sum(axis=0)


@settings(deadline=None)
@given(st.lists(st.text("abAB éİ語1.\n😀", max_size=30), min_size=1, max_size=5))
@example(["".join(map(chr, range(0x4E00, 0x5A00))), "語"])
def test_bundle_equals_sum_of_bound_trigrams(texts):
    vectors = bundle(pa.array(texts), np.arange(len(texts)), 100)
    assert vectors.tolist() == [
        reference_trigram_vector(text, 100).tolist() for text in texts
    ]


def test_letter_vectors_are_nearly_orthogonal():
    vectors = letter_vectors(np.arange(32, 300), 4096).astype(float)
    assert np.abs(vectors @ vectors.T / 4096 - np.eye(len(vectors))).max() < 0.1


def test_only_texts_without_letters_are_undetermined(odd_documents):
    rows = fit_language_profiles(odd_documents).identify(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        1,
        2,
        3,
        -9,
    }
    assert all(0 <= row.score <= 1 and row.lang_pred in ("und", "xx") for row in rows)


def test_breaks_ties_by_language_order_and_skips_languages_without_letters(documents):
    docs = documents(
        [
            make_document(1, "same", lang="b"),
            make_document(2, "same", lang="a"),
            make_document(3, "42", lang="0"),
        ]
    )
    profiles = fit_language_profiles(docs)
    assert profiles.languages == ["a", "b"]
    assert values(profiles.identify(docs), "lang_pred", "doc_id") == ["a", "a", "und"]


def test_empty_training_set_predicts_undetermined(documents, odd_documents):
    profiles = fit_language_profiles(documents())
    assert profiles.identify(documents()).collect() == []
    assert set(values(profiles.identify(odd_documents), "lang_pred")) == {"und"}


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels_df = load_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, small_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98

"""Split texts into overlapping passages of normalised terms and compute passage-level IDF over a corpus."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, desc, isnull, xxhash64

from chequered.llm.batches import (
    Tokens,
    to_list_array,
    is_non_empty,
    iter_chunk_slices,
    sanitize_text,
    split_words,
)
from chequered.llm.columns import sample_texts
from chequered.workspace import materialize, materialize_columnar

# Passages are sliding windows two strides long, so any span of up to one stride is fully contained in a passage.
STRIDE_TERMS = 16
PASSAGE_TERMS = 2 * STRIDE_TERMS
PASSAGES_PER_TASK = 2048
SAMPLED_PASSAGES_PER_TEXT = 8
ASCII_FOLDING = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
TYPOGRAPHIC_MARKS = "¡«»¿–—‘’‚“”„…"


def split_terms(texts: pa.Array) -> Tokens:
    """Split texts on whitespace and punctuation into case-folded terms. The vocabulary may contain duplicates."""
    folded_texts = [
        text.translate(ASCII_FOLDING) for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(folded_texts, pa.binary()).view(pa.string()))
    terms = pc.utf8_trim(
        pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss"),
        TYPOGRAPHIC_MARKS,
    )
    return replace(words, vocabulary=terms).where(is_non_empty(terms))


class Passages:
    """Passages for a batch of texts, with terms encoded as indices into ``vocabulary``.

    Padding and out-of-vocabulary terms get the ID ``len(vocabulary)``. Every text with a term has at least one
    passage. Passage ``p`` consists of rows ``first_strips[p]`` and ``first_strips[p] + 1`` of ``strips``, and
    starts at term ``offsets[p]`` of text ``owners[p]``.
    """

    def __init__(self, terms: Tokens, vocabulary: pa.Array):
        term_ids = (
            pc.index_in(terms.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        self._terms = term_ids[terms.ids]
        self._bounds = terms.bounds()
        lengths = np.diff(self._bounds)
        n_strips = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE_TERMS), 2), 0)
        strip_offsets = np.cumsum(n_strips) - n_strips
        self.strips = np.full((n_strips.sum(), STRIDE_TERMS), len(vocabulary), np.int32)
        padding = strip_offsets * STRIDE_TERMS - self._bounds[:-1]
        self.strips.ravel()[
            np.arange(len(self._terms)) + padding[terms.owners]
        ] = self._terms
        strip_text_indices = np.repeat(np.arange(terms.n_texts), n_strips)
        self.first_strips = np.flatnonzero(
            strip_text_indices[:-1] == strip_text_indices[1:]
        )
        self.owners = strip_text_indices[self.first_strips]
        self.offsets = (self.first_strips - strip_offsets[self.owners]) * STRIDE_TERMS

    def matrix(self) -> np.ndarray:
        """Return a matrix of term IDs with one row per passage."""
        return np.hstack(
            [self.strips[self.first_strips], self.strips[self.first_strips + 1]]
        )

    def terms_of(self, text: int) -> np.ndarray:
        """Return all term IDs for the text at the given index."""
        return self._terms[self._bounds[text] : self._bounds[text + 1]]


def sample_passages(docs: DataFrame, text: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` passages by hash, returning one per row in a ``text`` column."""
    texts_df = sample_texts(
        docs, text, -(-sample_size // SAMPLED_PASSAGES_PER_TEXT)
    ).select(sanitize_text("text").alias("text"))
    sampled_df = (
        texts_df.mapInArrow(_tokenize_passages, "terms array<string>")
        .orderBy(xxhash64("terms"))
        .limit(sample_size)
    )
    passages_df = sampled_df.select(array_join("terms", " ").alias("text"))
    return materialize(
        passages_df.repartition(max(1, -(-sample_size // PASSAGES_PER_TASK)))
    )


def _tokenize_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            terms = split_terms(batch["text"][chunk_slice])
            term_id_lists = to_list_array(Passages(terms, terms.vocabulary).matrix())
            term_strings = pa.concat_arrays(
                [terms.vocabulary, pa.nulls(1, pa.string())]
            ).take(term_id_lists.values)
            yield pa.record_batch(
                {"terms": pa.ListArray.from_arrays(term_id_lists.offsets, term_strings)}
            )


class TermCounts:
    """Corpus-wide passage frequency of each term, computed in one scan and materialized to shared storage."""

    def __init__(self, docs: DataFrame, text: str):
        partial_counts_df = docs.select(sanitize_text(text).alias("text")).mapInArrow(
            _count_term_passages, "term string, passages long"
        )
        self._counts = materialize_columnar(
            partial_counts_df.groupBy("term").agg(F.sum("passages").alias("passages"))
        )
        self._n_passages = (
            self._counts.where(isnull("term")).agg(F.sum("passages")).first()[0] or 0
        )

    def most_common(self, limit: int) -> pa.Array:
        """Return the top ``limit`` terms by passage frequency."""
        top_terms_df = (
            self._counts.dropna().orderBy(desc("passages"), "term").limit(limit)
        )
        return top_terms_df.toArrow()["term"].combine_chunks().cast(pa.string())

    def inverse_frequencies(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the smoothed IDF of each term, with a trailing 0 for padding and out-of-vocabulary terms."""
        indexed_terms = pa.table(
            {"term": vocabulary, "number": np.arange(len(vocabulary))}
        )
        matched_counts = self._counts.join(
            broadcast(self._counts.sparkSession.createDataFrame(indexed_terms)), "term"
        ).toArrow()
        frequencies = np.zeros(len(vocabulary))
        frequencies[matched_counts["number"].to_numpy()] = matched_counts[
            "passages"
        ].to_numpy()
        return np.append(np.log((self._n_passages + 2) / (frequencies + 1)), 0).astype(
            np.float32
        )


def inverse_frequencies(docs: DataFrame, text: str, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages, with a trailing 0 for padding and out-of-vocabulary terms."""
    return TermCounts(docs, text).inverse_frequencies(vocabulary)


def _count_term_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term, per chunk. The null-term row holds the total passage count."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            terms = split_terms(batch["text"][chunk_slice])
            sorted_ids = np.sort(Passages(terms, terms.vocabulary).matrix(), axis=1)
            counts = np.bincount(
                sorted_ids[np.diff(sorted_ids, axis=1, prepend=-1) > 0],
                minlength=len(terms.vocabulary) + 1,
            )
            counts[-1] = len(sorted_ids)
            term_strings = pa.concat_arrays(
                [terms.vocabulary, pa.nulls(1, pa.string())]
            )
            yield pa.record_batch({"term": term_strings, "passages": counts}).filter(
                counts > 0
            )

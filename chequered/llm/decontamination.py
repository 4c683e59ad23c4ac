"""Finding benchmark items in a corpus, verbatim or paraphrased, by latent semantic retrieval.

Every passage of every document is projected into a latent space and compared by cosine with the benchmark's
passages. The few candidates are then checked word by word: by their longest common subsequence with the item, and
by whether they give its answer. The benchmark goes to the documents, one bounded shard per scan.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from chequered.functions.columns import named
from chequered.llm.batches import per_text, readable
from chequered.llm.columns import with_lookup
from chequered.llm.latent_space import TfIdf, latent_bases, unit_rows
from chequered.llm.passages import (
    PASSAGE_TERMS,
    Passages,
    TermCounts,
    sample_passages,
    split_terms,
)
from chequered.workspace import materialize

CLOSING_TERMS = 6
STRIPS_PER_STEP = 512
# A paraphrase may be this many times as long as its item.
STRETCH = 1.5
LEAKS_TYPE = "array<struct<overlap: double, item_id: long, answer_found: boolean, first_word: long>>"
LEAKS = pa.list_(
    pa.struct(
        {
            "overlap": pa.float64(),
            "item_id": pa.int64(),
            "answer_found": pa.bool_(),
            "first_word": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class Retrieval:
    """How candidates are found.

    Each block of ``block_passages`` benchmark passages has a latent space of ``rank`` dimensions, so recall does not
    fall as the benchmark grows. A space covers the block's terms and the corpus's ``common_terms``, and is fitted on
    the block and every passage of the corpus, unless a caller asks for only ``sample_passages`` of them. Term counts
    and the search always cover the whole corpus.
    A candidate reaches ``min_cosine``, and ``min_coverage`` of the query's length along it. One scan carries about
    ``index_bytes`` of benchmark text, which bounds the broadcast; a larger benchmark takes more.
    """

    rank: int = 128
    block_passages: int = 192
    common_terms: int = 2048
    sample_passages: int | None = None
    min_cosine: float = 0.5
    min_coverage: float = 0.3
    index_bytes: int = 1 << 20


@dataclass(frozen=True)
class Evidence:
    """When a candidate is a leak.

    Its overlap, the share of the item's words that it has in order, must reach ``verbatim_overlap``, or else
    ``paraphrase_overlap`` while it also has ``answer_share`` of the answer's IDF weight. Quoting ``quote_words``
    of the item in a row is enough by itself. Fewer than ``min_words`` common words could be chance, and never count.
    """

    verbatim_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    quote_words: int = 13
    min_words: int = 8


def common_subsequence_length(item: list[int], words: list[int]) -> int:
    """The length of the longest common subsequence, with a whole row of the usual table in one integer's bits."""
    places: dict[int, int] = {}
    for place, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << place
    row = every_place = (1 << len(item)) - 1
    for word in words:
        matches = row & places.get(word, 0)
        row = ((row + matches) | (row - matches)) & every_place
    return len(item) - row.bit_count()


def _runs(terms: np.ndarray, length: int) -> set[bytes]:
    return {
        terms[start : start + length].tobytes()
        for start in range(len(terms) - length + 1)
    }


def _words_before_match(item: list[int], words: list[int], common: int) -> int:
    """How many leading words can go without shortening the ``common`` subsequence."""
    skips = range(1, len(words))
    return bisect_left(
        skips,
        True,
        key=lambda skipped: common_subsequence_length(item, words[skipped:]) < common,
    )


@dataclass(frozen=True)
class _Block:
    """Some benchmark passages as unit ``queries`` in their latent space, with the vectors of the space's terms."""

    passages: np.ndarray
    term_rows: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray
    query_lengths: np.ndarray

    def search(
        self, passages: Passages, retrieval: Retrieval
    ) -> Iterator[tuple[int, int]]:
        """The pairs of a passage and a benchmark passage that point the same way."""
        for first in range(0, len(passages.first_strips), STRIPS_PER_STEP):
            firsts = passages.first_strips[first : first + STRIPS_PER_STEP]
            terms = self.term_rows.take(passages.strips[firsts[0] : firsts[-1] + 2].T)
            strips = self.term_vectors.take(terms[0], axis=0)
            for column in terms[1:]:
                strips += self.term_vectors.take(column, axis=0)
            vectors = (strips[:-1] + strips[1:])[firsts - firsts[0]]
            along = vectors @ self.queries.T
            covering = np.flatnonzero(
                along > retrieval.min_coverage * self.query_lengths
            )
            found, query = np.divmod(covering, len(self.queries))
            aligned = along[found, query] >= retrieval.min_cosine * np.linalg.norm(
                vectors[found], axis=1
            )
            yield from zip(
                (first + found[aligned]).tolist(),
                self.passages[query[aligned]].tolist(),
            )


class BenchmarkIndex:
    """A bounded set of benchmark ``items`` (``item_id``, ``text``, ``answer``), ready to be looked for in texts."""

    def __init__(
        self,
        items: pa.Table,
        counts: TermCounts,
        corpus: DataFrame,
        retrieval: Retrieval,
    ):
        questions, answers = (
            split_terms(items[name].combine_chunks()) for name in ("text", "answer")
        )
        common = counts.most_common(retrieval.common_terms)
        self._retrieval = retrieval
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = pc.unique(
            pa.concat_arrays([common, questions.vocabulary, answers.vocabulary])
        )
        self._items, self._answers = Passages(questions, self._vocabulary), Passages(
            answers, self._vocabulary
        )
        self._idf = counts.inverse_frequencies(self._vocabulary)
        passages = np.arange(len(self._items.owners))
        n_blocks = math.ceil(len(passages) / retrieval.block_passages)
        blocks = [passages[block::n_blocks] for block in range(n_blocks)]
        spaces = [self._space(block, len(common)) for block in blocks]
        bases = latent_bases(
            corpus,
            [(queries, weights) for _, queries, weights in spaces],
            retrieval.rank,
        )
        self._blocks = [
            self._block(block, *space, basis)
            for block, space, basis in zip(blocks, spaces, bases)
        ]

    def _space(
        self, passages: np.ndarray, n_common: int
    ) -> tuple[np.ndarray, np.ndarray, TfIdf]:
        """The row that each term has in the space of these passages, the passages as such rows, and their weights."""
        queries = self._items.matrix()[passages]
        terms = np.union1d(queries, [*range(n_common), len(self._vocabulary)])
        term_rows = np.full(len(self._idf), len(terms) - 1, np.int32)
        term_rows[terms] = np.arange(len(terms))
        return (
            term_rows,
            term_rows[queries],
            TfIdf(self._vocabulary.take(terms[:-1]), self._idf[terms]),
        )

    @staticmethod
    def _block(
        passages: np.ndarray,
        term_rows: np.ndarray,
        queries: np.ndarray,
        weights: TfIdf,
        basis: np.ndarray,
    ) -> _Block:
        term_vectors = weights.idf[:, None] * basis
        vectors = term_vectors[queries].sum(axis=1)
        return _Block(
            passages,
            term_rows,
            term_vectors,
            unit_rows(vectors),
            np.linalg.norm(vectors, axis=1),
        )

    def leaks(self, texts: pa.Array, evidence: Evidence) -> pa.Array:
        """For each text, the best evidence for every item that it leaks."""
        passages = Passages(split_terms(texts), self._vocabulary)
        candidates = {
            (
                passages.owners[found],
                self._items.owners[query],
                passages.offsets[found] - self._items.offsets[query],
            )
            for block in self._blocks
            for found, query in block.search(passages, self._retrieval)
        }
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for owner, item, start in sorted(candidates):
            overlap_so_far = best[owner].get(item, (0,))[0]
            leak = (
                self._examine(passages.terms_of(owner), item, start, evidence)
                if overlap_so_far < 1
                else None
            )
            if leak and leak[0] > overlap_so_far:
                best[owner][item] = leak
        return pa.array([list(leaks.values()) for leaks in best], LEAKS)

    def _examine(
        self, words: np.ndarray, item: int, start: int, evidence: Evidence
    ) -> tuple | None:
        """Check the stretch of a text near ``start`` that holds most of the item's weight."""
        question = self._items.terms_of(item)
        stated_answer = self._answers.terms_of(item)
        width = math.ceil(STRETCH * len(question))
        reach = PASSAGE_TERMS + width - len(question)
        first = max(start - reach, 0)
        region = words[first : start + len(question) + reach]
        ordered = np.sort(question)
        shared = ordered.take(np.searchsorted(ordered, region), mode="clip") == region
        weight_before = np.append(0, np.cumsum(self._idf[region] * shared, dtype=float))
        if len(region) > width:
            first += int(np.argmax(weight_before[width:] - weight_before[:-width]))
        common = common_subsequence_length(
            question.tolist(), words[first : first + width].tolist()
        )
        overlap = common / len(question)
        if common < evidence.min_words:
            return None
        answer = stated_answer if len(stated_answer) else question[-CLOSING_TERMS:]
        nearby = words[
            first : first
            + width
            + (len(stated_answer) and len(stated_answer) + PASSAGE_TERMS)
        ]
        answer_found = (
            self._idf[answer] @ np.isin(answer, nearby)
            >= evidence.answer_share * self._idf[answer].sum()
        )
        needed = (
            evidence.paraphrase_overlap if answer_found else evidence.verbatim_overlap
        )
        if overlap < needed and _runs(question, evidence.quote_words).isdisjoint(
            _runs(region, evidence.quote_words)
        ):
            return None
        first += _words_before_match(
            question.tolist(), words[first : first + width].tolist(), common
        )
        return overlap, self._item_ids[item], bool(answer_found), int(first)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    retrieval: Retrieval = Retrieval(),
    evidence: Evidence = Evidence(),
    text: str = "text",
) -> DataFrame:
    """Add the ``leaks`` of ``benchmark`` items (``item_id``, ``text``) in each row, and whether it is ``contaminated``.

    A leak has its ``overlap``, ``item_id``, ``answer_found`` and ``first_word``; the highest overlap comes first,
    and of tied ones the highest id. ``answer`` names a benchmark column; an item without one has its closing words
    as the answer. Case and punctuation do not matter.

    Whole texts and items of any length are searched. Null and empty ones match nothing, and an item's id may be
    null. Every row stays, repeated ones too, while repeated items count once. With an empty benchmark no row is
    contaminated, an empty corpus stays empty, and the added columns replace any of the same name.
    """
    wordings = readable("text").alias("text"), readable(
        named(answer) if answer else lit("")
    ).alias("answer")
    items = materialize(
        benchmark.select(col("item_id").cast("long"), *wordings).distinct()
    )
    size = items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0]
    if not size:
        return _with_leaks(docs, array().cast(LEAKS_TYPE))
    n_shards = math.ceil(size / retrieval.index_bytes)
    counts, corpus = TermCounts(docs, text), docs.select(readable(text).alias("text"))
    if retrieval.sample_passages is not None:
        corpus = sample_passages(docs, text, retrieval.sample_passages)
    digest = unhex(sha2(readable(text), 256))

    def index_of(shard: int) -> Broadcast[BenchmarkIndex]:
        chosen = items.where(
            (col("text") != "")
            & (pmod(xxhash64(*items.columns), lit(n_shards)) == shard)
        )
        ordered = chosen.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        return docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(ordered, counts, corpus, retrieval)
        )

    def leaks_in(index: Broadcast[BenchmarkIndex]) -> Column:
        return per_text(
            text, lambda texts: index.value.leaks(texts, evidence), LEAKS_TYPE
        )

    def stored_leaks(shard: int) -> DataFrame:
        """Search for one shard now, so that its index leaves the executors before the next one arrives."""
        index = index_of(shard)
        found = materialize(
            docs.select(
                digest.alias("digest"), explode(leaks_in(index)).alias("leak")
            ).distinct()
        )
        index.unpersist()
        return found

    earlier = [stored_leaks(shard) for shard in range(n_shards - 1)]
    last = leaks_in(index_of(n_shards - 1))
    if not earlier:
        return _with_leaks(docs, last)
    per_digest = (
        reduce(DataFrame.union, earlier).groupBy("digest").agg(collect_list("leak"))
    )
    marked, known = with_lookup(docs, digest, per_digest)
    return _with_leaks(marked, concat(coalesce(known, array()), last)).drop(known)


def _with_leaks(docs: DataFrame, leaks: Column) -> DataFrame:
    return docs.withColumns(
        {"leaks": sort_array(leaks, asc=False), "contaminated": F.size(leaks) > 0}
    )

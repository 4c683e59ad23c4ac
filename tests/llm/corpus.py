"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zo an er is".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))
CONFLICTING_COLUMN_NAMES = "a.b copy group id item kept kept_lines leaks lines lookup_key Lookup_Value n_words row score".split()


def words(seed: object, count: int) -> list[str]:
    return Random(str(seed)).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=count)


def prose(seed: object, count: int = 80) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with out-of-vocabulary tokens."""
    tokens = text.split(" ")
    for index in Random(str(seed)).sample(range(len(tokens)), n_replacements):
        tokens[index] = f"new{seed}at{index}"
    return " ".join(tokens)


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = "xx",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


VERY_LONG_TEXT = "\n".join(prose(("long", line), 400) for line in range(350))
EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c"),
    make_document(4, "Solo", None, None),
    make_document(5, "Ünïcode wörds 😀 日本語 ß\x00\x1f İ"),
    make_document(6, VERY_LONG_TEXT, "b"),
    make_document(7, prose("twice")),
    make_document(7, prose("twice")),
    make_document(8, prose("twice"), None),
    make_document(None, prose("nameless"), ""),
    make_document(-9, "12 34 ?!"),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

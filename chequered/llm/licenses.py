"""Licence detection as an exact set-similarity join of text blocks and templates, using only DataFrame functions.

A block matches a template if it contains at least a threshold fraction of the template's distinct words, so notices
are found even when rewrapped, reordered or lightly reworded. The join uses prefix filtering: words are ordered
globally, rarest first, and a match must contain a word from the template's prefix. This prunes nearly all blocks
with one hash probe per word.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from chequered.functions.columns import array_literal, as_column
from chequered.llm.columns import text_or_empty
from chequered.llm.license_texts import PHRASES, TEMPLATES
from chequered.operators.skew import lookup_join
from chequered.workspace import materialize_columnar, create_small_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT_THRESHOLD = 0.85
MIN_BLOCK_STRIDE = 32

LicenseTexts = Sequence[tuple[str, str]]


def tokenize_license_text(license_text: str) -> list[str]:
    """Tokenise a phrase or template with the same rules used for documents."""
    return re.findall(
        WORD_PATTERN,
        license_text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def compute_block_stride(templates: LicenseTexts) -> int:
    """Return the block stride in words. Blocks span two strides, so any template fits entirely within some block."""
    return max(
        [
            MIN_BLOCK_STRIDE,
            *(
                len(tokenize_license_text(license_text))
                for _, license_text in templates
            ),
        ]
    )


def scan_licenses(
    docs: DataFrame,
    templates: LicenseTexts = TEMPLATES,
    phrases: LicenseTexts = PHRASES,
    min_containment: float = CONTAINMENT_THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan each row for licences, returning ``key``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score``.

    ``templates`` and ``phrases`` are (label, text) pairs. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. ``places`` holds the ``word`` offset and ``label`` of each exact phrase match.
    ``matches`` holds the block's starting ``word`` offset, the ``label`` and the ``containment`` of each template
    match; the threshold is inclusive. All matches are reported, so a licence text that contains another gets both
    labels. ``labels`` is the sorted list of matched labels, and ``score`` is the highest containment: 1 for a phrase
    match, and 0 if nothing matched.

    Texts are read once, in full; null text is treated as empty. Rows are scanned independently, even if their ids
    are null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    stride = compute_block_stride(templates)
    vocabulary = sorted(
        {
            word
            for _, license_text in templates
            for word in tokenize_license_text(license_text)
        }
    )
    features = materialize_columnar(
        _extract_phrases_and_blocks(docs, key, text, vocabulary, stride, phrases)
    )
    matches = _find_matching_blocks(
        features,
        templates,
        _sort_by_document_frequency(features, vocabulary),
        min_containment,
    )
    match = struct(
        (col("block").cast("long") * stride).alias("word"), "label", "containment"
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    results = features.join(matches_by_row, "row", "left").withColumn(
        "matches", coalesce("matches", array())
    )
    return results.select(
        col("id").alias(key),
        "n_words",
        "places",
        "matches",
        sort_array(array_union("places.label", "matches.label")).alias("labels"),
        greatest(
            (size("places") > 0).cast("double"), array_max("matches.containment")
        ).alias("score"),
    )


def _extract_phrases_and_blocks(
    docs: DataFrame,
    key: str,
    text: str,
    vocabulary: list[str],
    stride: int,
    phrases: LicenseTexts,
) -> DataFrame:
    """Extract phrase positions and block word sets. Blocks keep only template words, as no others affect a match."""
    lowercased = translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    tokenized = docs.select(
        as_column(key).alias("id"),
        regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
    )
    tokenized = tokenized.withColumn(
        "present", array_intersect("words", array_literal(vocabulary, "string"))
    )
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    blocks = transform(
        starts,
        lambda start: array_intersect(F.slice("words", start, 2 * stride), "present"),
    )
    phrase_positions = flatten(
        array(array(), *(_find_phrase_positions(*phrase) for phrase in phrases))
    )
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "id",
        size("words").cast("long").alias("n_words"),
        sort_array(
            phrase_positions.cast("array<struct<word: long, label: string>>")
        ).alias("places"),
        "present",
        blocks.alias("blocks"),
    )


def _find_phrase_positions(label: str, phrase: str) -> Column:
    tokens = tokenize_license_text(phrase)

    def match_at_position(first_word: Column, pos: Column) -> Column:
        tail_matches = (
            get("words", pos + offset) == word
            for offset, word in enumerate(tokens[1:], 1)
        )
        return when(
            reduce(operator.and_, tail_matches, first_word == tokens[0]),
            struct(pos.alias("word"), lit(label)),
        )

    has_all_words = reduce(
        operator.and_, (array_contains("words", word) for word in reversed(tokens))
    )
    return when(
        has_all_words, array_compact(transform("words", match_at_position))
    ).otherwise(array())


def _sort_by_document_frequency(
    features: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template words by ascending document frequency across the corpus."""
    frequencies = dict(
        features.select(explode("present").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: frequencies.get(word, 0))


def _find_matching_blocks(
    features: DataFrame,
    templates: LicenseTexts,
    token_order: list[str],
    min_containment: float,
) -> DataFrame:
    """Return every (``row``, ``block``, ``label``, ``containment``) meeting the threshold, possibly with duplicates."""
    rank = {word: pos for pos, word in enumerate(token_order)}
    prefixes = []
    for label, license_text in templates:
        template = sorted(set(tokenize_license_text(license_text)), key=rank.get)
        required_overlap = math.ceil(Fraction(str(min_containment)) * len(template))
        prefix = template[: len(template) - required_overlap + 1]
        prefixes += [
            (word, pos, label, template, required_overlap)
            for pos, word in enumerate(prefix)
        ]
    min_overlap = min(
        (required_overlap for *_, required_overlap in prefixes), default=1
    )
    schema = "token string, template_place int, label string, template array<string>, needed int"
    prefix_index = create_small_dataframe(features.sparkSession, prefixes, schema)

    # array_intersect preserves the order of its first argument, which avoids sorting each block explicitly.
    ordered = features.withColumn(
        "own", array_intersect(array_literal(token_order, "string"), "present")
    )
    blocks = ordered.select(
        "row", "own", posexplode("blocks").alias("block", "unordered")
    )
    blocks = blocks.where(size("unordered") >= min_overlap).withColumn(
        "tokens", array_intersect("own", "unordered")
    )
    block_prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    probes = blocks.select(
        "row", "block", "tokens", posexplode(block_prefix).alias("block_place", "token")
    )

    length_filter = size("tokens") >= col("needed")
    overlap_bound = least(
        size("tokens") - col("block_place"), size("template") - col("template_place")
    )
    candidates = lookup_join(probes, prefix_index, ["token"], "inner").where(
        length_filter & (overlap_bound >= col("needed"))
    )
    overlap = size(array_intersect("template", "tokens"))
    verified = candidates.where(overlap >= col("needed"))
    return verified.select(
        "row", "block", "label", (overlap / size("template")).alias("containment")
    )

"""Queries that run each corpus operator with production settings on the full standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    size,
    sort_array,
)

from chequered.llm.batches import configure_arrow_batch_size
from chequered.llm.decontamination import find_leaks
from chequered.llm.html_extraction import extract_main_text
from chequered.llm.language_id import fit_language_profiles
from chequered.llm.licenses import scan_licenses
from chequered.llm.line_dedup import drop_boilerplate_lines
from chequered.llm.mixing import plan_mix
from chequered.llm.near_duplicates import find_near_duplicate_groups
from chequered.llm.odd_sketches import SimilarityConfig
from chequered.llm.quality_classifier import add_quality_features, fit_quality_model
from chequered.llm.quality_rules import check_rules, add_host_quality_flags
from chequered.sources.tables import load_table
from chequered.workspace import materialize_columnar

MIN_GOOD_SCORE = 0.3
# Default data mix: weights assigned to sources round-robin, and the target size as a multiple of the corpus size.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return load_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model fitted on an 80% training split."""
    features_df = materialize_columnar(
        add_quality_features(_load_documents(spark, data_dir)).drop("text")
    )
    is_held_out = _in_fold(0, 5)
    model = fit_quality_model(
        features_df.join(
            load_table(spark, data_dir, "labels").where(~is_held_out), "doc_id"
        )
    )
    prediction = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return model.score(features_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, failed rules and quality flags, using ``source`` as the host."""
    checked_df = materialize_columnar(
        check_rules(_load_documents(spark, data_dir, "source")).drop("text")
    )
    return add_host_quality_flags(checked_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, how many, and the evidence for the closest."""
    best_match = get("leaks", 0)
    return find_leaks(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["overlap"], lit(0.0)).alias("overlap"),
        coalesce(best_match["answer_found"], lit(False)).alias("answer_found"),
        best_match["first_word"].alias("first_word"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the default mix, capped at two copies per document."""
    plan_df = plan_mix(
        _load_documents(spark, data_dir, "source"), MIX_WEIGHTS, MIX_VOLUME
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text from the HTML container chosen by consensus across its host's pages."""
    configure_arrow_batch_size(spark)
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document by exact name matching and block-level template matching."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        size("matches").cast("long").alias("n_block_matches"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.8 on two-word shingles) and flag the first in each group."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on a 75% training split."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, 4)
    )
    profiles = fit_language_profiles(docs.where(~col("held_out")))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across many of a host's documents, using ``source`` as the host."""
    cleaned_df = drop_boilerplate_lines(_load_documents(spark, data_dir, "source"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")

"""Build a training mix from raw documents: filter, strip boilerplate, deduplicate, decontaminate, and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is written to
Parquet and read back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from chequered.functions.columns import as_column
from chequered.llm.batches import configure_arrow_batch_size
from chequered.llm.columns import WORD_PATTERN
from chequered.llm.decontamination import find_leaks
from chequered.llm.line_dedup import drop_boilerplate_lines
from chequered.llm.mixing import mix_documents, plan_mix
from chequered.llm.near_duplicates import drop_near_duplicates
from chequered.llm.quality_rules import check_rules, add_host_quality_flags
from chequered.llm.queries import MIX_VOLUME, MIX_WEIGHTS
from chequered.sources.tables import load_table
from chequered.workspace import materialize_columnar


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select text and source, and pack all non-text columns into a struct so operators cannot overwrite them."""
    passthrough_cols = [as_column(name) for name in docs.columns if name != "text"]
    return docs.select("text", "source", struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select("text", "others.*").select(*map(as_column, docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Documents with a null source are evaluated individually. Duplicate rows and extra columns are preserved.
    """
    configure_arrow_batch_size(spark)
    return _unpack_passthrough_columns(
        add_host_quality_flags(check_rules(_pack_passthrough_columns(docs))).where(
            "kept"
        ),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars``, and drop boilerplate-only documents.

    Documents with no text or source pass through. Duplicate rows and extra columns are preserved.
    """
    cleaned_df = drop_boilerplate_lines(_pack_passthrough_columns(docs))
    filtered_df = _unpack_passthrough_columns(
        cleaned_df.where(
            (col("n_dropped_lines") == 0) | col("text").rlike(WORD_PATTERN)
        ),
        docs,
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each cluster.

    Documents with no words or a null ID pass through. Rows with the same ID are kept or dropped together, and
    extra columns are preserved.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts, repeated rows and extra columns stay."""
    configure_arrow_batch_size(spark)
    flagged_df = find_leaks(
        _pack_passthrough_columns(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.where(~col("contaminated")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the standard source weights, numbering the copies in ``copy``.

    Null is treated as its own source, and documents with no words are dropped. Duplicate rows are counted
    separately, and extra columns are preserved.
    """
    return mix_documents(docs, plan_mix(docs, MIX_WEIGHTS, MIX_VOLUME))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Texts are never truncated. Empty input produces empty output.
    """
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return docs

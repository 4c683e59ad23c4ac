"""Test the corpus pipeline stages individually and chained end to end."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from chequered.sources.tables import get_table_path
from chequered.workspace import materialize_columnar
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    replace_random_words,
    prose,
    collect_sorted,
)

BENCHMARK_ITEM = prose("benchmark item", 30)
CLEAN_DOCS = [
    make_document(doc_id, f"Home and contact\n{prose(doc_id, 150)}", "ab"[doc_id % 2])
    for doc_id in range(20)
]
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        make_document(30, "too short"),
        make_document(31, "again and " * 60),
    ],
    "line_dedup": [
        make_document(doc_id, prose("legal notice")) for doc_id in range(40, 45)
    ],
    "near_dedup": [
        make_document(50, CLEAN_DOCS[0][1], "b"),
        make_document(51, replace_random_words(prose(1, 150), 1, 1)),
    ],
    "decontamination": [make_document(60, f"{prose(60)} {BENCHMARK_ITEM} {prose(61)}")],
}


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    bad_docs = [row for rows in BAD_DOCS_BY_STAGE.values() for row in rows]
    table(DOCUMENT_SCHEMA, *CLEAN_DOCS, *bad_docs).write.parquet(
        get_table_path(corpus_dir, "documents")
    )
    table("item_id long, text string", (0, BENCHMARK_ITEM)).write.parquet(
        get_table_path(corpus_dir, "benchmark")
    )
    return corpus_dir


def test_each_stage_removes_expected_documents(spark, data_dir, monkeypatch):
    stage_outputs = []

    def spy_materialize(df):
        stage_outputs.append(materialize_columnar(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_columnar", spy_materialize)
    mix = corpus_pipeline.run(spark, data_dir).collect()
    remaining_ids = {
        row[0] for rows in (CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values()) for row in rows
    }
    for (name, _), output_df in zip(corpus_pipeline.STAGES[:-1], stage_outputs):
        remaining_ids -= {row[0] for row in BAD_DOCS_BY_STAGE[name]}
        assert sorted(row.doc_id for row in output_df.collect()) == sorted(
            remaining_ids
        )
        assert (
            output_df.dtypes
            == spark.read.parquet(get_table_path(data_dir, "documents")).dtypes
        )
    assert len(mix) == 1.5 * len(CLEAN_DOCS)
    assert all(
        row.text == prose(row.doc_id, 150) and row.n_chars == len(row.text)
        for row in mix
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {1, 2, 3, 4, 5, -9}),
        ("line_dedup", set()),
        ("near_dedup", {8}),
        ("decontamination", set()),
    ],
)
def test_filtering_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_documents, data_dir, name, dropped
):
    output_df = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, data_dir)
    assert output_df.columns == odd_documents.columns
    assert collect_sorted(output_df) == collect_sorted(
        row for row in odd_documents.collect() if row.doc_id not in dropped
    )


def test_mix_excludes_documents_without_words(spark, odd_documents, data_dir):
    mix_df = corpus_pipeline.mix_sources(spark, odd_documents, data_dir)
    assert {row.doc_id for row in mix_df.where(col("copy") == 1).collect()} == {
        4,
        5,
        6,
        7,
        8,
        None,
        -9,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, documents, data_dir, stage):
    assert materialize_columnar(stage(spark, documents(), data_dir)).collect() == []

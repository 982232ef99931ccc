from __future__ import annotations

import pytest
import sentencepiece

import corpus_pipeline
from tests.support import assert_matches_sql, data_dir
from vaultloom.llm import queries, queries_sql
from vaultloom.llm.merges import tokenizer_path

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.001")), REFERENCE_SQL[query], data_dir("sf0.001")
    )


def test_each_pipeline_stage_filters_or_encodes_documents(spark, monkeypatch):
    sf_dir = data_dir("sf0.01")
    stage_outputs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(original_store(df)) or stage_outputs[-1],
    )
    encoded_rows = corpus_pipeline.run(spark, sf_dir).collect()

    input_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for output_df in stage_outputs[:-1]:
        assert (
            output_df.dtypes == input_df.dtypes
            and 0.7 * input_df.count() < output_df.count() < input_df.count()
        )
        assert (
            output_df.join(input_df, "doc_id", "anti").isEmpty()
            and output_df.filter("n_chars <> length(text)").isEmpty()
        )
        input_df = output_df
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )
    assert {row.doc_id: tokenizer.decode(row.ids) for row in encoded_rows} == dict(
        input_df.select("doc_id", "text").collect()
    )

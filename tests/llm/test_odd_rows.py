"""Test every operator and pipeline stage against nulls, duplicates, column name collisions and empty input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import random_text
from tests.support import data_dir, create_df, collect_row_multiset
from vaultloom.llm import queries, sentence_pieces, token_counts
from vaultloom.llm.decontamination import find_contamination
from vaultloom.llm.exact_dedup import exact_duplicates
from vaultloom.llm.jaccard_join import near_duplicate_components
from vaultloom.llm.language_model import train_language_model
from vaultloom.llm.line_dedup import remove_repeated_chunks
from vaultloom.llm.merges import tokenizer_path
from vaultloom.llm.quality import train_quality_model
from vaultloom.llm.suffix_dedup import remove_repeated_substrings

WORDS = tokenizer_path(queries.WORD_TOKENIZER)
PIECES = tokenizer_path(queries.PIECE_MODEL)
DUPLICATE_TEXT = "\n".join(random_text(random.Random(seed), 25) for seed in range(2))
ROWS = [
    (None, DUPLICATE_TEXT),
    (7, DUPLICATE_TEXT),
    (7, DUPLICATE_TEXT),
    (7, "other words"),
    (None, None),
    (-1, ""),
    (2**63 - 1, None),
]
CONFLICTING_COLUMNS = [
    "key",
    "_KEY",
    "_computed",
    "hash",
    "size",
    "count",
    "start",
    "a.b c",
    "keep",
    "is_first",
    "n_lines",
    "ids",
]

# Each name maps to (operator, predicate on its output, expected number of matching rows given ROWS).
OPERATORS = {
    "near duplicates": (
        near_duplicate_components,
        "is_first AND component_id = 7 AND component_size = 3",
        1,
    ),
    "token counts": (
        lambda docs: token_counts.count_tokens(docs, WORDS),
        "n_tokens = 0",
        3,
    ),
    "exact duplicates": (exact_duplicates, "kept AND group_size = 3", 2),
    "contamination": (
        lambda docs: find_contamination(docs, docs.withColumn("item_id", F.lit(1))),
        "contaminated",
        4,
    ),
    "repeated lines": (remove_repeated_chunks, "n_removed_lines = 2", 2),
    "pieces": (
        lambda docs: sentence_pieces.decode(
            sentence_pieces.encode(docs, PIECES), PIECES
        ),
        "decoded = text",
        5,
    ),
    "repeated substrings": (
        remove_repeated_substrings,
        "n_removed > 0 AND n_removed = n_bytes",
        3,
    ),
    "quality": (
        lambda docs: train_quality_model(
            docs, docs.withColumn("grade", F.lit(1))
        ).score(docs),
        "keep",
        4,
    ),
    "language model": (
        lambda docs: train_language_model(docs).score(docs),
        "n_known = n_tokens AND score < 0",
        7,
    ),
}


def create_edge_case_documents(spark, rows=ROWS):
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
            "n_chars long",
        ]
    )
    return create_df(
        spark,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS), None) for row in rows],
        schema,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_edge_case_rows_and_passthrough_columns(spark, name):
    operator, condition, expected_count = OPERATORS[name]
    rows = (
        operator(create_edge_case_documents(spark))
        .withColumn("met", F.expr(condition))
        .collect()
    )
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        (doc_id for doc_id, _ in ROWS), key=str
    )
    assert sum(row.met is True for row in rows) == expected_count
    assert len(set(rows[0].__fields__)) == len(rows[0]) and {
        row[c] for row in rows for c in CONFLICTING_COLUMNS[:8]
    } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_no_rows_for_empty_input(spark, name):
    operator, condition, _ = OPERATORS[name]
    assert (
        operator(create_edge_case_documents(spark, []))
        .withColumn("met", F.expr(condition))
        .collect()
        == []
    )


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory) -> str:
    """Write labels with no training signal and a benchmark containing one of the texts, and return their directory."""
    tables_dir = tmp_path_factory.mktemp("side_tables")
    labels_df = create_df(
        spark,
        [(7, 1, 0), (7, 1, 0), (None, 0, 1), (-1, None, None)],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(str(tables_dir / "labels.parquet"))
    benchmark_df = create_df(
        spark, [(1, "Other words!"), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tables_dir / "benchmark.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality_classifier", 4),
        ("line_dedup", 5),
        ("jaccard_join", 5),
        ("decontamination", 6),
        ("sentencepiece", 7),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, side_tables, name, left):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_edge_case_documents(spark)
    result_df = stage(spark, docs, side_tables)
    if stage is corpus_pipeline.tokenize:
        assert collect_row_multiset(result_df.selectExpr("ids = array(2)")) == {
            (True,): 3,
            (False,): left - 3,
        }
    else:
        assert result_df.dtypes == docs.dtypes
        assert collect_row_multiset(result_df.drop("doc_id", "text", "n_chars")) == {
            ("mine",) * len(CONFLICTING_COLUMNS): left
        }
    assert stage(spark, docs.limit(0), side_tables).collect() == []

"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the output of the previous stage and ``sf_dir``, the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their
names. Every row is treated as a document, even if its id is null or duplicated. Texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.decontamination import find_contamination
from vaultloom.llm.jaccard_join import near_duplicate_components
from vaultloom.llm.line_dedup import remove_repeated_chunks
from vaultloom.llm.queries import encode_with_digests, grade_documents
from vaultloom.llm.rows import store
from vaultloom.plans.extract import Extract


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, and those that a classifier trained on the labels rates toxic or low quality."""
    return _filter_by_operator(
        docs, lambda df: grade_documents(df, Extract(spark, sf_dir)["labels"]), "keep"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents with no lines left.

    Null and empty texts are kept. ``n_chars`` is recomputed if the column is present.
    """
    deduped_df = _filter_by_operator(
        docs, remove_repeated_chunks, "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near duplicates. Texts without words all stay."""
    return _filter_by_operator(docs, near_duplicate_components, "is_first")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Texts with no words are kept."""
    return _filter_by_operator(
        docs,
        lambda df: find_contamination(df, Extract(spark, sf_dir)["benchmark"]),
        "NOT contaminated",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with digests of the ids and of the decoded text.

    A null text encodes to just the EOS id.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Extract(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Apply ``operator``, filter on ``condition`` and project back to the columns of ``docs``.

    Pass-through columns get temporary aliases so that the operator's output columns cannot overwrite them.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(condition)
        .select(aliases)
        .toDF(*docs.columns)
    )

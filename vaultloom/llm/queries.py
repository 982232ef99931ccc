"""Queries that run each text operator with production settings on a directory with one Parquet table per source.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Large outputs, such as retained bytes and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm import sentence_pieces, warc
from vaultloom.llm.decontamination import find_contamination
from vaultloom.llm.exact_dedup import exact_duplicates
from vaultloom.llm.jaccard_join import near_duplicate_components
from vaultloom.llm.language_model import train_language_model
from vaultloom.llm.line_dedup import remove_repeated_chunks
from vaultloom.llm.merges import tokenizer_path
from vaultloom.llm.quality import train_quality_model
from vaultloom.llm.rows import store
from vaultloom.llm.suffix_dedup import remove_repeated_substrings
from vaultloom.llm.texts import ascii_lower
from vaultloom.llm.token_counts import count_tokens
from vaultloom.plans.extract import RUN_TIME, Extract
from vaultloom.sources.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    components = near_duplicate_components(_read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in a 2,048-token context window."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep from each group."""
    lowercased_docs = store(
        _read_documents(spark, data_dir).withColumn(
            "text", ascii_lower(F.coalesce("text", F.lit("")))
        )
    )
    groups = exact_duplicates(
        lowercased_docs.withColumn("text_sha256", F.sha2("text", 256))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items matched."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), Extract(spark, data_dir)["benchmark"]
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each document's text and removal statistics."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("ids")


def without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, returning per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability, and whether it passes the quality filter."""
    return grade_documents(
        _read_documents(spark, data_dir), Extract(spark, data_dir)["labels"]
    ).drop("text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch directory, then read them back and list the records."""
    files = warc.write_pages(
        Extract(spark, data_dir)["pages"], create_scratch_dir(spark, "warc"), RUN_TIME
    )
    return warc.page_index(warc.read_chunks(files)).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the documents ``held_out``.

    Documents with a null id are never held out.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 7 <=> 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    scored_docs = model.score(docs).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored_docs.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on ``labels`` and score ``docs``. Grades are 0 if toxic, else 1 if low quality, else 2.

    Labels whose grade cannot be determined because of a null are ignored.
    """
    grade = F.expr("CASE WHEN toxic = 1 THEN 0 WHEN toxic = 0 THEN 1 + quality END")
    return train_quality_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    ).score(docs)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its SentencePiece ``ids``, token count, and digests of the ids and decoded text."""
    return sentence_pieces.round_trip(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir)["documents"].select("doc_id", "text")

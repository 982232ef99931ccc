"""Helpers for building small test corpora for the text operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\nand a trailing one ",
    " " * 37 + "x" + " " * 15,
    "It's they'll WE'RE 'l 'r don't ''ll",
    "naïve café İstanbul ΟΔΥΣΣΕΥΣ ǅ ẞ Å",
    "数据 处理 한국어 한 🙂👩‍👩‍👧 \U0001d54f \U0010fffd",
    "no break  em\u0085next line\x1cfile",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s></s><unk><0x41> </w> x</w>",
    "▁marks▁▁ inside ▁",
    "nul\x00byte \x7f � ﻿",
    "3.14159 1,000,000 ½ x²",
]


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    return create_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(num_partitions)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[id_column])


def words(rng: random.Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, num_words, vocab_size))

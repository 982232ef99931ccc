from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
)
from vaultloom.llm import line_dedup


def random_lines(rng: random.Random, num_lines: int) -> list[str]:
    return [random_text(rng, 4) for _ in range(num_lines)]


def collect_chunks(spark, texts, **options) -> list[list[str]]:
    chunks_by_doc = [[] for _ in texts]
    lines_by_doc = [text and text.split("\n") for text in texts]
    chunks_df = line_dedup.line_chunks(
        create_documents_df(spark, texts).toDF("key", "text"), **options
    )
    for key, start, end, _ in sorted(chunks_df.collect()):
        chunks_by_doc[key].append("\n".join(lines_by_doc[key][start:end]))
    return chunks_by_doc


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    rng = random.Random(1)
    passages = [random_lines(rng, rng.randrange(1, 15)) for _ in range(6)] + [
        ["", " ", ""]
    ]
    texts = [
        "\n".join(
            line
            for _ in range(1 + i % 3)
            for line in rng.choice(passages) + random_lines(rng, rng.randrange(3))
        )
        for i in range(200)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts,
        "\n".join(random_lines(rng, 500) * 40),
    ]


@pytest.mark.parametrize("radius", [1, 3])
def test_chunks_cover_text_and_are_shift_resistant(spark, radius):
    rng = random.Random(2)
    body = random_lines(rng, 300)
    texts = ["\n".join(random_lines(rng, shift) + body) for shift in range(4)]
    chunks_by_doc = collect_chunks(spark, texts, radius=radius)
    assert ["\n".join(chunks) for chunks in chunks_by_doc] == texts
    assert all(
        chunk.count("\n") >= radius for chunks in chunks_by_doc for chunk in chunks
    )
    assert all(
        chunks[1 - len(chunks_by_doc[0]) :] == chunks_by_doc[0][1:]
        for chunks in chunks_by_doc
    )
    assert 0.8 < len(chunks_by_doc[0]) * (2 * radius + 1) / len(body) < 1.2


@pytest.mark.parametrize("keep_first", [True, False])
def test_chunk_dedup_matches_sequential_reference(spark, corpus, keep_first):
    chunks_by_doc = collect_chunks(spark, corpus)
    chunk_counts = Counter(chunk for chunks in chunks_by_doc for chunk in chunks)
    seen = set()
    expected = []
    for text, chunks in zip(corpus, chunks_by_doc):
        retained_chunks = []
        for chunk in chunks:
            if (
                "\n" not in chunk
                or chunk.isspace()
                or (chunk not in seen if keep_first else chunk_counts[chunk] == 1)
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        num_removed_lines = sum(chunk.count("\n") + 1 for chunk in chunks) - sum(
            chunk.count("\n") + 1 for chunk in retained_chunks
        )
        expected.append((text and "\n".join(retained_chunks), num_removed_lines))
    rows = collect_sorted_by_id(
        line_dedup.remove_repeated_chunks(
            create_documents_df(spark, corpus), keep_first=keep_first
        )
    )
    assert [(row.text, row.n_removed_lines) for row in rows] == expected
    assert rows[-1].n_lines == 20_000 and rows[-1].n_removed_lines > 19_000


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_line_chunks = line_dedup.line_chunks
    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: original_line_chunks(*args).withColumn("hash", F.lit(0)),
    )
    rows = collect_sorted_by_id(
        line_dedup.remove_repeated_chunks(
            create_documents_df(spark, ["a\nb", "a\nB", "a\nb", "a\nb "])
        )
    )
    assert [row.text for row in rows] == ["a\nb", "a\nB", "", "a\nb "]


def test_keeps_lines_in_one_row_when_ids_tie(spark):
    docs = spark.createDataFrame(
        [(None, "a\nb"), (5, "a\nb"), (5, "a\nb")], "doc_id long, text string"
    )
    rows = line_dedup.remove_repeated_chunks(docs).select("doc_id", "text").collect()
    assert Counter(map(tuple, rows)) == {(None, ""): 1, (5, ""): 1, (5, "a\nb"): 1}

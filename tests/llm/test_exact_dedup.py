from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df
from vaultloom.llm import exact_dedup


def assert_matches_reference_dedup(spark, texts, **options):
    rows = collect_sorted_by_id(
        exact_dedup.exact_duplicates(create_documents_df(spark, texts), **options)
    )
    texts = [text or "" for text in texts]
    group_sizes = Counter(texts)
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    assert [(row.keep_id, row.group_size, row.kept) for row in rows] == [
        (max_id_by_text[text], group_sizes[text], max_id_by_text[text] == doc_id)
        for doc_id, text in enumerate(texts)
    ]
    assert len({row.identity for row in rows}) == len(group_sizes)


@pytest.mark.parametrize("ranges", [2**24, 2])
def test_identities_match_iff_texts_are_equal(spark, monkeypatch, ranges):
    # Two ranges make nearly all hashes collide, and a two-letter alphabet makes every block frequent enough to use lanes.
    monkeypatch.setattr(exact_dedup, "_RANGES", ranges)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(15))) for _ in range(1500)
    ]
    assert_matches_reference_dedup(
        spark, [None, "é", "è", "aé", "aè", *texts], block_bytes=2
    )


def test_distinguishes_long_texts_differing_by_one_byte_or_block(spark):
    long_text = "x" * 40_960
    assert_matches_reference_dedup(
        spark,
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text,
            long_text + "x",
            long_text[:-4096],
            "y" + long_text[1:],
            long_text.upper(),
        ],
    )


def test_keeps_one_row_when_ids_tie(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c")],
        "doc_id long, text string",
    )
    rows = (
        exact_dedup.exact_duplicates(docs)
        .filter("kept")
        .select("text", "keep_id", "group_size")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [("a", 1, 3), ("b", 1, 1), ("c", None, 1)]

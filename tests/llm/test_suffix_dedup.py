from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
)
from vaultloom.llm import suffix_dedup
from vaultloom.llm.suffix_array import permuted_lcp, suffix_array


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60),
    st.integers(1, 5),
    st.binary(max_size=5),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats, tail):
    text = bytes(pattern) * repeats + tail
    symbols = np.frombuffer(text, np.uint8)
    order = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [b"", *(text[start:] for start in order)]
    assert permuted_lcp(symbols, order)[order].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def assert_matches_brute_force(spark, texts, min_length, **options):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_length]
        for text in encoded_texts
        for i in range(len(text) - min_length + 1)
    )
    rows = collect_sorted_by_id(
        suffix_dedup.remove_repeated_substrings(
            create_documents_df(spark, texts), min_length, **options
        )
    )
    for text, row in zip(encoded_texts, rows, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        assert [tuple(span) for span in row.removed_spans] == [
            (run[0], run[-1] + 1) for run in removed_runs
        ]
        assert (row.n_bytes, row.n_removed) == (len(text), removed_mask.sum())
        assert row.kept == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def test_removes_all_occurrences_of_long_repeats_and_keeps_short_repeats(spark):
    rng = random.Random(1)
    passages = [random_text(rng, 400)[:size] for size in (199, 200, 201, 1500)]
    texts = [
        f"{chr(33 + i)}{passages[i % 4]}{chr(33 + i)}{random_text(rng, i)}"
        for i in range(40)
    ]
    text_to_split = random_text(rng, 60)[:300]
    texts += [
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
        "x" * 200,
        "y" * 201,
        "ab" * 40_000,
        random_text(rng, 30_000) + passages[3],
    ]
    # The last two texts end in characters with the same UTF-8 lead byte, so the removed span ends mid-character.
    texts += [*EDGE_CASE_TEXTS, passages[3] + "é", passages[3] + "è"]
    assert_matches_brute_force(spark, texts, 200)


def test_skewed_anchors_are_split_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(2)
    captured_anchors = []
    original_excerpts = suffix_dedup._excerpts
    monkeypatch.setattr(
        suffix_dedup,
        "_excerpts",
        lambda *args: captured_anchors.append(args[2]) or original_excerpts(*args),
    )
    texts = [
        "boilerplate".join(
            "".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(3)
        )
        for _ in range(400)
    ]
    assert_matches_brute_force(spark, texts, 18, shard_bytes=600)
    assert len(captured_anchors) > 1

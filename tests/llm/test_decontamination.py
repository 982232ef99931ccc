from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
)
from tests.support import create_df, collect_row_multiset
from vaultloom.llm.decontamination import find_contamination

PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_bytes", [2**23, -1], ids=["broadcast", "joined"]
)


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(texts, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for tokens in map(split, texts):
        hit_positions, matched_ids = set(), set()
        for n in ngram_sizes:
            for start in range(len(tokens) - n + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                len(tokens),
                len(hit_positions),
                sorted(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return results


@PARAMETRIZE_JOIN_STRATEGY
def test_contamination_matches_brute_force_ngram_search(spark, broadcast_bytes):
    rng = random.Random(1)
    passages = [random_text(rng, n) for n in (1, 2, 5, 12, 13, 14, 40, 90)] + [
        random_text(rng, 60, 2),
        "ha " * 3000,
        "Déjà-vu!",
    ]
    items = [
        *enumerate(passages),
        (6, passages[6]),
        (20, passages[7]),
        (None, "no id here"),
        (21, None),
        (22, "?!"),
    ]

    def sample_excerpt() -> str:
        tokens = rng.choice(passages).split()[:90]
        start = rng.choice([0, rng.randrange(len(tokens))])
        return ", ".join(tokens[start : start + rng.choice([12, 13, 14, 50])]).upper()

    texts = [
        " ".join(
            [
                sample_excerpt(),
                random_text(rng, rng.choice([0, 1, 247, 248])),
                sample_excerpt(),
            ]
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300, 2) for _ in range(20)),
        "ha " * 50_000,
        "No id, here: déjà vu",
    ]
    # An n-gram split across adjacent rows must not match.
    texts += [" ".join(passages[4].split()[:7]), " ".join(passages[4].split()[7:])]

    benchmark_df = create_df(spark, items, "item_id long, text string")
    rows = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, texts, 1),
            benchmark_df,
            broadcast_bytes=broadcast_bytes,
        )
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            [i for span in row.hit_spans for i in range(*span)],
            row.item_ids,
            row.contaminated,
        )
        for row in rows
    ] == brute_force_contamination(texts, items)


@PARAMETRIZE_JOIN_STRATEGY
def test_empty_benchmark_flags_no_documents(spark, broadcast_bytes):
    empty_benchmark_df = create_df(spark, [], "item_id long, text string")
    result_df = find_contamination(
        create_documents_df(spark, ["a b", None]),
        empty_benchmark_df,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_row_multiset(result_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1,
        (0, 0, False): 1,
    }

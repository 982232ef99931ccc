from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
    words,
)
from tests.support import create_df, collect_row_multiset
from vaultloom.llm import jaccard_join


def shingles(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def reference_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def brute_force_similar_pairs(
    shingle_sets, threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]


def generate_near_duplicates(
    rng: random.Random, num_texts: int, vocab_size: int
) -> list[str]:
    """Generate texts by randomly editing earlier ones, producing similarity chains and many pairs near any threshold."""
    token_lists = [words(rng, length, vocab_size) for length in (3, 8, 20, 45, 70, 150)]
    while len(token_lists) < num_texts:
        tokens = list(rng.choice(token_lists))
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(3)] = words(
            rng, rng.randrange(4), vocab_size
        )
        token_lists.append(tokens)
    return [" ".join(tokens) for tokens in token_lists]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    texts = [
        *generate_near_duplicates(rng, 700, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        "É",
        "é",
    ]
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = reference_components(
        len(texts), brute_force_similar_pairs(shingle_sets, 75)
    )
    rows = collect_sorted_by_id(
        jaccard_join.near_duplicate_components(create_documents_df(spark, texts))
    )
    assert [
        (row.n_shingles, row.component_id, row.component_size, row.is_first)
        for row in rows
    ] == [
        (len(shingle_sets[doc_id]), root_id, expected.count(root_id), root_id == doc_id)
        for doc_id, root_id in enumerate(expected)
    ]


@pytest.mark.parametrize(("n", "percent"), [(5, 75), (1, 50)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, n, percent):
    texts = generate_near_duplicates(random.Random(2), 300, 200)
    shingle_sets = [shingles(text, n) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = {
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        ): 1
        for i, j in brute_force_similar_pairs(shingle_sets, percent)
        if canonical_ids[i] == i and canonical_ids[j] in (i, j)
    }
    assert (
        collect_row_multiset(
            jaccard_join.similar_pairs(create_documents_df(spark, texts), n, percent)
        )
        == expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_expansion(spark, monkeypatch):
    rng = random.Random(3)
    edge_dfs = []
    original_links = jaccard_join._PrefixJoin.links
    monkeypatch.setattr(
        jaccard_join._PrefixJoin,
        "links",
        lambda *args: edge_dfs.append(original_links(*args)) or edge_dfs[-1],
    )
    base_tokens = words(rng, 120)
    texts = [
        " ".join([*base_tokens[: i % 120], f"edit{i}", *base_tokens[i % 120 :]])
        for i in range(1500)
    ]
    assert collect_row_multiset(
        jaccard_join.near_duplicate_components(create_documents_df(spark, texts)),
        "component_id",
    ) == {(0,): 1500}
    assert sum(df.count() for df in edge_dfs) < 40 * 1500


def test_prefixes_are_extended_only_when_cost_effective(spark):
    # Node 0 would have to probe a very frequent shingle to prune one candidate. Node 1 is entirely one shared passage,
    # so it can prune none. Node 2 starts with a three-shingle phrase, and requiring a fourth match prunes the
    # candidates that share only that phrase.
    frequent = list(range(1000, 1075))
    passage = list(range(2000, 2100))
    phrase = [3000, 3001, 3002]
    shingle_sets = [
        [*range(25), 999, *frequent[1:]],
        passage,
        [*range(100, 123), *phrase, *range(4000, 4074)],
    ]
    shingle_sets += [
        [999],
        *[frequent] * 300,
        *[passage] * 20,
        *[phrase] * 5,
        *[list(range(4000, 4074))] * 6,
    ]
    postings_df = jaccard_join.prefix_postings(
        create_df(
            spark, list(enumerate(shingle_sets)), "node long, shingles array<long>"
        ),
        75,
    )
    assert set(
        collect_row_multiset(postings_df.filter("node < 3"), "node", "matches")
    ) == {(0, 1), (1, 1), (2, 4)}

"""Test the graph algorithms against in-memory reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    data_dir,
    connect_duckdb,
    create_df,
    collect_row_multiset,
    shuffle_row_counts,
)
from vaultloom.graph import roots
from vaultloom.graph.adjacency import Adjacency
from vaultloom.graph.communities import modularity_communities
from vaultloom.graph.components import connected_components
from vaultloom.graph.neighbourhoods import BLOCK_JOIN_CONF, Neighbourhoods
from vaultloom.graph.pagerank import pagerank
from vaultloom.plans import insights
from vaultloom.plans.shared_sql import JOINERS, USER_IDS
from vaultloom.session import settings
from vaultloom.sources.scratch import materialize_and_measure

EDGE_SCHEMA = "src bigint, dst bigint"
MESSAGES_SQL = f"""
SELECT message_from, message_to FROM dialogs
WHERE message_from IN {USER_IDS} AND message_to IN {USER_IDS} AND message_from <> message_to
"""


def create_nodes_df(spark, nodes):
    return create_df(spark, [(node,) for node in nodes], "node bigint")


def fetch_user_ids(connection):
    return {user for (user,) in connection.sql(USER_IDS).fetchall()}


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def reference_nearest_roots(nodes, edges):
    """Map each reachable (graph, node) to its (depth, root) using breadth-first search."""
    non_roots = {(graph, dst) for graph, _, dst in edges}
    frontier = {node: (0, node[1]) for node in nodes if node not in non_roots}
    visited = dict(frontier)
    while frontier:
        candidates = defaultdict(list)
        for graph, src, dst in edges:
            if (graph, src) in frontier and (graph, dst) not in visited:
                depth, root = frontier[graph, src]
                candidates[graph, dst].append((depth + 1, root))
        frontier = {node: min(paths) for node, paths in candidates.items()}
        visited |= frontier
    return visited


def reference_pagerank(nodes, edges, iterations):
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_send_shuffles_only_values_and_splits_high_degree_node_across_partitions(spark):
    edges = [(0, n) for n in range(1, 2001)] + [(n, n + 1) for n in range(1, 200)]
    values_df = create_df(
        spark, [(n, -n) for n in range(100)], "node bigint, value int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        messages_df = Adjacency.of(
            create_df(spark, edges, EDGE_SCHEMA), len(edges), lane_edges=50
        ).send(values_df)
        plan = messages_df._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("SelectedBucketsCount") == 1
            and len(re.findall(r"Exchange .*\blane#", plan)) == 1
        )
        assert collect_row_multiset(messages_df) == Counter(
            (src, dst, -src) for src, dst in edges if src < 100
        )
        assert (
            max(
                collect_row_multiset(
                    messages_df.select(F.spark_partition_id())
                ).values()
            )
            < len(edges) / 3
        )


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 400)]
        + [(450, 450)]
    )
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(80)]
    nodes = range(-150, 460)
    components_df = connected_components(
        create_nodes_df(spark, nodes), create_df(spark, edges, EDGE_SCHEMA)
    )
    assert collect_row_multiset(components_df) == reference_components(nodes, edges)


def test_direct_message_components_match_reference(spark, extract_dir):
    connection = connect_duckdb(extract_dir)
    edges = connection.sql(f"{MESSAGES_SQL} AND message_group IS NULL").fetchall()
    assert collect_row_multiset(
        insights.message_circles(spark, extract_dir)
    ) == reference_components(fetch_user_ids(connection), edges)


def test_nearest_roots_converges_quickly_on_deep_chains_ladders_and_cycles(
    spark, monkeypatch
):
    rng = random.Random(2)
    edge_lists = [
        [(n, n + 1) for n in range(299)],
        [(0, 1)] + [edge for n in range(1, 299) for edge in ((n, n + 1), (n + 1, n))],
        [
            (2 * level + a, 2 * level + 2 + b)
            for level in range(149)
            for a in (0, 1)
            for b in (0, 1)
        ],
        [(n, (n + 1) % 7) for n in range(7)]
        + [(3, 10), (20, 21), (21, 20), (21, 22), (30, 22)],
        *[
            [rng.sample(range(300), 2) for _ in range(count)]
            for count in (300, 500, 900)
        ],
    ]
    edges = {
        (graph, *edge)
        for graph, edge_list in enumerate(edge_lists)
        for edge in edge_list
    }
    nodes = [(graph, node) for graph in range(len(edge_lists)) for node in range(300)]
    extend_calls, original_extend = [], roots._extend
    monkeypatch.setattr(
        roots,
        "_extend",
        lambda paths: extend_calls.append(paths) or original_extend(paths),
    )

    roots_df = roots.nearest_roots(
        create_df(spark, nodes, "graph int, node bigint"),
        create_df(spark, edges, f"graph int, {EDGE_SCHEMA}"),
    )
    expected = reference_nearest_roots(nodes, edges)
    assert collect_row_multiset(roots_df) == Counter(
        (*node, *expected.get(node, (None, None))) for node in nodes
    )
    assert len(extend_calls) < 20


def test_invitation_chains(spark, extract_dir):
    connection = connect_duckdb(extract_dir)
    joiners = set(connection.sql(JOINERS).fetchall())
    add_events = connection.sql(
        "SELECT group_id, user_id_from, user_id FROM group_log WHERE event = 'add'"
    ).fetchall()
    paths = reference_nearest_roots(
        joiners,
        [(g, a, b) for g, a, b in add_events if a != b and {(g, a), (g, b)} <= joiners],
    )
    tree_sizes = Counter((group, root) for (group, _), (_, root) in paths.items())
    expected = [
        (group, user, depth, root, tree_sizes[group, root])
        for (group, user), (depth, root) in paths.items()
    ]
    expected += [(*joiner, None, None, None) for joiner in joiners - paths.keys()]
    assert collect_row_multiset(
        insights.invitation_chains(spark, extract_dir)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(0, n) for n in range(1, 30)] + [(n, n // 2) for n in range(1, 20)],
        [(0, 1), (1, 2)],
        [],
    ],
    ids=["busy_node", "dead_end", "no_edges"],
)
def test_pagerank_matches_reference(spark, edges):
    nodes_df = create_nodes_df(spark, range(35))
    scores_df = pagerank(nodes_df, create_df(spark, edges, EDGE_SCHEMA), iterations=7)
    scores = {row.node: row.score for row in scores_df.collect()}
    assert scores == pytest.approx(reference_pagerank(range(35), edges, 7), rel=1e-12)


def test_pagerank_tasks_do_not_accumulate_rows_across_iterations(spark, monkeypatch):
    max_rows_per_file = []

    def materialize_spy(df, **aggregates):
        materialized_df, metrics = materialize_and_measure(df, **aggregates)
        max_rows_per_file.append(
            max(collect_row_multiset(materialized_df, "_metadata.file_name").values())
        )
        return materialized_df, metrics

    monkeypatch.setattr(
        "vaultloom.graph.pagerank.materialize_and_measure", materialize_spy
    )
    ring_df = create_df(spark, [(n, (n + 1) % 40) for n in range(40)], EDGE_SCHEMA)
    scores_df = pagerank(create_nodes_df(spark, range(40)), ring_df, iterations=5)
    assert [row.score for row in scores_df.collect()] == pytest.approx([1 / 40] * 40)
    assert max(max_rows_per_file) <= 40


def test_influence_rank(spark, extract_dir):
    connection = connect_duckdb(extract_dir)
    users = fetch_user_ids(connection)
    edges = set(connection.sql(MESSAGES_SQL).fetchall())
    actual = insights.influence_rank(spark, extract_dir).collect()
    assert {row.user_id: row.score for row in actual} == pytest.approx(
        reference_pagerank(users, edges, 20), rel=1e-11
    )
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (user, in_degree[user], out_degree[user]) for user in users
    )


def test_communities_recover_cliques_despite_node_connected_to_all_cliques(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (100, n, 1) for n in range(48)
    ]
    nodes_df = create_nodes_df(spark, [*range(48), 100, 200])
    communities_df = modularity_communities(
        nodes_df, create_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint")
    )
    community_by_node = {row.node: row.community for row in communities_df.collect()}
    assert [community_by_node[n] for n in range(48)] == [n // 8 * 8 for n in range(48)]
    assert community_by_node[200] == 200


def test_community_iteration_shuffles_far_fewer_rows_than_edge_count(
    spark, monkeypatch
):
    shuffled_rows_per_iteration = []

    def materialize_spy(df, **aggregates):
        if "wanted" in df.columns:
            shuffled_rows_per_iteration.append(sum(shuffle_row_counts(df)))
        return materialize_and_measure(df, **aggregates)

    monkeypatch.setattr(
        "vaultloom.graph.communities.materialize_and_measure", materialize_spy
    )
    edges = [(a, b, 1) for a, b in combinations(range(120), 2)]
    modularity_communities(
        create_nodes_df(spark, range(120)),
        create_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint"),
        min_gain=0.1,
    )
    assert max(shuffled_rows_per_iteration) < len(edges) / 3


def test_high_degree_node_split_across_blocks_aggregates_all_neighbours(spark):
    edges = [(0, n) for n in range(400)] + [(n, n - 1) for n in range(1, 400)]
    graph = Neighbourhoods.of(
        create_df(spark, edges, EDGE_SCHEMA), len(edges), lane_edges=20
    )
    values_df = create_df(
        spark, [(n, n % 7) for n in range(400)], "node bigint, value int"
    )
    triplets = graph.with_ends(
        values_df.toDF("src", "own"), values_df.toDF("dst", "other")
    )
    with settings(spark, BLOCK_JOIN_CONF):
        actual = collect_row_multiset(
            graph.per_source(
                triplets,
                lambda df, keys: df.groupBy(*keys, "own", "other")
                .count()
                .drop("block"),
            )
        )
    expected = Counter((src, src % 7, dst % 7) for src, dst in edges)
    assert actual == Counter((*key, count) for key, count in expected.items())
    assert (
        max(collect_row_multiset(graph.edges.filter("src = 0"), "block").values()) < 200
    )


def test_communities_have_high_modularity(spark):
    connection = connect_duckdb(data_dir("sf0.01"))
    actual = insights.communities(spark, data_dir("sf0.01")).collect()
    community_by_user = {row.user_id: row.community_id for row in actual}
    assert len(actual) == len(community_by_user) and set(
        community_by_user
    ) == fetch_user_ids(connection)
    assert all(0 <= row.top_group_share <= 1 for row in actual)

    def compute_intra_community_fractions(messages):
        degree_sums = Counter(
            community_by_user[user] for message in messages for user in message
        )
        observed_fraction = sum(
            community_by_user[a] == community_by_user[b] for a, b in messages
        ) / len(messages)
        return observed_fraction, sum(
            (count / degree_sums.total()) ** 2 for count in degree_sums.values()
        )

    observed_fraction, null_model_fraction = compute_intra_community_fractions(
        connection.sql(MESSAGES_SQL).fetchall()
    )
    assert observed_fraction - null_model_fraction > 0.3
    assert (
        compute_intra_community_fractions(
            connection.sql(f"{MESSAGES_SQL} AND message_group IS NULL").fetchall()
        )[0]
        > 0.5
    )

"""PageRank with a fixed number of iterations.

Each iteration propagates scores along the edges, then redistributes the missing mass uniformly so that the
scores sum to 1. Each iteration runs as a separate job: iterations that are written together have to share the
cluster's tasks, and Spark may then assign the same large partition of every iteration to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.graph.adjacency import Adjacency
from vaultloom.operators.frames import union_all
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize_and_measure, release


def pagerank(
    nodes: DataFrame, edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``in_degree``, ``out_degree`` and PageRank ``score``. Scores sum to 1.

    ``edges`` has distinct (``src``, ``dst``) rows between the distinct ``nodes``. The score of a dangling node
    (one without outgoing edges) is distributed over all nodes.
    """
    weighted_edges = skew_lookup_join(edges, value_counts(edges, "src"), "src")
    weighted_edges = weighted_edges.select(
        "src", "dst", (damping / F.col("row_count")).alias("share")
    )
    edges, metrics = materialize_and_measure(weighted_edges, edges=F.count("*"))
    adjacency = Adjacency.of(edges, metrics["edges"])
    zero_scores, metrics = materialize_and_measure(
        nodes.selectExpr("node", "0D AS score"), nodes=F.count("*")
    )
    node_count = max(metrics["nodes"], 1)

    raw_scores = zero_scores
    scores = _redistribute_missing_mass(zero_scores, 0.0, node_count)
    for _ in range(iterations):
        contributions = adjacency.send(scores).selectExpr(
            "dst AS node", "score * share AS score"
        )
        prev_raw_scores = raw_scores
        summed = (
            contributions.unionByName(zero_scores)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        raw_scores, metrics = materialize_and_measure(summed, total=F.sum("score"))
        scores = _redistribute_missing_mass(
            raw_scores, metrics["total"] or 0.0, node_count
        )
        if prev_raw_scores is not zero_scores:
            release(prev_raw_scores)
    adjacency.release()

    partial_stats = [
        edges.selectExpr(
            "dst AS node", "1 AS in_degree", "0 AS out_degree", "0D AS score"
        ),
        edges.selectExpr(
            "src AS node", "0 AS in_degree", "1 AS out_degree", "0D AS score"
        ),
        scores.selectExpr("node", "0 AS in_degree", "0 AS out_degree", "score"),
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("in_degree", "out_degree", "score")
    ]
    return union_all(partial_stats).groupBy("node").agg(*sum_exprs)


def _redistribute_missing_mass(
    raw_scores: DataFrame, total_mass: float, node_count: int
) -> DataFrame:
    """Add an equal share of ``1 - total_mass`` to each node's score, so that the scores sum to 1."""
    return raw_scores.withColumn(
        "score", F.col("score") + (1 - total_mass) / node_count
    )

"""Community detection by greedy modularity optimization (the Louvain method).

Nodes move to the neighbouring community with the highest modularity gain; communities then become the nodes
of the next level. Unlike label propagation, this does not let a highly connected node collapse the whole
graph into one community. See Blondel et al., "Fast unfolding of communities in large networks" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.graph.labels import resolve_final_labels
from vaultloom.graph.neighbourhoods import BLOCK_JOIN_CONF, Neighbourhoods
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.session import settings
from vaultloom.sources.scratch import materialize, materialize_and_measure, release

# Ties favour the current community, then are broken by label hash. Neither bias exceeds this value.
_TIE_BREAK = 1e-6


def modularity_communities(
    nodes: DataFrame, edges: DataFrame, *, min_gain: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its ``community``, identified by its smallest member, and the community ``size``.

    ``edges`` has undirected (``src``, ``dst``, ``weight``) rows between the distinct ``nodes``, with integer
    weights. Iterations and levels continue while they improve the measured modularity by at least ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    graph, total_weight = _build_level_graph(edges)
    level_labels, seeds = [], count()
    with settings(nodes.sparkSession, BLOCK_JOIN_CONF):
        while graph:
            level_graph = graph
            labels, gain = _optimize_modularity(
                level_graph, total_weight, min_gain, seeds
            )
            level_labels.append(labels)
            graph, total_weight = (
                _build_level_graph(_contract_edges(level_graph, labels))
                if gain >= min_gain
                else (None, 0)
            )
            level_graph.release()
    return resolve_final_labels(nodes, level_labels, "community")


def _build_level_graph(edges: DataFrame) -> tuple[Neighbourhoods | None, int]:
    """Merge parallel edges and return the symmetric graph and its total weight, or ``(None, 0)`` if that is zero."""
    grouped_edges = edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    merged_edges = grouped_edges.agg(F.sum("weight").alias("weight"))
    stored_edges, metrics = materialize_and_measure(
        merged_edges, weight=F.sum("weight"), pairs=F.count("*")
    )
    forward_edges = stored_edges.selectExpr(
        "src", "dst", "if(src = dst, 2 * weight, weight) AS weight"
    )
    symmetric_edges = forward_edges.union(
        stored_edges.filter("src <> dst").select("dst", "src", "weight")
    )
    graph = (
        Neighbourhoods.of(symmetric_edges, 2 * metrics["pairs"])
        if metrics["weight"]
        else None
    )
    release(stored_edges)
    return graph, 2 * (metrics["weight"] or 0)


def _contract_edges(graph: Neighbourhoods, labels: DataFrame) -> DataFrame:
    """Return undirected edges with endpoints replaced by labels. Halves self-loop weights, which are stored doubled."""
    triplets = graph.with_ends(
        labels.toDF("src", "own_label"), labels.toDF("dst", "label")
    ).filter("src <= dst")
    return triplets.select(
        "own_label", "label", F.expr("if(src = dst, weight div 2, weight)")
    ).toDF("src", "dst", "weight")


def _optimize_modularity(
    graph: Neighbourhoods, total_weight: int, min_gain: float, seeds: Iterator[int]
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best labels and their modularity gain over singleton communities.

    Simultaneous moves can cancel each other's gains, so only a sample of the nodes moves in each iteration. When an
    iteration gains too little, it is retried with a much smaller sample before the level ends.
    """
    partial_degrees = graph.edges.groupBy("block", "src").agg(
        F.sum("weight").alias("weight")
    )
    degrees = materialize(
        partial_degrees.groupBy("src").agg(F.sum("weight").alias("degree"))
    )
    state = degrees.selectExpr("src AS node", "degree", "src AS label")
    best = None
    scores = []
    sample_fractions = [3 / 4, 1 / 3]
    while sample_fractions:
        candidate, metrics = materialize_and_measure(
            _find_best_moves(graph, state, total_weight), score=F.sum("held")
        )
        score = metrics["score"] / total_weight
        if scores and score < max(scores) + min_gain:
            sample_fractions.pop(0)
        scores.append(score)
        if score == max(scores):
            best, candidate = candidate, best
        if candidate is not None:
            release(candidate)
        is_sampled = (
            F.pmod(F.xxhash64(F.lit(next(seeds)), "node"), F.lit(2**20))
            < max(sample_fractions, default=0) * 2**20
        )
        state = best.select(
            "node",
            "degree",
            F.when(is_sampled, F.col("wanted"))
            .otherwise(F.col("label"))
            .alias("label"),
        )
    release(degrees)
    return best.select("node", "label"), max(scores) - scores[0]


def _find_best_moves(
    graph: Neighbourhoods, state: DataFrame, total_weight: int
) -> DataFrame:
    """Add ``wanted`` to each (``node``, ``degree``, ``label``) row: the best of its own and its neighbours' labels.

    ``held`` is the node's edge weight to its own community minus the weight expected at random. Its sum divided by
    the total weight is the modularity, up to a constant that no move changes.
    """
    volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
    state = skew_lookup_join(state, volumes, "label")
    triplets = graph.with_ends(
        state.selectExpr(
            "node AS src", "degree", "label AS own_label", "volume AS own_volume"
        ),
        state.selectExpr("node AS dst", "label", "volume"),
    )
    return graph.per_source(
        triplets, partial(_choose_best_label, total_weight=total_weight)
    )


def _choose_best_label(
    ends: DataFrame, source: list[str], total_weight: int
) -> DataFrame:
    """Choose each source's label by comparing the gain of its current label with the best neighbouring label's."""
    group_cols = [*source, "degree", "own_label", "own_volume"]
    label_weights = ends.groupBy(*group_cols, "label", "volume").agg(
        F.expr("sum(if(src = dst, 0, weight)) AS weight")
    )

    is_own_label = F.col("label") == F.col("own_label")
    degree = F.col("degree")
    gain = F.col("weight") - F.col("volume") * (degree / total_weight)
    move_gain = F.when(~is_own_label, gain + F.xxhash64("label") / 2.0**64 * _TIE_BREAK)
    candidates = label_weights.groupBy(*group_cols).agg(
        F.sum(F.when(is_own_label, F.col("weight")).otherwise(0)).alias("inside"),
        F.max(move_gain).alias("offer"),
        F.max_by("label", move_gain).alias("offered"),
    )
    stay_gain = F.col("inside") - (F.col("own_volume") - degree) * (
        degree / total_weight
    )
    best_label = F.when(
        F.col("offer") > stay_gain + _TIE_BREAK, F.col("offered")
    ).otherwise(F.col("own_label"))
    best_moves = candidates.select("src", "degree", "own_label", best_label, stay_gain)
    return best_moves.toDF("node", "degree", "label", "wanted", "held")

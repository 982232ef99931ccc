"""Connected components by randomized graph contraction.

In each iteration every node takes the label of the node with the lowest hash within a few hops, and nodes sharing
a label are contracted. The graph shrinks by a constant factor each time, so even a long path needs a logarithmic
number of iterations. See Łącki, Mirrokni and Włodarczyk, arXiv:1807.10727.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.graph.labels import resolve_final_labels, relabel_edges
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.sources.scratch import materialize, materialize_and_measure

_HOPS = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its smallest member, and the component ``size``.

    ``edges`` has undirected (``src``, ``dst``) rows between the distinct ``nodes``.
    """
    level_labels = []
    while True:
        canonical_edges = edges.filter("src <> dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = materialize_and_measure(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            return resolve_final_labels(nodes, level_labels, "component")
        level_labels.append(
            materialize(_propagate_min_labels(edges, seed=len(level_labels)))
        )
        edges = relabel_edges(edges, level_labels[-1])


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
        )

    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    labels = select_min_hash_label(
        neighbours.selectExpr("node", "explode(array(node, other)) AS label")
    )
    for _ in range(_HOPS - 1):
        labels = select_min_hash_label(
            skew_lookup_join(neighbours, labels.toDF("other", "label"), "other")
        )
    return labels

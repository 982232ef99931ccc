"""Helpers shared by the graph contraction algorithms. A label mapping has (``node``, ``label``) rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.sources.scratch import materialize


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their labels."""
    for endpoint in ("src", "dst"):
        edges = skew_lookup_join(
            edges.withColumnRenamed(endpoint, "node"),
            labels.toDF("node", endpoint),
            "node",
        ).drop("node")
    return edges


def resolve_final_labels(
    nodes: DataFrame, level_labels: Sequence[DataFrame], output_col: str
) -> DataFrame:
    """Resolve each node's final label by composing the label mappings of successive levels.

    Returns each ``node`` with the smallest node that shares its final label, in ``output_col``, and the
    ``size`` of that group. A node missing from a level keeps its label at that level.
    """

    def compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = skew_lookup_join(earlier, later.toDF("label", "next"), "label", "left")
        return joined.selectExpr("node", "coalesce(next, label) AS label")

    # Later levels have fewer nodes, so they are composed first.
    labels = materialize(
        reduce(
            compose_labels,
            [*reversed(level_labels), nodes.selectExpr("node", "node AS label")],
        )
    )
    label_stats = labels.groupBy("label").agg(
        F.min("node").alias(output_col), F.count("*").alias("size")
    )
    return skew_lookup_join(labels, label_stats, "label").drop("label")

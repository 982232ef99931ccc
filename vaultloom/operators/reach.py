"""Exact distinct counts across two many-to-many relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.frames import union_all
from vaultloom.operators.joins import skew_lookup_join
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize


def count_reachable(
    first_hop: DataFrame,
    second_hop: DataFrame,
    *,
    max_fanout: int = 16,
    max_pairs: int = 10**5,
) -> DataFrame:
    """Count the distinct targets ``reached`` from each ``source`` in two hops, or 0 if there are none.

    ``first_hop`` holds distinct (``source``, ``via``) pairs and ``second_hop`` distinct (``via``, ``target``) pairs.

    A plain join pairs every source of a ``via`` with every target, which explodes on a placeholder id shared by
    many rows. A ``via`` is therefore excluded from the join if it has more than ``max_fanout`` sources and would
    produce more than ``max_pairs`` pairs. Sources with the same set of these skewed keys share a pool of targets,
    which is built and counted once. The two thresholds only select the strategy and never change the result.
    """
    high_fanout = (
        value_counts(first_hop, "via")
        .toDF("via", "sources")
        .filter(F.col("sources") > max_fanout)
    )
    if high_fanout.isEmpty():
        return _count_reachable_by_join(first_hop, second_hop)

    via_counts = high_fanout.join(value_counts(second_hop, "via"), "via")
    skewed_keys = materialize(
        via_counts.filter(F.col("row_count") > max_pairs / F.col("sources")).select(
            "via"
        )
    )
    skewed_edges = skew_lookup_join(first_hop, skewed_keys, "via", "semi")
    fingerprint = [F.bit_xor(F.xxhash64(F.lit(seed), "via")) for seed in (1, 2)]
    source_pools = materialize(
        skewed_edges.groupBy("source").agg(F.concat_ws(":", *fingerprint).alias("pool"))
    )
    pool_vias = (
        skew_lookup_join(skewed_edges, source_pools, "source")
        .select("pool", "via")
        .distinct()
    )
    pool_targets = materialize(
        skew_lookup_join(second_hop, pool_vias, "via")
        .select("pool", "target")
        .distinct()
    )

    pairs = (
        skew_lookup_join(
            second_hop, skew_lookup_join(first_hop, skewed_keys, "via", "anti"), "via"
        )
        .select("source", "target")
        .distinct()
    )
    unpooled_pairs = skew_lookup_join(
        skew_lookup_join(pairs, source_pools, "source", "left"),
        pool_targets,
        ["pool", "target"],
        "anti",
    )
    partial_counts = [
        first_hop.select("source", F.lit(0).alias("row_count")),
        unpooled_pairs.select("source", F.lit(1).alias("row_count")),
        skew_lookup_join(
            source_pools, value_counts(pool_targets, "pool"), "pool"
        ).select("source", "row_count"),
    ]
    return (
        union_all(partial_counts)
        .groupBy("source")
        .agg(F.sum("row_count").alias("reached"))
    )


def _count_reachable_by_join(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Compute ``count_reachable`` with a plain join, when ``first_hop`` is known to have few sources per ``via``."""
    pairs = skew_lookup_join(second_hop, first_hop, "via").select("source", "target")
    with_all_sources = pairs.unionByName(
        first_hop.select("source"), allowMissingColumns=True
    )
    return with_all_sources.groupBy("source").agg(
        F.count_distinct("target").alias("reached")
    )

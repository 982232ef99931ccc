"""Block-partitioned edges, materialized once for algorithms that repeatedly aggregate over each node's neighbours.

A node's edges are stored in one block, and each block is read by one task. An iteration replicates each node's
values to the blocks that reference it, once per block rather than once per edge. Neighbour aggregation then runs
within the block, so no edge is shuffled. Only the edges of a high-degree node are salted across several blocks.
See Gonzalez et al., "GraphX: graph processing in a distributed dataflow framework" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.graph.adjacency import EDGES_PER_SALT
from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import (
    materialize_and_measure,
    materialize_in_buckets,
    release,
)

# Without this setting the results are the same, but Spark reshuffles the edges on the full set of join keys.
BLOCK_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_EDGES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class Neighbourhoods:
    """Materialized ``edges``, ``routes`` from each ``dst`` to its blocks, and skewed sources' salt counts (``busy``)."""

    edges: DataFrame
    routes: DataFrame
    busy: DataFrame
    any_busy: bool
    blocks: int
    block_of_lane: str

    @classmethod
    def of(
        cls, edges: DataFrame, edge_count: int, lane_edges: int = EDGES_PER_SALT
    ) -> Neighbourhoods:
        """Partition about ``edge_count`` distinct (``src``, ``dst``) rows with all columns. Scans them twice."""
        spark = edges.sparkSession
        salt_counts = value_counts(edges, "src").select(
            "src", F.ceil(F.col("row_count") / lane_edges).alias("lanes")
        )
        skewed_sources, metrics = materialize_and_measure(
            salt_counts.filter("lanes > 1"), nodes=F.count("*")
        )
        num_blocks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(edge_count / _EDGES_PER_BLOCK),
        )
        block_sql = _block_id_sql(spark, num_blocks)
        salted_edges = _with_salt_counts(edges, skewed_sources).withColumn(
            "lane", F.expr("pmod(xxhash64(dst), lanes)")
        )
        salted_edges = salted_edges.select(
            *edges.columns,
            F.expr(block_sql).alias("block"),
            (F.col("lanes") > 1).alias("split"),
        )
        stored_edges = materialize_in_buckets(salted_edges, num_blocks, ["block"])
        routes = materialize_in_buckets(
            stored_edges.select("dst", "block").distinct(), num_blocks, ["dst"]
        )
        return cls(
            stored_edges,
            routes,
            skewed_sources,
            metrics["nodes"] > 0,
            num_blocks,
            block_sql,
        )

    def with_ends(self, src_attrs: DataFrame, dst_attrs: DataFrame) -> DataFrame:
        """Build edge triplets by joining each edge to ``src_attrs`` on ``src`` and to ``dst_attrs`` on ``dst``."""
        # Several salts of one source can map to the same block, so deduplicate to send it only one copy.
        blocks_sql = f"explode(array_distinct(transform(sequence(0, lanes - 1), lane -> {self.block_of_lane})))"
        src_attrs = (
            _with_salt_counts(src_attrs, self.busy)
            .withColumn("block", F.expr(blocks_sql))
            .drop("lanes")
        )
        dst_attrs = self.routes.join(dst_attrs.hint("shuffle_hash"), "dst")
        edges = self.edges
        for endpoint, attrs in (("src", src_attrs), ("dst", dst_attrs)):
            edges = edges.join(
                attrs.repartition(self.blocks, "block").hint("shuffle_hash"),
                ["block", endpoint],
            )
        return edges

    def per_source(
        self,
        triplets: DataFrame,
        aggregate: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Apply ``aggregate`` to a result of ``with_ends``, passing it the per-source keys that it must group by."""
        unsplit_result = aggregate(triplets.filter("NOT split"), ["block", "src"])
        return (
            unsplit_result.unionByName(aggregate(triplets.filter("split"), ["src"]))
            if self.any_busy
            else unsplit_result
        )

    def release(self) -> None:
        """Delete the materialized data. Call only after all results derived from it have been materialized."""
        for df in (self.edges, self.routes, self.busy):
            release(df)


def _with_salt_counts(df: DataFrame, skewed_sources: DataFrame) -> DataFrame:
    return df.join(F.broadcast(skewed_sources), "src", "left").fillna({"lanes": 1})


def _block_id_sql(spark: SparkSession, num_blocks: int) -> str:
    """Return SQL mapping ``src`` and ``lane`` to a block ID. The IDs hash to distinct buckets to fill them evenly."""
    ids_by_bucket = spark.range(32 * num_blocks, numPartitions=1).groupBy(
        F.pmod(F.hash("id"), F.lit(num_blocks))
    )
    block_ids = sorted(block_id for _, block_id in ids_by_bucket.min("id").collect())
    return f"array({', '.join(f'{n}L' for n in block_ids)})[int(pmod(xxhash64(src, lane), {len(block_ids)}))]"

"""Bucketed edges, materialized once for iterative message-passing algorithms.

Edges are hash-bucketed by source, so each iteration shuffles only the node values. A bucket cannot be split at
run time, so the edges of a high-degree node are salted up front, and its value is replicated for each salt.
The salt is stored in the ``lane`` column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.quality import value_counts
from vaultloom.sources.scratch import materialize, materialize_in_buckets, release

EDGES_PER_SALT = 2**20
_EDGES_PER_BUCKET = 2**23


@dataclass(frozen=True)
class Adjacency:
    """Materialized ``edges`` with their salt (``lane``). ``busy`` holds each skewed source's salt count (``lanes``)."""

    edges: DataFrame
    busy: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, edge_count: int, lane_edges: int = EDGES_PER_SALT
    ) -> Adjacency:
        """Salt and bucket about ``edge_count`` distinct (``src``, ``dst``) rows with all columns. Scans them twice."""
        salt_counts = value_counts(edges, "src").select(
            "src", F.ceil(F.col("row_count") / lane_edges).alias("lanes")
        )
        skewed_sources = materialize(salt_counts.filter("lanes > 1"))
        salted_edges = _with_salt(edges, skewed_sources, "pmod(xxhash64(dst), lanes)")
        num_buckets = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(edge_count / _EDGES_PER_BUCKET),
        )
        return cls(
            materialize_in_buckets(salted_edges, num_buckets, ["src", "lane"]),
            skewed_sources,
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Inner join each edge to the row of ``values`` whose ``node`` is the edge's source."""
        salted_values = _with_salt(
            values.withColumnRenamed("node", "src"),
            self.busy,
            "explode(sequence(0, lanes - 1))",
        )
        return self.edges.join(salted_values.hint("merge"), ["src", "lane"]).drop(
            "lane"
        )

    def release(self) -> None:
        """Delete the materialized data. Call only after all results of ``send`` have been materialized."""
        release(self.edges)
        release(self.busy)


def _with_salt(df: DataFrame, skewed_sources: DataFrame, salt_sql: str) -> DataFrame:
    return (
        df.join(skewed_sources, "src", "left")
        .fillna({"lanes": 1})
        .withColumn("lane", F.expr(salt_sql))
        .drop("lanes")
    )

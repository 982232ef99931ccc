"""Find each node's nearest root by pointer jumping, in a number of iterations logarithmic in a chain's depth.

The state is a table of paths, each leading from ``origin`` to ``node`` in ``length`` hops. A path is
``rooted`` once its origin is known to be a root. Each iteration extends the unrooted paths backwards by the
paths that end at their origin, doubling their length. To avoid row explosion, paths are not extended through an
origin with more than two unrooted paths; they stop there and inherit its distance to a root once that is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.joins import skew_lookup_join
from vaultloom.sources.scratch import materialize_and_measure

# A path longer than the maximum possible depth must contain a cycle.
_MAX_DEPTH = 2**31 - 1


def nearest_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each (``graph``, ``node``) with its nearest ``root`` (the smallest on ties) and hop count as ``depth``.

    ``edges`` has (``graph``, ``src``, ``dst``) rows between the distinct ``nodes`` of a graph. A root is a
    node with no incoming edges. Both columns are null for a node that is unreachable from any root.
    """
    incoming = edges.select("graph", F.col("dst").alias("node"), "src")
    roots = nodes.join(
        incoming.select("graph", "node").distinct(), ["graph", "node"], "anti"
    )
    candidates = incoming.select(
        "graph", "node", _path(F.lit(1), F.col("src"), False).alias("path")
    ).unionByName(
        roots.select(
            "graph", "node", _path(F.lit(0), F.col("node"), True).alias("path")
        )
    )
    candidates = candidates.select(
        "graph", "node", "path.*", F.lit(True).alias("is_new")
    )

    while True:
        paths, metrics = materialize_and_measure(
            _keep_shortest_paths(candidates),
            improved=F.count_if(F.col("rooted") & F.col("is_new")),
            open=F.count_if(~F.col("rooted")),
        )
        if not metrics["improved"] or not metrics["open"]:
            break
        candidates = (
            paths.filter("rooted")
            .withColumn("is_new", F.lit(False))
            .unionByName(_extend(paths))
        )

    reachable_nodes = paths.filter("rooted").selectExpr(
        "graph", "node", "int(length) AS depth", "origin AS root"
    )
    return nodes.join(reachable_nodes, ["graph", "node"], "left")


def _path(length: Column, origin: Column, is_rooted: bool) -> Column:
    return F.struct(
        length.cast("bigint").alias("length"),
        origin.alias("origin"),
        F.lit(is_rooted).alias("rooted"),
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep each node's shortest rooted path, and its shortest unrooted path from each origin."""
    grouped_paths = paths.groupBy(
        "graph", "node", "rooted", F.when(~F.col("rooted"), F.col("origin"))
    )
    shortest_paths = grouped_paths.agg(
        F.min(F.struct("length", "origin", "is_new")).alias("best")
    )
    return shortest_paths.select("graph", "node", "rooted", "best.*")


def _extend(paths: DataFrame) -> DataFrame:
    is_rooted = F.col("rooted")
    unrooted_path = F.when(~is_rooted, F.struct("length", "origin", "rooted"))
    unrooted_count = F.count_if(~is_rooted)
    prefixes = F.array(
        F.min(F.when(is_rooted, F.struct("length", "origin", "rooted"))),
        F.when(unrooted_count > 2, _path(F.lit(0), F.col("node"), False)).otherwise(
            F.min(unrooted_path)
        ),
        F.when(unrooted_count == 2, F.max(unrooted_path)),
    )
    origin_prefixes = (
        paths.groupBy("graph", "node")
        .agg(prefixes.alias("ways_back"))
        .withColumnRenamed("node", "origin")
    )
    joined = skew_lookup_join(
        paths.filter(~is_rooted), origin_prefixes, ["graph", "origin"]
    ).withColumn("back", F.explode("ways_back"))
    extended_paths = joined.select(
        "graph",
        "node",
        (F.col("length") + F.col("back.length")).alias("length"),
        "back.origin",
        "back.rooted",
        F.lit(True).alias("is_new"),
    )
    return extended_paths.filter(
        (F.col("origin") != F.col("node")) & (F.col("length") <= _MAX_DEPTH)
    )
